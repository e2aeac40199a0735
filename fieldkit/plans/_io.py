"""Where jobs read their tables (``<base_dir>/<table>.parquet``) and leave their outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ..sources.sinks import write_table


def table(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` below ``folder`` and return it as read back."""
    write_table(df, f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")
