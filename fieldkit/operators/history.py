"""Versions of keyed rows over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(rows: DataFrame, key: str, order: list[str], compared: list[str]) -> DataFrame:
    """The rows that differ in a ``compared`` column from the key's row before them, in ``order``.

    Adds ``version`` (from 1), ``valid_from`` and ``valid_to``: the first ``order`` column of
    this version and of the next, null for the current one.  Two nulls are equal.  The rows
    of one key are sorted in one task, which spills to disk if it must."""
    in_order = Window.partitionBy(key).orderBy(*order)
    values = F.struct(*compared)
    changed = rows.withColumn("_same", F.lag(values).over(in_order).eqNullSafe(values)).where("NOT _same").drop("_same")
    return changed.withColumns({"version": F.row_number().over(in_order), "valid_from": F.col(order[0]), "valid_to": F.lead(order[0]).over(in_order)})
