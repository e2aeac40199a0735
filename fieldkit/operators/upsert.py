"""Tables kept current by batches, as plain Parquet folders that only grow.

A keyed table holds every row that was ever merged into it.  ``append_rows`` adds a batch, and
``latest_rows`` takes the newest row of each key when the table is read.  So a batch that is
applied again, after a lost run say, changes nothing, and batches may come in any order.
Writing the result of ``latest_rows`` to a new folder gives the same table without old rows.

``write_batch_output`` / ``read_batch_outputs`` keep rows without a key (side tables, streamed
rows): each attempt at a batch writes a fresh folder, and readers take one completed attempt
per batch, so a replayed batch never doubles its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add a batch to the table at ``path``."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the table at ``path``, old ones included; none before its first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def latest_rows(rows: DataFrame, key: list[str], newer: list[str | Column]) -> DataFrame:
    """Per key, the row that is greatest by ``newer``.  A partial aggregate, so a key with many
    versions costs no more than any other."""
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in newer])
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), order).alias("_r")).select("_r.*")


def write_batch_output(df: DataFrame, path: str, batch_id: str) -> None:
    """Write one batch's rows as a fresh attempt folder of ``path``."""
    target = f"{path.rstrip('/')}/batch_id={batch_id}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)


def read_batch_outputs(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       every_attempt: bool = False) -> DataFrame:
    """Every batch's rows once: one completed attempt per batch (the first by
    name), so replayed batches are not counted twice; or the rows of every attempt."""
    chosen = []
    for d in sorted(list_dirs(spark, path)):
        if not d.startswith("batch_id="):
            continue
        attempts = sorted(a for a in list_dirs(spark, f"{path}/{d}")
                          if path_exists(spark, f"{path}/{d}/{a}/_SUCCESS"))
        if attempts:
            chosen += [f"{path}/{d}/{a}" for a in (attempts if every_attempt else attempts[:1])]
    if not chosen:
        if schema is None:
            raise ValueError(f"no completed batches under {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*chosen)

