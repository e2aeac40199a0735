"""Read landed files as a stream, and run it over what has landed so far."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landed_rows(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Rows of the Parquet files in ``landing``, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process every file present now, in micro-batches, then stop.  Running it
    again later picks up only files that landed since (progress is in
    ``checkpoint``)."""
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))
    return q
