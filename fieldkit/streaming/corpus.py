"""Page fetches and forum listings as streams of landed parquet files, turned
into corpus rows and status rows batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import word_count
from ..operators.upsert import write_batch_output
from ..plans.corpus import CORPUS_COLUMNS, ingest_status
from ..sources import forum, web
from .runner import landed_rows, run_available

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("source_name", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("html", T.StringType()),
])
LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("community", T.StringType()),
    T.StructField("listing_url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def run_corpus_streams(spark: SparkSession, pages_landing: str, listings_landing: str,
                       root: str) -> None:
    """Append corpus rows to ``root/corpus`` and status rows to ``root/status``
    for every landed page fetch and forum listing."""
    empty_pages = spark.createDataFrame([], PAGES_SCHEMA)
    empty_listings = spark.createDataFrame([], LISTINGS_SCHEMA)

    def pages_batch(batch: DataFrame, batch_id: int) -> None:
        rows = web.html_rows(batch).select(*CORPUS_COLUMNS).withColumn(
            "word_count", word_count(F.col("text")))
        write_batch_output(rows, f"{root}/corpus", f"pages-{batch_id}")
        write_batch_output(ingest_status(batch, empty_listings), f"{root}/status",
                                f"pages-{batch_id}")

    def listings_batch(batch: DataFrame, batch_id: int) -> None:
        rows = forum.flatten_listings(batch).select(*CORPUS_COLUMNS).withColumn(
            "word_count", word_count(F.col("text")))
        write_batch_output(rows, f"{root}/corpus", f"forum-{batch_id}")
        write_batch_output(ingest_status(empty_pages, batch), f"{root}/status",
                                f"forum-{batch_id}")

    run_available(landed_rows(spark, pages_landing, PAGES_SCHEMA), pages_batch, f"{root}/_progress_pages")
    run_available(landed_rows(spark, listings_landing, LISTINGS_SCHEMA), listings_batch, f"{root}/_progress_listings")
