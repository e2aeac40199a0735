"""Text-corpus jobs over stored web fetches and forum listings.  Each takes
(spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text as clean, word_count as words
from ..operators import profiling
from ..operators.keywords import keywords
from ..sources import forum, web
from ..session import materialize, scratch_dir
from ..sources.sinks import write_csv
from ._io import saved, table

CORPUS_COLUMNS = ["source_type", "source_name", "url", "title", "text"]


def web_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table(base_dir, "web_pages"))


def forum_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table(base_dir, "forum_listings"))


def html_page_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return web.html_rows(web_pages(spark, base_dir)).select("page_id", *CORPUS_COLUMNS)


def forum_listing_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return forum.flatten_listings(forum_listings(spark, base_dir)).select(
        "listing_id", "pos", *CORPUS_COLUMNS)


def corpus_rows(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """HTML rows and forum rows in one table with word counts; nothing removed."""
    html = web.html_rows(pages).select(*CORPUS_COLUMNS)
    posts = forum.flatten_listings(listings).select(*CORPUS_COLUMNS)
    return html.unionByName(posts).withColumn("word_count", words(F.col("text")))


def web_corpus_build(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the corpus as CSV and the status of every source (``corpus`` and ``status``
    below ``out``, by default a fresh folder) and return the corpus."""
    out = out or scratch_dir(spark, "corpus")
    rows = materialize(corpus_rows(web_pages(spark, base_dir), forum_listings(spark, base_dir)), "corpus-rows")
    write_csv(rows, f"{out}/corpus")
    saved(corpus_ingest_status(spark, base_dir), out, "status")
    return rows


def ingest_status(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """One OK/FAIL row per page fetch and per listing, with a character or post
    count; a failing source never stops the others."""
    html = web.html_rows(pages).select("page_id", F.length("text").cast("bigint").alias("_n"))
    page_status = pages.select("page_id", "source_name").join(html, "page_id", "left").select(
        F.lit("html").alias("source_type"), F.col("page_id").alias("source_id"), "source_name",
        F.when(F.col("_n").isNotNull(), "OK").otherwise("FAIL").alias("status"),
        F.col("_n").alias("count"))
    posts = forum.flatten_listings(listings).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_n"))
    ok = forum.parses(F.col("payload"))
    listing_status = listings.select("listing_id", "community", ok.alias("_ok")).join(
        posts, "listing_id", "left").select(
        F.lit("forum").alias("source_type"), F.col("listing_id").alias("source_id"),
        F.concat(F.lit("forum:r/"), F.col("community")).alias("source_name"),
        F.when(F.col("_ok"), "OK").otherwise("FAIL").alias("status"),
        F.when(F.col("_ok"), F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("count"))
    return page_status.unionByName(listing_status)


def corpus_ingest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_status(web_pages(spark, base_dir), forum_listings(spark, base_dir))


def source_keywords(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """What each source writes about: the words that most set it apart from the rest of the
    corpus.  A text that a source repeats, as when a page is fetched again, counts once."""
    corpus = corpus_rows(web_pages(spark, base_dir), forum_listings(spark, base_dir))
    return keywords(corpus.select("source_name", "text").distinct(), "source_name", "text", top)


def word_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus = corpus_rows(web_pages(spark, base_dir), forum_listings(spark, base_dir))
    # Parse each page once: the summary and the quartiles read the counts several times.
    values = materialize(corpus.select(F.lit("all").alias("_g"), F.col("word_count").cast("double").alias("value")), "word-counts")
    d = profiling.describe(values, ["_g"])
    return d.select(F.col("count").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max")


def _monthly_merge(rows: DataFrame, name: str, key: list[str], newer: list[str]) -> DataFrame:
    """Merge ``rows`` into a fresh keyed table, month by month as they were fetched, and return its current rows."""
    from ..operators.upsert import append_rows, latest_rows, read_rows
    from .prices import utc_month
    spark = rows.sparkSession
    path = scratch_dir(spark, name)
    fetched = materialize(rows.withColumn("_month", utc_month("fetched_at")), "fetched-rows")
    for month in [r[0] for r in fetched.select("_month").distinct().orderBy("_month").collect()]:
        append_rows(latest_rows(fetched.where(F.col("_month") == month).drop("_month"), key, newer), path)
    return latest_rows(read_rows(spark, path, rows.schema), key, newer)


def web_page_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per URL from its latest successful fetch (ties: greatest page_id),
    kept current by monthly merges; failed fetches never replace a row."""
    rows = web.html_rows(web_pages(spark, base_dir)).select("url", "page_id", "fetched_at", "source_name", "title", "text")
    return _monthly_merge(rows, "page-table", ["url"], ["fetched_at", "page_id"])


def forum_post_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id from the latest listing that holds it (ties: greatest
    listing_id, then pos), kept current by monthly merges."""
    rows = forum.flatten_listings(forum_listings(spark, base_dir)).where(F.col("post_id").isNotNull() & (F.col("post_id") != ""))
    rows = rows.select("post_id", "listing_id", "fetched_at", "url", "title", "text", "pos")
    return _monthly_merge(rows, "post-table", ["post_id"], ["fetched_at", "listing_id", "pos"]).drop("pos")
