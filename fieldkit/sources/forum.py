"""Stored forum listings (JSON payloads) -> one corpus row per listed post.

Parsing is JVM-side with ``from_json``; a payload that is not a JSON object gives
no rows, a listing without ``data.children`` gives none, and a child without a
post object gives a row of empty text pointing at the listing's URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text

# Site prefix of post permalinks.
SITE = "https://forum.example"

# Elements of the listing stay text at first, so one of another kind doesn't cost the others.
PAYLOAD = T.StructType([T.StructField("data", T.StructType([T.StructField("children", T.ArrayType(T.StringType()))]))])
CHILD = T.StructType([T.StructField("data", T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("permalink", T.VariantType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
]))])


def _text_only(value: Column) -> Column:
    """A JSON value that is a string; a number, say, is no post id and no link."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parses(payload: Column) -> Column:
    """True when the payload is one JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.json_object_keys(payload).isNotNull() & F.coalesce(alone, F.lit(False))


def flatten_listings(listings: DataFrame) -> DataFrame:
    """listing_id, pos (from 1), post_id, fetched_at and the corpus columns."""
    ok = listings.where(parses(F.col("payload")))
    parsed = ok.select("listing_id", "community", "listing_url", "fetched_at",
                       F.from_json("payload", PAYLOAD, {"mode": "PERMISSIVE"}).alias("j"))
    rows = parsed.select("listing_id", "community", "listing_url", "fetched_at",
                         F.posexplode("j.data.children").alias("_pos", "_text"))
    rows = rows.withColumn("_child", F.from_json("_text", CHILD, {"mode": "PERMISSIVE"}))
    post = F.col("_child.data")
    link = _text_only(post["permalink"])
    url = F.when(link.isNotNull() & (link != ""), F.concat(F.lit(SITE), link)).otherwise(
        F.col("listing_url"))
    return rows.select(
        "listing_id", (F.col("_pos") + 1).cast("int").alias("pos"),
        F.lit("forum").alias("source_type"),
        F.concat(F.lit("forum:r/"), F.col("community")).alias("source_name"),
        url.alias("url"), clean_text(post["title"]).alias("title"),
        clean_text(post["selftext"]).alias("text"),
        _text_only(post["id"]).alias("post_id"), "fetched_at")
