"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``a``, ``b``: for every linked id but the smallest of its component, that smallest id.

    Links come as columns ``a`` and ``b``.  Each round points the neighbours of an id to
    the smallest of them, first the larger ones and then the smaller ones, which at
    least halves long chains."""
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = materialize(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("b"))
        smaller = larger.withColumnRenamed("b", "c").join(least, "a").where("c <> b").select(F.col("c").alias("a"), "b")
        links = materialize(smaller.unionByName(least).distinct(), "links")
