"""Words that set one group of texts apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize


def keywords(texts: DataFrame, group: str, text: str, top: int = 20) -> DataFrame:
    """The ``top`` words of each group by log-likelihood ratio, among those more frequent there than elsewhere.

    Words are runs of letters and combining marks, lower-cased.  Equal scores, rounded to six
    decimals, are ordered by the word.  Null texts have no words."""
    words = texts.select(group, F.explode(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"))).alias("word"))
    counts = materialize(words.groupBy(group, F.lower("word").alias("keyword")).agg(F.count("*").alias("a")), "word-counts")
    sizes = counts.groupBy(group).agg(F.sum("a").cast("double").alias("c"))
    everywhere = counts.groupBy("keyword").agg(F.sum("a").alias("w"))
    total = F.lit(float(counts.agg(F.sum("a")).first()[0] or 0))
    a, b, c, w = F.col("a"), F.col("w") - F.col("a"), F.col("c"), F.col("w")
    score = 2 * (a * F.ln(a * total / (c * w)) + F.when(b > 0, b * F.ln(b * total / ((total - c) * w))).otherwise(0.0))
    scored = counts.join(everywhere, "keyword").join(bounded_broadcast(sizes), group).where(a * total > c * w).select(
        group, "keyword", a.alias("occurrences"), b.alias("elsewhere"), F.round(score, 6).alias("score"))
    best = Window.partitionBy(group).orderBy(F.desc("score"), "keyword")
    return scored.withColumn("keyword_rank", F.row_number().over(best)).where(F.col("keyword_rank") <= top).select(
        group, "keyword_rank", "keyword", "occurrences", "elsewhere", "score")
