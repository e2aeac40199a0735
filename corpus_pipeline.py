"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, as Parquet, and hands on documents with the
same columns; the last returns the packing plan.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm import content_dedup, language_id, near_dedup, sequence_packing, source_mix
from fieldkit.llm.jobs import default_tokenizer
from fieldkit.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and give the others the language found where ``lang`` is null.

    No language can be told of null texts and those without a letter.  Where no document has a
    language label to learn from, every text with a letter stays as it is."""
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Out of an array: as a plain column, the condition would have each text judged a second time, by a Python worker of its own.
    found = F.explode(F.array(language_id.predict_language(F.col("text"), model))).alias("found")
    judged = docs.select(F.struct("*").alias("doc"), found).where(F.col("found.lang") != language_id.UNKNOWN)
    return judged.select(*(F.coalesce("doc.lang", "found.lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space; null counts as empty."""
    return content_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share.

    Null sources form one source; documents without words are left out."""
    return source_mix.take_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; a null text is an empty one."""
    return sequence_packing.pack_sequences(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
