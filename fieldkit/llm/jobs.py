"""The text operators applied to whole tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm import byte_bpe, content_dedup, host_quality, language_id, lexical_search, license_scan, near_dedup, sequence_packing, source_mix, toxicity, url_rules
from fieldkit.llm.text import HELD_OUT_FOLD, fold

URL_RULES = (
    url_rules.UrlRule("allow", "com"),
    url_rules.UrlRule("block", "example.com", "/en/"),
    url_rules.UrlRule("allow", "www.example.com", "/en/"),
    url_rules.UrlRule("block", "net", "/es/"),
    url_rules.UrlRule("block", "net", "/fr/"),
)
TOXIC_FROM = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages may be crawled or used, by host and path rules."""
    return url_rules.judge_urls(_table(spark, tables, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules, their own and those for their host."""
    return host_quality.judge_documents(_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often a training mix of one and a half times the corpus takes each document."""
    return source_mix.mix_sources(_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, tables, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables, "labels"))
    return docs.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Which licence notices each document carries."""
    return license_scan.scan_licenses(_table(spark, tables, "documents"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that are equal but for white space, and the one of each group to keep."""
    return content_dedup.find_copies(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, tables, "documents")
    model = language_id.fit_languages(docs)
    return docs.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), language_id.predict_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return sequence_packing.pack_sequences(_table(spark, tables, "documents"), default_tokenizer())


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep."""
    return near_dedup.find_near_copies(_table(spark, tables, "documents"), shingle_words=2)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's byte-level tokens and of the text that they give back."""
    encoder = byte_bpe.BytePairEncoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = byte_bpe.encode_documents(_table(spark, tables, "documents"), encoder)
    return byte_bpe.decode_documents(tokens, encoder).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
