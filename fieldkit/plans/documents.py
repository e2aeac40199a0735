"""Paged-document jobs over stored document files and recognised-text
fragments.  Each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text as clean, split_lines, word_count as words
from ..sources import documents as D
from ..operators.upsert import read_batch_outputs, write_batch_output
from ..session import materialize, scratch_dir
from ._io import table

PREVIEW_LINES = 10


def document_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.read_document_files(spark, table(base_dir, "document_files"))


def ocr_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table(base_dir, "ocr_fragments"))


def document_page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.page_rows(document_files(spark, base_dir))


def extracted_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = D.document_texts(document_files(spark, base_dir))
    out = D.with_ocr_fallback(docs, ocr_fragments(spark, base_dir))
    return out.select("path", "txt_path", "n_pages", "needs_ocr", "text", "error")


def document_text_extract(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write each document's text to its ``txt_path`` below ``out/texts`` (``out`` is a
    fresh folder by default) and what became of it to ``out/written``; return the texts."""
    out = out or scratch_dir(spark, "document-texts")
    texts = materialize(extracted_texts(spark, base_dir), "texts")
    earlier = read_batch_outputs(spark, f"{out}/written", D.WRITTEN_SCHEMA, every_attempt=True)
    write_batch_output(D.write_text_files(texts, f"{out}/texts", earlier), f"{out}/written", "all")
    return texts


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracted_texts(spark, base_dir).select(
        "path", words(F.col("text")).alias("words"))


def document_first_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = extracted_texts(spark, base_dir).where(F.col("text").isNotNull())
    lines = F.slice(split_lines(F.col("text")), 1, PREVIEW_LINES)
    return docs.select("path", F.posexplode(lines).alias("_i", "line")).select(
        "path", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    frags = ocr_fragments(spark, base_dir)
    return frags.select("path", "page_no", "seq", "text", clean(F.col("text")).alias("cleaned"))
