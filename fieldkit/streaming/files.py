"""Streams of stored files: claims CSV files and paged documents.

Files arrive as rows of Parquet files (path, modified_at, content), so that an empty
file is a row like any other.  Each micro-batch writes its rows under its own batch id,
and readers take each batch once, so outputs hold every input exactly once across stops
and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.upsert import read_batch_outputs, write_batch_output
from ..session import materialize
from ..sources import claims as C
from ..sources import documents as D
from .runner import landed_rows, run_available


def run_claims_stream(spark: SparkSession, landing: str, root: str) -> None:
    """Parse each landed claims file into ``root/claims`` and its rejected
    records into ``root/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(C.parse_claims(batch), "parsed-claims")
        write_batch_output(C.claims_table(parsed), f"{root}/claims", f"b{batch_id}")
        write_batch_output(C.quarantined_claims(parsed), f"{root}/quarantine", f"b{batch_id}")
    run_available(landed_rows(spark, landing, C.FILE_SCHEMA), handle, f"{root}/_progress")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every batch's rows of a streamed output, each batch once."""
    return read_batch_outputs(spark, path)


def run_document_stream(spark: SparkSession, landing: str, fragments: DataFrame,
                        root: str, text_root: str) -> None:
    """Extract each landed document's text (recognised fragments for blank
    ones), write its text file once under ``text_root`` and its row to
    ``root/documents``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = D.with_ocr_fallback(D.document_texts(batch), fragments)
        docs = materialize(docs.select("path", "txt_path", "n_pages", "needs_ocr", "text", "error"), "texts")
        earlier = read_batch_outputs(spark, f"{root}/written", D.WRITTEN_SCHEMA, every_attempt=True)
        write_batch_output(D.write_text_files(docs, text_root, earlier), f"{root}/written", f"b{batch_id}")
        write_batch_output(docs, f"{root}/documents", f"b{batch_id}")
    run_available(landed_rows(spark, landing, D.FILE_SCHEMA), handle, f"{root}/_progress")
