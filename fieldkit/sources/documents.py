"""Stored paged documents: decode, split into pages, assemble text, route blank
(image-only) documents to recognised-text fragments, and write text files.

Page texts are UTF-8 separated by form feeds, so decoding and splitting are
JVM-side expressions.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from typing import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])
WRITTEN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("txt_file", T.StringType()),
    T.StructField("status", T.StringType()),
])
FORM_FEED = "\f"


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def text_path(path: Column) -> Column:
    """The path with its last four characters replaced by '.txt'."""
    return F.concat(F.substring(path, F.lit(1), F.greatest(F.length(path) - 4, F.lit(0))),
                    F.lit(".txt"))


def _decoded(content: Column) -> tuple[Column, Column]:
    s = content.cast("string")
    return F.is_valid_utf8(s), s


def page_rows(files: DataFrame) -> DataFrame:
    """One row per page (path, page_no from 1, text, error null); an undecodable
    file gives one row with null page_no and text and error 'decode'."""
    ok, s = _decoded(F.col("content"))
    pages = F.when(ok, F.split(s, FORM_FEED, -1)).otherwise(F.array(F.lit(None).cast("string")))
    out = files.select("path", ok.alias("_ok"), F.posexplode(pages).alias("_pos", "_text"))
    return out.select(
        "path", F.when(F.col("_ok"), F.col("_pos") + 1).cast("int").alias("page_no"),
        F.col("_text").alias("text"),
        F.when(~F.col("_ok"), F.lit("decode")).alias("error"))


def document_texts(files: DataFrame) -> DataFrame:
    """One row per document: txt_path, n_pages, text (pages joined with no
    separator), needs_ocr (text blank after cleaning) and error."""
    ok, s = _decoded(F.col("content"))
    pages = F.split(s, FORM_FEED, -1)
    text = F.when(ok, F.array_join(pages, ""))
    return files.select(
        "path", text_path(F.col("path")).alias("txt_path"),
        F.when(ok, F.size(pages)).cast("int").alias("n_pages"),
        F.when(ok, clean_text(text) == F.lit("")).alias("needs_ocr"),
        text.alias("text"),
        F.when(~ok, F.lit("decode")).alias("error"))


def ocr_text(fragments: DataFrame) -> DataFrame:
    """Per path: recognised fragments in page and reading order, each followed
    by a line break; repeated (path, page_no, seq) rows count once (greatest
    text) and null fragments are ignored."""
    frags = (fragments.where(F.col("text").isNotNull())
             .groupBy("path", "page_no", "seq").agg(F.max("text").alias("text")))
    ordered = F.array_sort(F.collect_list(F.struct("page_no", "seq", "text")))
    return frags.groupBy("path").agg(
        F.array_join(F.transform(ordered, lambda f: F.concat(f["text"], F.lit("\n"))), "")
        .alias("_ocr"))


def with_ocr_fallback(docs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Append recognised text to documents that need it; others are untouched."""
    blank = docs.where(F.col("needs_ocr")).select("path")
    frags = fragments.join(blank, "path", "left_semi")
    ocr = ocr_text(frags)
    out = docs.join(ocr, "path", "left")
    return out.withColumn(
        "text", F.when(F.col("needs_ocr") & F.col("_ocr").isNotNull(),
                       F.concat(F.col("text"), F.col("_ocr"))).otherwise(F.col("text"))
    ).drop("_ocr")


def own_name(path: str) -> str:
    """A text file's name that belongs to this path alone, whatever other files are called."""
    return f"{path}.{hashlib.sha256(path.encode()).hexdigest()[:16]}.txt"


def write_text_files(df: DataFrame, root: str, earlier: DataFrame | None = None) -> DataFrame:
    """Write each row's ``text`` as a UTF-8 file at ``root/txt_path``.

    ``root`` may be in any store that pyarrow can open; on a cluster it must be shared.
    Files are written once: one already present is left alone, so a restarted run skips
    documents it wrote before.  Of documents with one ``txt_path``, the one that ``earlier``
    (rows that former calls returned) names for that file is written there, or else the first
    by path, and the others under their whole path with a hash of it behind.  Returns
    (path, txt_file, status) with status 'written', 'skipped', 'clash' (written under the
    other name) or 'no text'."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            out = []
            for path, rel, clash, text in zip(pdf["path"], pdf["txt_path"], pdf["clash"], pdf["text"]):
                target = f"{base}/{(own_name(path) if clash else rel).lstrip('/')}"
                status = "clash" if clash else "written"
                if not isinstance(text, str):
                    status = "no text"
                elif store.get_file_info(target).type != pafs.FileType.NotFound:
                    status = "skipped"
                else:
                    store.create_dir(os.path.dirname(target), recursive=True)
                    part = f"{target}.part-{uuid.uuid4().hex}"
                    with store.open_output_stream(part) as fh:
                        fh.write(text.encode("utf-8"))
                    store.move(part, target)
                out.append((path, target, status))
            yield pd.DataFrame(out, columns=["path", "txt_file", "status"])

    texts = df.select("path", "txt_path", "text")
    first = texts.groupBy(F.col("txt_path").alias("_txt")).agg(F.min("path").alias("_first"))
    if earlier is not None:
        base = pafs.FileSystem.from_uri(root)[1]
        owners = earlier.where("status <> 'no text'").groupBy(F.col("txt_file").alias("_file")).agg(F.min("path").alias("_owner"))
        target = F.concat(F.lit(f"{base}/"), F.ltrim(F.col("_txt"), F.lit("/")))
        first = first.join(owners, target == F.col("_file"), "left").select("_txt", F.coalesce("_owner", "_first").alias("_first"))
    named = texts.join(first, F.col("txt_path") == F.col("_txt"), "left").select(
        "path", "txt_path", F.coalesce(F.col("path") != F.col("_first"), F.lit(False)).alias("clash"), "text")
    return named.mapInPandas(run, WRITTEN_SCHEMA)
