"""Exact duplicates by sorting the contents.

Texts without their white space are dealt out by sampled splitters and sorted, so
equal texts end up side by side, and each is compared in full with the one before.
A run of equal texts is a group, unless it stands at the border of its partition: such
runs, two for each partition, are put together by their SHA-256.  The splitters also hold
the id, so a text that makes up a third of all rows spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.text import without_spaces
from fieldkit.session import materialize

SHIFT = 40  # runs are numbered from the partition's number times 2**40


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sorted texts by the number of their ``run`` and whether a row is the ``first`` of it."""
    before, run = None, (TaskContext.get().partitionId() << SHIFT) - 1
    for batch in filter(len, batches):
        text = batch["content"]
        first = np.ones(len(text), dtype=bool)
        first[1:] = pc.invert(pc.equal(text[1:], text[:-1])).to_numpy(zero_copy_only=False)
        first[0] = before is None or text[0].as_py() != before
        before, runs = text[-1].as_py(), run + np.cumsum(first)
        run = int(runs[-1])
        yield pa.RecordBatch.from_arrays([batch["id"], batch["digest"], batch["n_chars"], pa.array(runs), pa.array(first)], ["id", "digest", "n_chars", "run", "first"])


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are without white space; null counts as empty.  Of equal
    texts the longest original stays, then the smallest id (null last); of rows that are
    alike in that too, one."""
    content = docs.select(F.col(id_col).cast("long").alias("id"), without_spaces(F.col(text_col)).alias("content"),
                          F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"))
    # Splitters come to the driver, so they hold the first characters and a hash, not whole texts.
    start = [F.substring("content", 1, 16), F.xxhash64("content")]
    dealt = (content.withColumn("digest", F.sha2(F.encode("content", "UTF-8"), 256)).repartitionByRange(*start, F.col("id"))
             .sortWithinPartitions(*start, "content", F.desc("n_chars"), F.asc_nulls_last("id")))
    rows = materialize(dealt.mapInArrow(_number_runs, "id long, digest string, n_chars int, run long, first boolean"), "content-runs")
    rank = F.struct((-F.col("n_chars")).alias("by_length"), F.col("id").isNull().alias("no_id"), "id", "run")
    part = F.shiftright("run", SHIFT).alias("part")
    borders = rows.groupBy(part).agg(F.min("run").alias("a"), F.max("run").alias("z")).select(F.explode(F.array_distinct(F.array("a", "z"))).alias("run"))
    runs = rows.groupBy("run").agg(F.count("*").alias("n"), F.min(F.when(F.col("first"), rank)).alias("best"))
    # Two rows for each partition at most.
    at_border = materialize(rows.where("first").select("run", "digest").join(F.broadcast(borders), "run").join(runs, "run"), "border-runs")
    whole = at_border.groupBy("digest").agg(F.sum("n").alias("all"), F.min("best").alias("best_of_all"), F.count("*").alias("runs")).where("runs > 1")
    whole = at_border.select("run", "digest").join(whole, "digest").select("run", "all", "best_of_all")
    groups = runs.join(F.broadcast(whole), "run", "left").select("run", F.coalesce("all", "n").alias("n"), F.coalesce("best_of_all", "best").alias("best")).where("n > 1")
    alone = F.col("n").isNull()
    return rows.join(groups.withColumnRenamed("run", "of"), F.col("run") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        (alone | F.col("first") & (F.col("run") == F.col("best.run"))).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``find_copies`` keeps, with all their columns."""
    kept = find_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.sha2(F.encode(without_spaces(F.col(text_col)), "UTF-8"), 256).alias("sha"))
    # Rows of one id and one text are copies too; the join leaves them together, so this needs no further shuffle.
    return rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha")), "left_semi").dropDuplicates(["id", "sha"]).select("doc.*")
