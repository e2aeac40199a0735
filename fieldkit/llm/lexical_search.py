"""The documents that match each query text best, by the words that they share.

Few of a document's words occur in any query, so documents that differ in the others
score alike.  Each document shrinks to how often it has each word of the queries, and to
a whole number ``m`` for its length.  Documents in which both are equal form a class:
they are grouped by a hash and compared in full.  A class is scored once, and at the end
the best classes give their members in the order of their ids.

A word that ``df`` of ``N`` documents hold weighs ``w = floor(1000 ln((2N+2) / (2df+1)))``.
With ``tf`` occurrences it adds ``w * (10**9 tf div (1000 tf + 8m))`` to the score, where
``m = 10 + 90 n N div L`` for a document of ``n`` words, all documents together having ``L``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldkit.llm.hashing import positions
from fieldkit.session import materialize

QUERIES_AT_ONCE = 1000  # queries that are searched in one pass over the documents
ROWS_AT_ONCE = 256  # classes that a task scores at once

# What a word's bytes become: ASCII letters lower-cased, digits and all beyond ASCII as they are, the rest a space.
_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of any characters beyond ASCII; A-Z lower-cased."""
    return text.translate(_BYTES).split()


def _word_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` words and ``counts`` of each document that has words: pairs of 32-bit numbers, a word and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, counts = [], []
            for text in batch["text"].cast(pa.large_binary()):
                found = words(text.as_py() or b"")
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                n.append(len(found))
                counts.append(np.array(sorted(held.items()), dtype="<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), pa.array(counts, pa.binary())], ["id", "n", "counts"])

    return docs.mapInArrow(count, "id long, n long, counts binary").where("n > 0")


def _holders(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` words."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, dtype=np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch["counts"].to_pylist()), "<i4")[::2], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(df)), pa.array(df[df > 0])], ["word", "df"])

    out = np.zeros(size, dtype=np.int64)
    found = counted.select("counts").mapInArrow(hold, "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).toPandas()
    out[found["word"]] = found["df"]
    return out


def _best_classes(classes: DataFrame, queries: list[list[int]], weights: np.ndarray, top: int) -> DataFrame:
    """For each query, the ``top`` classes of every task: ``query``, ``score``, ``first``, ``m`` and ``counts``."""
    of_word = sorted((word, q) for q, held in enumerate(queries) for word in held)
    in_query = np.array([q for _, q in of_word], dtype=np.int64)
    n_queries = np.bincount([word for word, _ in of_word], minlength=len(weights))
    starts = np.cumsum(n_queries) - n_queries

    def keep_best(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.lexsort((rows["first"], -rows["score"], rows["query"]))
        query = rows["query"][order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return {name: column[order[rank < top]] for name, column in rows.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {"query": np.zeros(0, np.int64), "score": np.zeros(0, np.int64), "first": np.zeros(0, np.int64), "m": np.zeros(0, np.int64), "counts": np.zeros(0, object)}
        to_beat = np.ones(len(queries))
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                counts = batch["counts"].to_pylist()
                first, m = batch["first"].to_numpy(), batch["m"].to_numpy()
                word, tf = np.frombuffer(b"".join(counts), "<i4").astype(np.int64).reshape(-1, 2).T
                row = np.repeat(np.arange(len(counts)), [len(c) // 8 for c in counts])
                gain = weights[word] * (10**9 * tf // (1000 * tf + 8 * m[row]))
                held_by = n_queries[word]
                cell = np.repeat(row * len(queries), held_by) + in_query[positions(starts[word], held_by)]
                # Sums of whole numbers below 2**53 are exact in doubles.
                scores = np.bincount(cell, np.repeat(gain, held_by), len(counts) * len(queries)).reshape(len(counts), -1)
                row, query = np.nonzero(scores >= to_beat)
                held = np.empty(len(counts), dtype=object)
                held[:] = counts
                new = {"query": query, "score": scores[row, query].astype(np.int64), "first": first[row], "m": m[row], "counts": held[row]}
                best = keep_best({name: np.concatenate([best[name], new[name]]) for name in best})
                full, n = np.unique(best["query"], return_counts=True)
                last = np.cumsum(n) - 1
                to_beat[full[n == top]] = best["score"][last[n == top]]
        yield pa.RecordBatch.from_arrays([pa.array(c.tolist(), pa.binary()) if name == "counts" else pa.array(c) for name, c in best.items()], list(best))

    return classes.select("first", "m", "counts").mapInArrow(score, "query long, score long, first long, m long, counts binary")


def _search(docs: DataFrame, texts: dict, top: int, item_field: T.StructField) -> DataFrame:
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    queries = [[numbers.setdefault(word, len(numbers)) for word in sorted(held)] for held in texts.values()]
    counted = materialize(_word_counts(docs, numbers), "query-words")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in _holders(counted, len(numbers))], dtype=np.int64)
    counted = counted.where("id is not null and length(counts) > 0").withColumn("m", F.expr(f"10 + (90 * n * {n_docs}L) div {max(n_words, 1)}L")).withColumn("hash", F.xxhash64("m", "counts"))
    one_class = ["hash", "m", "counts"]
    classes = counted.groupBy(*one_class).agg(F.min("id").alias("first"))
    # A class beyond the first ``top`` has that many documents before its own.
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    best = _best_classes(classes, queries, weights, top).withColumn("at", F.row_number().over(by_score)).where(F.col("at") <= top)
    best = materialize(best.select("query", "score", F.xxhash64("m", "counts").alias("hash"), "m", "counts"), "best-classes")
    # At most ``top`` numbers for each of the queries searched at once.
    maybe = counted.join(F.broadcast(best.select("hash").distinct()), "hash")
    members = maybe.withColumn("at", F.row_number().over(Window.partitionBy(*one_class).orderBy("id"))).where(F.col("at") <= top)
    found = best.join(members, one_class).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= top)
    items = spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("query", T.LongType()), T.StructField("item", item_field.dataType)]))
    return found.join(F.broadcast(items), "query").select("item", "rank", "id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Equal scores stand in the order of the ids; documents that score nothing are left out, so
    an item may have fewer rows or none.  Rows of ``items`` with one id, null included, are one
    item.  Null texts have no words.  Documents without an id count but are not listed.
    Repeated rows count, and are listed, as often as they occur."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = -(-items.count() // QUERIES_AT_ONCE)
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64(item_col), F.lit(blocks)) == block) if blocks > 1 else items
        texts: dict = {}
        for item, text in mine.select(item_col, item_text_col).collect():
            texts.setdefault(item, set()).update(words((text or "").encode("utf-8", "replace")))
        if any(texts.values()):
            part = _search(docs, texts, top, items.schema[item_col])
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], T.StructType([T.StructField("item", items.schema[item_col].dataType), T.StructField("rank", T.IntegerType()),
                                                                    T.StructField("id", T.LongType()), T.StructField("score", T.LongType())]))
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
