"""Near duplicates: documents whose sets of word shingles overlap enough.

One hash function orders all shingles, and a document's sketch is its smallest hashes.

1. Documents with equal sets form a class; only its smallest id goes on.
2. An inverted list holds the documents in whose sketches three hashes follow each other.
   It is sorted by the hash that comes next, then by id, and each document is paired
   with its neighbour there.  So pairs grow with the documents, not with the
   square of a list, however common its shingles are, while documents that are alike
   stand together in most of the lists that they share.
3. The sketch of the union estimates the overlap and drops pairs that are far from it.
4. What is left is compared on the full texts.
5. Links are followed to the smallest id that can be reached.
6. The lists are read again with the groups found so far, with neighbours further away.
7. An exact search finds every link between groups that is still missing.  All shingles get
   one order, common ones last.  Two sets that are alike enough must share a shingle near
   the start of both, so documents meet in the lists of their first shingles, and only if
   what follows there is enough for the overlap.  Members of one group don't meet again.
   Which buckets hold an odd number of shingles, and then how many each holds, rules out most
   pairs before any text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.components import smallest_reachable
from fieldkit.llm.hashing import BYTE_VALUES, hash_strings, mix
from fieldkit.session import bounded_broadcast, materialize

SKETCH = 32
# How far apart in a list documents may meet, and in how many lists of each.  These searches
# put most of a large group together, so that its members don't all meet in the exact one.
SEARCHES = (((1,), 6), ((1, 2, 3, 4), SKETCH))
SAMPLED = 16  # one document in so many tells which shingles are common
COMMON = 1 << 17  # shingles at most
BLOCK = 1000  # rows of a long list that one task compares with the whole list
BUCKETS = 512  # in which the shingles of each set are counted, a multiple of 64
ESTIMATE_SLACK = 0.4  # a pair at the threshold falls below its estimate by this much once in ten million

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_FOLDED = BYTE_VALUES.copy()
_FOLDED[65:91] = _FOLDED[97:123]  # A-Z count as a-z


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the text's word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none."""
    b = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(b) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[b]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    lengths = ends - starts
    letters = b[inside[1:-1].view(bool)]
    word = hash_strings(letters, lengths, _FOLDED)
    n = min(size, len(word))
    shingle = np.full(len(word) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        shingle = mix(shingle * _U(0x9E3779B97F4A7C15) + word[k:len(word) - n + 1 + k])
    return np.unique(shingle >> _U(1)).view(np.int64)


def common_shingles(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> np.ndarray:
    """Hashes of the shingles that a sample of the documents has most often, rarer ones first."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_hashes(text.as_py() or b"", shingle_words))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(SAMPLED)) == 0).select(F.col(text_col).alias("text"))
    often = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON)
    return often.select("shingle").toPandas()["shingle"].to_numpy(np.int64)[::-1]


def sketch_documents(docs: DataFrame, shingle_words: int, similarity: int, common: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` shingles, ``set_a`` and ``set_b`` (a 128-bit sum over the set), ``sketch``, ``firsts``, ``counts`` and ``odd``.

    ``counts`` has one byte for each bucket, the number of shingles that fall into it, and
    ``odd`` one bit, whether that number is odd.
    ``firsts`` are the first shingles in an order that puts the ``common`` ones last: as many
    as a set may have before the first one that it shares with a set that is alike enough."""
    order = np.argsort(common)
    ordered = np.append(common[order], np.int64(-1))

    def firsts_of(h: np.ndarray) -> np.ndarray:
        at = np.searchsorted(ordered[:-1], h)
        is_common = ordered[at] == h
        return np.concatenate([h[~is_common], common[np.sort(order[at[is_common]])]])[:len(h) + 1 + -similarity * len(h) // 100]

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums, sketches, firsts, counts, odd = [], [], [], [], [], []
            for text in batch["text"].cast(pa.large_binary()):
                h = shingle_hashes(text.as_py() or b"", shingle_words)
                n.append(len(h))
                sums.append((int(h.sum()), int(mix(h.view(np.uint64) + _U(1)).sum().view(np.int64))) if len(h) else (0, 0))
                sketches.append(h[:SKETCH])
                firsts.append(firsts_of(h) if len(h) else h)
                in_bucket = np.bincount(h % BUCKETS, minlength=BUCKETS)
                counts.append(np.minimum(in_bucket, 255).astype(np.uint8).tobytes())
                odd.append(np.packbits((in_bucket & 1).astype(bool)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array([a for a, _ in sums], pa.int64()), pa.array([b for _, b in sums], pa.int64()),
                 lists(sketches), lists(firsts), pa.array(counts, pa.binary()), lists(odd)], ["id", "n", "set_a", "set_b", "sketch", "firsts", "counts", "odd"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sketch, "id long, n long, set_a long, set_b long, sketch array<long>, firsts array<long>, counts binary, odd array<long>")


def _neighbours(similarity: int, gaps: tuple[int, ...]):
    """Pair the rows of each list that stand one of the ``gaps`` apart and are of different groups."""

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            rows = np.hstack([before, np.stack([batch[c].to_numpy() for c in ("list", "id", "n", "group")])])
            if not rows.shape[1]:
                continue
            # Where members of one group follow each other, the first and the last stand for all.
            differs = (rows[0, 1:] != rows[0, :-1]) | (rows[3, 1:] != rows[3, :-1])
            rows = rows[:, np.append(True, differs) | np.append(differs, True)]
            found = [np.zeros((0, 2), dtype=np.int64)]
            for gap in gaps:
                if gap < rows.shape[1]:
                    x, y = rows[:, :-gap], rows[:, gap:]
                    alike = (x[0] == y[0]) & (x[3] != y[3]) & (100 * np.minimum(x[2], y[2]) >= similarity * np.maximum(x[2], y[2]))
                    x, y = x[1][alike], y[1][alike]
                    found.append(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            before = rows[:, -max(gaps):]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return pair_up


def candidate_pairs(sketches: DataFrame, similarity: int, gaps: tuple[int, ...], most_lists: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different ``group`` that stand near each other in the first ``most_lists`` inverted lists of a document."""
    # A set that fits into its sketch is read as a ring: then any two sets that are
    # similar enough have three hashes in a row in common, however small they are.
    s, n = F.col("sketch"), F.size("sketch")

    def at(i: Column) -> Column:
        return F.get(s, F.when(F.col("n") <= SKETCH, i % n).otherwise(i))

    entries = F.transform(F.sequence(F.lit(0), F.least(F.lit(most_lists - 1), F.when(F.col("n") <= SKETCH, n - 1).otherwise(n - 3))),
                          lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("list"), at(i + 3).alias("next")))
    lists = sketches.where("n > 1").select("id", "n", "group", F.explode(entries).alias("e")).select("e.list", "e.next", "id", "n", "group")
    dealt = lists.repartitionByRange("list", "next", "id").sortWithinPartitions("list", "next", "id").select("list", "id", "n", "group")
    return dealt.mapInArrow(_neighbours(similarity, gaps), "a long, b long").distinct()


LISTED = ("list", "id", "group", "left", "n", "before")


def _pairs_within(similarity: int, block: int):
    """Pair the rows of every list that lies within the partition, sorted by list and ``n``.

    Rows of the first and the last list, which may go on in other partitions, and those of
    lists longer than ``block`` are handed on as they are, without a pair."""

    def hand_on(rows: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(rows.shape[1], pa.int64())
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), none, none], [*LISTED, "a", "b"])

    def pairs_of(rows: np.ndarray) -> pa.RecordBatch:
        lists, ids, groups, left, n, before = rows
        found, at, gap = [np.zeros((0, 2), dtype=np.int64)], np.arange(len(ids)), 1
        while len(at):
            at = at[at + gap < len(ids)]
            # Sets further on in the list are larger still, so what ends here ends for good.
            at = at[(lists[at] == lists[at + gap]) & (100 * n[at] >= similarity * n[at + gap])]
            to = at + gap
            # Two sets that share the shingle before, too, have met there already.
            new = (groups[at] != groups[to]) & ((before[at] != before[to]) | (before[at] < 0))
            new &= np.minimum(left[at], left[to]) * (100 + similarity) >= similarity * (n[at] + n[to])
            x, y = ids[at[new]], ids[to[new]]
            found.append(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1))
            gap += 1
        pairs = np.unique(np.concatenate(found), axis=0)
        none = pa.nulls(len(pairs), pa.int64())
        return pa.RecordBatch.from_arrays([*[none] * len(LISTED), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], [*LISTED, "a", "b"])

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passed = np.zeros((len(LISTED), 0), dtype=np.int64), None
        for batch in batches:
            rows = np.hstack([held, np.stack([batch[c].to_numpy() for c in LISTED])])
            if not rows.shape[1]:
                continue
            lists, groups = rows[0], rows[2]
            passed = lists[0] if passed is None else passed
            starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
            sizes = np.diff(np.append(starts, len(lists)))
            mixed = np.repeat(np.logical_or.reduceat(groups != np.repeat(groups[starts], sizes), starts), sizes)
            last = lists == lists[-1]
            on = (lists == passed) | ((np.repeat(sizes, sizes) > block) & (mixed | last))
            passed = lists[-1] if on[-1] else passed
            held = rows[:, last & ~on]
            yield hand_on(rows[:, on])
            yield pairs_of(rows[:, mixed & ~last & ~on])
        yield hand_on(held)

    return pair_up


def missing_pairs(classes: DataFrame, similarity: int, block: int = BLOCK) -> DataFrame:
    """All pairs ``a`` < ``b`` of different ``group`` whose sets may be alike enough, each by the first shingle they share.

    The lists are sorted over all partitions, so that most are paired up where they lie.
    Only those that are long or cross a border are joined, in blocks of ``block`` rows."""
    rows = classes.select("id", "n", "group", "firsts", F.posexplode("firsts").alias("at", "list")).select(
        "list", "id", "group", (F.col("n") - F.col("at")).alias("left"), "n", F.when(F.col("at") > 0, F.get("firsts", F.col("at") - 1)).otherwise(-1).alias("before"))
    dealt = rows.repartitionByRange("list", "n", "id").sortWithinPartitions("list", "n")
    found = materialize(dealt.mapInArrow(_pairs_within(similarity, block), ", ".join(f"{c} long" for c in (*LISTED, "a", "b"))), "listed-pairs")
    rows = found.where("a is null").select(*LISTED)
    # Where all rows of a list share the shingle before, they have met there already.
    met = (F.min("before") == F.max("before")) & (F.min("before") >= 0)
    lists = rows.groupBy("list").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), (F.min("group") < F.max("group")).alias("mixed"), met.alias("met"))
    lists = materialize(lists.where("mixed and not met").select("list", "blocks"), "mixed-lists")
    rows = rows.join(bounded_broadcast(lists), "list")
    # Each row of a long list is in one block on the left and in all blocks on the right.
    x = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks").alias("x")
    y = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks").alias("y")
    enough = F.least("x.left", "y.left") * (100 + similarity) >= similarity * (F.col("x.n") + F.col("y.n"))
    first = (F.col("x.before") < 0) | (F.col("x.before") != F.col("y.before"))
    joined = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.block") == F.col("y.block")) & (F.col("x.id") < F.col("y.id"))
                    & (F.col("x.group") != F.col("y.group")) & enough & first).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return found.where("a is not null").select("a", "b").unionByName(joined).distinct()


def differ_little(pairs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """The pairs that the buckets with an odd number of shingles don't rule out.

    Each such bucket of one set that is even in the other holds a shingle that they don't share."""
    a, b = (classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("odd").alias(f"odd_{x}")) for x in "ab")
    apart = sum(F.bit_count(F.get("odd_a", F.lit(i)).bitwiseXOR(F.get("odd_b", F.lit(i)))) for i in range(BUCKETS // 64))
    return pairs.join(a, "a").join(b, "b").where(apart * (100 + similarity) <= (F.col("n_a") + F.col("n_b")) * (100 - similarity)).select("a", "b")


def _may_overlap(similarity: int):
    """Whether two sets may be alike enough: they share no more than the sum of the smaller counts, bucket by bucket."""

    @F.pandas_udf("boolean")
    def may_overlap(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(c), np.uint8).reshape(-1, BUCKETS) for c in (a, b))
        least, n_a, n_b = np.minimum(x, y), n_a.to_numpy(), n_b.to_numpy()
        # A count of 255 stands for any larger one, so where both are full nothing is known.
        shared = np.where((least == 255).any(axis=1), np.minimum(n_a, n_b), least.sum(axis=1, dtype=np.int64))
        return pd.Series(shared * (100 + similarity) >= similarity * (n_a + n_b))

    return may_overlap


def _shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode("utf-8", "replace").lower().split()
    return {tuple(words)} if 0 < len(words) < size else set(zip(*(words[k:] for k in range(size)), strict=False))


def find_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``n_shingles``, ``component_id`` (the smallest id that links
    lead to, itself included) and ``kept`` (whether that is its own).

    Two documents are linked if their shingle sets have at least ``similarity`` percent of
    their union in common; the neighbour searches are laid out for 70 and more, the exact one for any.  Texts that are null or
    have no words are linked with nothing.  Repeated ids share their component."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last, x = [], None, set()
        for s, t in zip(a, b, strict=True):
            if s is not last and s != last:
                last, x = s, _shingles(s, shingle_words)
            y = _shingles(t, shingle_words)
            both = len(x & y)
            out.append(both > 0 and 100 * both >= similarity * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    sketches = materialize(sketch_documents(docs, shingle_words, similarity, common_shingles(docs, shingle_words, id_col, text_col), id_col, text_col), "sketches")
    same_set = ["n", "set_a", "set_b"]
    classes = materialize(sketches.where("n > 0 and id is not null").groupBy(*same_set, "sketch", "firsts", "counts", "odd").agg(F.min("id").alias("id"), F.count("*").alias("members")), "set-classes")
    sketch_a, sketch_b = (classes.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    shared, union = F.array_intersect("sketch_a", "sketch_b"), F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, shared)) / F.size(union)

    def likely_among(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.join(sketch_a, "a").join(sketch_b, "b").where(estimate >= similarity / 100 - ESTIMATE_SLACK).select("a", "b"), "likely-pairs")

    def links(likely: DataFrame) -> DataFrame:
        needed = bounded_broadcast(materialize(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "ids-to-compare"))
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(needed, "id")
        texts = materialize(texts.dropDuplicates(["id"]), "texts-to-compare")
        return (likely.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
                .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b").where(similar("text_a", "text_b")).select("a", "b"))

    near = tried = docs.sparkSession.createDataFrame([], "a long, b long")

    def grouped() -> DataFrame:
        return classes.join(near.withColumnsRenamed({"a": "id", "b": "root"}), "id", "left").withColumn("group", F.coalesce("root", "id"))

    for gaps, lists in SEARCHES:
        pairs = materialize(candidate_pairs(grouped(), similarity, gaps, lists).join(tried, ["a", "b"], "left_anti"), "pairs")
        near, tried = smallest_reachable(near.unionByName(links(likely_among(pairs)))), tried.unionByName(pairs)
    # Nearly all pairs of the exact search only share common shingles; their counts tell, and no text moves.
    counts_a, counts_b = (classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("counts").alias(f"counts_{x}")) for x in "ab")
    missing = materialize(differ_little(missing_pairs(grouped(), similarity), classes, similarity), "missing-pairs")
    missing = missing.join(counts_a, "a").join(counts_b, "b").where(_may_overlap(similarity)("counts_a", "counts_b", "n_a", "n_b")).select("a", "b")
    near = smallest_reachable(near.unionByName(links(materialize(missing, "missing-pairs"))))
    roots = near.withColumnsRenamed({"a": "first", "b": "root"})
    copies = classes.select(*(F.col(c).alias(f"of_{c}") for c in same_set), F.col("id").alias("first"), "members").join(roots, "first", "left").where("members > 1 or root is not null")
    found = sketches.join(copies, [F.col(c) == F.col(f"of_{c}") for c in same_set], "left")
    component = F.coalesce("root", "first", "id")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that ``find_near_copies`` keeps: one of each group, with all columns."""
    dropped = find_near_copies(docs, id_col=id_col, **options).where("not kept").select(F.col(id_col).alias("dropped"))
    return docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id")).join(dropped, F.col("id") == F.col("dropped"), "left_anti").select("doc.*")
