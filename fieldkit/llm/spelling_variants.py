"""Words that differ by one letter, and the spelling that stands for each group of them.

Two tries, one of the words and one of the words read backwards, have a node for each
beginning and each end of a word.  Nodes are numbered, so a word with one place skipped is
a pair of numbers: the node before the place and the node after it.  Words with a common
pair differ in that place alone.  The pair of nodes on both sides of a gap between two letters
is the whole word; a word that has this pair with one place skipped has a letter more.
No two words are ever compared, and a pair has at most as many words as the alphabet has letters.

Tries are numbered where the words lie, in sorted order: a word shares the nodes of its
beginning with the word before it and gets new ones for the rest.  One row for each partition
then tells which nodes at its start continue the partition before.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.hashing import positions
from fieldkit.session import materialize

LETTER = "[A-Za-zÀ-ÿ]"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # what the bytes of a text become
DISTINCT = 1 << 17  # different words that a task counts before it hands them on
SHIFT = 40  # nodes and words are numbered from the partition's number times 2**40


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences: runs of Latin letters with A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        runs = re.compile(f"{LETTER}{{{min_length},}}").findall

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                found.update(runs((text.as_py() or b"").translate(LOWER).decode("utf-8", "replace")))
                if len(found) > DISTINCT:
                    yield rows()
                    found.clear()
        yield rows()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def _number_trie(words: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Add to each ``word`` its ``place`` in the order of all words and ``nodes``, from the root to its end.

    The dictionary gives the right number of those nodes that two partitions numbered."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << SHIFT
        last, path, used, place = "", [0], base, base
        for batch in batches:
            nodes = []
            for word in batch["word"].to_pylist():
                shared = _shared(last, word)
                new = len(word) - shared
                path = path[:shared + 1] + list(range(used + 1, used + 1 + new))
                last, used = word, used + new
                nodes.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(range(place, place + len(nodes)), pa.int64()), pa.array(nodes, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "place", "nodes"])
            place += len(nodes)

    fields = ", ".join(f"{name} {kind}" for name, kind in words.dtypes)
    numbered = materialize(words.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(number, f"{fields}, place long, nodes array<long>"), "trie")
    part = F.shiftright("place", SHIFT).alias("part")
    ends = numbered.groupBy(part).agg(F.min("word").alias("first"), F.max("word").alias("last"), F.max_by("nodes", "word").alias("nodes")).orderBy("part").collect()
    same: dict[int, int] = {}
    last, path = "", [0]
    for row in ends:
        # The first word of a partition has its nodes numbered from 1 on.
        for depth in range(1, _shared(last, row["first"]) + 1):
            same[(row["part"] << SHIFT) + depth] = path[depth]
        last, path = row["last"], [same.get(node, node) for node in row["nodes"]]
    return numbered, same


def _renumber(nodes: np.ndarray, same: dict[int, int]) -> np.ndarray:
    if not same:
        return nodes
    old = np.array(sorted(same))
    new = np.array([same[k] for k in sorted(same)])
    at = np.minimum(np.searchsorted(old, nodes), len(old) - 1)
    return np.where(old[at] == nodes, new[at], nodes)


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` of the table, ``n_near`` words that differ by one letter put in, left out or replaced, and the most frequent of them.

    ``words`` has distinct words with their ``n``.  The result adds ``place``, the word's number in
    code-point order, and the ``near_n`` and ``near_place`` of that most frequent word."""
    forward, same_start = _number_trie(words.select("word", "n"))
    backward, same_end = _number_trie(forward.select(F.reverse("word").alias("word"), F.col("place").alias("of")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            size = batch["starts"].value_lengths().to_numpy()
            before = _renumber(batch["starts"].flatten().to_numpy(), same_start)
            first = np.cumsum(size) - size
            # The ends of a word run from the longest to the empty one.
            after = _renumber(batch["ends"].flatten().to_numpy(), same_end)[np.repeat(2 * first + size - 1, size) - np.arange(len(before))]
            gap, skip = np.arange(len(before)), positions(first, size - 1)
            letters = np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), np.uint32)
            # Among equal letters in a row, it does not matter which one is left out.
            leading = np.append(True, letters[1:] != letters[:-1])
            leading[np.cumsum(size - 1)[:-1]] = True
            row = np.repeat(np.arange(len(size)), size)
            row = np.concatenate([row, row[skip]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([before, before[skip]])), pa.array(np.concatenate([after, after[skip + 1]])), batch["place"].take(pa.array(row)), batch["n"].take(pa.array(row)),
                 pa.array(np.concatenate([np.zeros(len(gap), np.int32), 1 + leading.astype(np.int32)]))], ["before", "after", "place", "n", "kind"])

    both = forward.select("place", "word", "n", F.col("nodes").alias("starts")).join(backward.select(F.col("of").alias("place"), F.col("nodes").alias("ends")), "place")
    entries = both.mapInArrow(pairs, "before long, after long, place long, n long, kind int")
    # Larger is more frequent, then earlier in order.
    entry = F.struct("n", (-F.col("place")).alias("minus_place"))

    def entries_of(condition: str):
        return F.sort_array(F.collect_list(F.when(F.expr(condition), entry)), asc=False)

    groups = entries.groupBy("before", "after").agg(
        entries_of("kind > 0").alias("skipped"), entries_of("kind = 2").alias("longer"), F.max(F.when(F.col("kind") == 0, entry)).alias("whole"))
    groups = groups.where("size(skipped) > 1 or (whole is not null and size(longer) > 0)")

    def found(word, n_near, best):
        return F.struct((-word["minus_place"]).alias("place"), n_near.cast("long").alias("n_near"), best.alias("best"))

    replaced = F.when(F.size("skipped") > 1, F.transform("skipped", lambda w, i: found(w, F.size("skipped") - 1, F.when(i == 0, F.get("skipped", F.lit(1))).otherwise(F.get("skipped", F.lit(0))))))
    shorter = F.when(F.col("whole").isNotNull(), F.transform("longer", lambda w: found(w, F.lit(1), F.col("whole"))))
    longer = F.when(F.col("whole").isNotNull() & (F.size("longer") > 0), F.array(found(F.col("whole"), F.size("longer"), F.get("longer", F.lit(0)))))
    near = groups.select(F.explode(F.flatten(F.array_compact(F.array(replaced, shorter, longer)))).alias("f")).groupBy("f.place").agg(F.sum("f.n_near").alias("n_near"), F.max("f.best").alias("best"))
    return forward.select("word", "n", "place").join(near, "place", "left").select(
        "word", "n", "place", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.n").alias("near_n"), (-F.col("best.minus_place")).alias("near_place"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``place`` and ``root`` for the words with a ``form``: the last word that forms lead to.

    Each form is more frequent than its word, so there is no circle, and each round doubles the steps."""
    roots = materialize(forms.select("place", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("place", "root")


def group_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Each frequent enough word of the texts with its ``form`` and ``root``.

    A word's ``form`` is the most frequent word that differs from it by one letter (of equally
    frequent ones the first in code-point order), if that is at least ``times`` as frequent; else
    null.  ``root`` is where forms lead from a word, itself if it has none.  Further columns: ``n``,
    ``n_near`` and ``form_n``.  Null and empty texts have no words; repeated rows count as often
    as they occur.  Without words the result is empty."""
    words = materialize(near_words(materialize(count_words(docs, text_col, min_length, min_count), "words")).withColumn(
        "form", F.when(F.col("near_n") >= times * F.col("n"), F.col("near_place"))), "near-words")
    name = words.select("place", "word")
    roots = _last_forms(words.where("form is not null"))
    led = (words.where("form is not null").select("place", "form").join(roots, "place")
           .join(name.withColumnsRenamed({"place": "form", "word": "form_word"}), "form").join(name.withColumnsRenamed({"place": "root", "word": "root_word"}), "root"))
    return words.drop("form").join(led.select("place", "form_word", "root_word"), "place", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", F.when(F.col("form_word").isNotNull(), F.col("near_n")).alias("form_n"))
