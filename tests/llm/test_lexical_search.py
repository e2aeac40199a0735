import math
import random
import re
from collections import Counter

from fieldkit.llm import lexical_search
from tests.llm.rows import documents, some_words

ITEMS = "item_id long, text string, rank string, score string"


def ranked(docs, items, top):
    """The definition, document by document."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    counts = [(r[0], Counter(term.findall((r[1] or "").translate(lower)))) for r in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, df = sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 10 + 90 * n * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(term.findall((text or "").translate(lower))) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_equals_scoring_every_document(spark, monkeypatch):
    rows, table = documents(spark, seed=5, n=250)
    rows += [(2000 + i, "Ünï the same words, aba beb", None, None, "x", "y", "z") for i in range(40)]
    rng = random.Random(2)
    items = [(i, " ".join(some_words(rng, rng.choice([1, 4, 30])))) for i in range(12)] + [(50, None), (51, ""), (52, "nowhere-found"), (53, "ABA? ünï, aba"), (54, rows[3][1])]
    frame = spark.createDataFrame([(*i, "r", "s") for i in items], ITEMS)
    expected = ranked(rows, items, 10)
    assert sorted(map(tuple, lexical_search.rank_documents(table(rows).repartition(5), frame).collect())) == expected
    # Items searched in several passes, and classes scored a few at a time, give the same.
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "ROWS_AT_ONCE", 9)
    assert sorted(map(tuple, lexical_search.rank_documents(table(rows), frame).collect())) == expected


def test_no_documents_or_no_items(spark):
    rows, table = documents(spark)
    items = spark.createDataFrame([(1, "aba beb", "r", "s")], ITEMS)
    assert lexical_search.rank_documents(table([]), items).isEmpty()
    assert lexical_search.rank_documents(table(rows), items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_search.rank_documents(table(rows), items.where("false")).isEmpty()
