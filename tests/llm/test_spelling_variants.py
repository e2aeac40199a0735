import random
import re
from collections import Counter

from fieldkit.llm import spelling_variants
from tests.llm.rows import documents


def near(a, b):
    """Whether one letter put in, left out or replaced makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, min_length, min_count, times):
    """The definition, word by word."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    alike = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in alike.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(alike[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def found(frame):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in frame.collect())


def texts_of(seed, n):
    """Made-up words with few letters, so that many are alike, some far more frequent than others."""
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abé") for _ in range(rng.randint(2, 7))) for _ in range(250)]
    return [" ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in (pool[int(rng.random() ** 4 * len(pool))] for _ in range(60))) for _ in range(n)]


def test_equals_comparing_all_words(spark):
    texts = [*texts_of(1, 60), None, "", " 12 ", "x" * 5000, "x" * 5000, "x" * 4999 + "y " * 2, "x" * 4999 + "y"]
    frame = spark.createDataFrame([(i, t, "w", "p") for i, t in enumerate(texts)], "doc_id long, text string, word string, place string")
    assert found(spelling_variants.group_variants(frame, min_length=3, times=2)) == variants(texts, 3, 2, 2)


def test_partitions_and_batches_do_not_show(spark, monkeypatch):
    texts = texts_of(2, 40)
    expected = variants(texts, 2, 1, 3)
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    monkeypatch.setattr(spelling_variants, "DISTINCT", 10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for partitions in (1, 37):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            assert found(spelling_variants.group_variants(frame, min_length=2, min_count=1, times=3)) == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_texts_without_words(spark):
    rows, table = documents(spark)
    assert spelling_variants.group_variants(table([])).isEmpty()
    assert spelling_variants.group_variants(table(rows), min_length=10**6).columns == ["word", "form", "root", "n", "n_near", "form_n"]
