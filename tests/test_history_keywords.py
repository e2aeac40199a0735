"""Versions of claims and keywords of sources against plain loops."""

import math
import random
from collections import Counter

import pandas as pd

from fieldkit.operators.history import versions
from fieldkit.operators.keywords import keywords
from fieldkit.plans import claims, corpus
from fieldkit.sources.claims import CLAIM_COLUMNS

from .compare import assert_same


def test_versions(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), at, rng.choice([None, "a", "b"]), rng.choice([None, 1.0])) for at in range(60)]
    want, last = [], {}
    for key, at, x, y in rows:
        if key in last and (last[key][4], last[key][5]) == (x, y):
            continue
        if key in last:
            last[key][3] = at
        last[key] = [key, last[key][1] + 1 if key in last else 1, at, None, x, y]
        want.append(last[key])
    cols = ["k", "version", "valid_from", "valid_to", "x", "y"]
    got = versions(spark.createDataFrame(rows, "k int, at int, x string, y double").repartition(3), "k", ["at"], ["x", "y"])
    assert_same(got.select(*cols), pd.DataFrame(want, columns=cols, dtype=object), ["k", "version"])


def test_current_versions_are_the_latest_claims(spark, sf01, tmp_path):
    history = claims.claims_history(spark, sf01, str(tmp_path))
    current, latest = (df.select(*CLAIM_COLUMNS) for df in (history.where("valid_to IS NULL"), claims.claims_latest(spark, sf01)))
    assert current.count() == latest.count() and current.exceptAll(latest).isEmpty()
    assert history.where("version > 1").count() > 0
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == claims.claims_quarantine(spark, sf01).count()


def test_keywords(spark):
    rng = random.Random(5)
    texts = [(g, " ".join(rng.choice(f"É{g} éa Same same über ab cd ef".split()) + rng.choice([",", "7", ""]) for _ in range(40))) for g in "pqqr" for _ in range(3)]
    texts += [("p", None), ("s", ""), ("t", "solo")]
    counts = {}
    for g, text in texts:
        for word in (text or "").replace(",", " ").replace("7", " ").split():
            counts.setdefault(g, Counter())[word.lower()] += 1
    total, want = sum(sum(c.values()) for c in counts.values()), []
    for g, own in counts.items():
        c, found = sum(own.values()), []
        for word, a in own.items():
            b = sum(o[word] for o in counts.values()) - a
            e, f = c * (a + b) / total, (total - c) * (a + b) / total
            if a > e:
                found.append((-round(2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), 6), word, a, b))
        want += [(g, i + 1, word, a, b, -score) for i, (score, word, a, b) in enumerate(sorted(found)[:3])]
    cols = ["g", "keyword_rank", "keyword", "occurrences", "elsewhere", "score"]
    got = keywords(spark.createDataFrame(texts, "g string, t string"), "g", "t", 3)
    assert_same(got, pd.DataFrame(want, columns=cols), ["g", "keyword_rank"], abs_=2e-6)
    assert keywords(spark.createDataFrame([], "g string, t string"), "g", "t").isEmpty()


def test_each_source_has_its_keywords(spark, sf01):
    got = corpus.source_keywords(spark, sf01, 5).toPandas()
    assert got.groupby("source_name").keyword_rank.max().max() == 5 and (got.score > 0).all()
