"""Language and toxicity on texts made up for the tests, judged on documents they did not learn from."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from fieldkit.llm import language_id, toxicity
from fieldkit.llm.text import HELD_OUT_FOLD, fold
from pyspark.sql import functions as F

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "ver"], "cc": ["é", "ou", "eau", "ç"]}


def test_languages(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(rng.randint(1, 60))), lang if i % 9 else None, lang) for i in range(600) for lang in [rng.choice(list(SOUNDS))]]
    rows += [(1000, None, "aa", "und"), (1001, "", "aa", "und"), (1002, "12 % 7_", "aa", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    got = docs.select("truth", fold(F.col("doc_id")).alias("fold"), language_id.predict_language(F.col("text"), language_id.fit_languages(docs)).alias("p")).collect()
    assert {r.fold for r in got} == {0, 1, 2, 3}
    held_out = [r for r in got if r.fold == HELD_OUT_FOLD]
    assert sum(r.truth == r.p.lang for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.p.score <= 1 and (r.p.lang == "und") == (r.truth == "und") for r in got)


def test_fold_is_the_crc_of_the_id(spark):
    assert [r[0] for r in spark.range(50).select(fold(F.col("id"))).collect()] == [zlib.crc32(str(i).encode()) % 4 for i in range(50)]


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert docs.select(language_id.predict_language(F.col("text"), language_id.fit_languages(docs)).alias("p")).first().p.lang == "und"


def test_toxicity(spark):
    """Toxic texts hold invented insults: one stem with many endings, most of them new to the model."""
    rng = random.Random(4)

    def text(toxic):
        words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "ren", "sa"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
        for _ in range(1 + len(words) // 30 if toxic else 0):
            words.insert(rng.randrange(len(words)), "grubz" + "".join(rng.choices(["ka", "lo", "ren"], k=2)))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), "x") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9000, None, 0, "x"), (9001, "", 1, "x")], "doc_id long, text string, toxic int, label string")
    labels = docs.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    model = toxicity.fit_toxicity(docs.drop("toxic"), labels)
    got = docs.select("doc_id", "toxic", fold(F.col("doc_id")).alias("fold"), toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    held_out = [r for r in got if r.fold == HELD_OUT_FOLD and r.doc_id < 9000]
    assert sum((r.score >= 0.3) == r.toxic for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got)


def test_shared_backoff_equals_plain_counting(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 40))) for _ in range(30)]
    texts += [None, "", "12 %", texts[0], "abca" * 5000]
    got = toxicity.shared_backoff(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), "text").collect()

    occurs, before = Counter(), defaultdict(set)
    for word in re.findall("[abcé]+", " ".join(t or "" for t in texts)):
        padded = "    " + word + " "
        for end in range(5, len(padded) + 1):
            for size in (3, 4):
                occurs[padded[end - size:end]] += 1
                before[padded[end - size:end]].add(padded[end - size - 1])

    def count(gram):
        return occurs[gram] if gram[0] == " " else len(before[gram])

    def chance(gram):
        same = [count(g) for g in occurs if len(g) == len(gram) and g[:-1] == gram[:-1]]
        return count(gram) / sum(same) if len(gram) == 3 else (count(gram) - 0.75 + 0.75 * len(same) * chance(gram[1:])) / sum(same)

    assert {r.gram for r in got} == {g for g in occurs if len(g) == 4} and len(got) == len({r.gram for r in got})
    assert all(abs(r.p - chance(r.gram)) < 1e-12 for r in got)


def test_toxicity_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity_score(F.col("text"), model)).count() == 0


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity_score(F.col("text"), model)).first()[0] < 1e-6


def test_numerals_are_no_letters(spark):
    model = language_id.LanguageModel(("en",), np.ones((language_id.BUCKETS, 1), np.float32))
    assert model.predict(pd.Series(["½ ² 7", "Ⅷ", "12", None, "", "a½"]))["lang"].tolist() == [language_id.UNKNOWN] * 5 + ["en"]
