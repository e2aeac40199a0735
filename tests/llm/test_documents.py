"""The document operators against plain Python versions, on made-up rows."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldkit.llm import content_dedup, host_quality, near_dedup, source_mix
from tests.llm.rows import COLUMNS, documents, split


@pytest.fixture(scope="module")
def rows(spark):
    made, to_df = documents(spark)
    return made, to_df(made)


def test_quality_counts(rows):
    made, df = rows

    def expected(text):
        text = text or ""
        words = split(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        lines = [x for x in text.split("\n") if split(x)]
        return (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                len(words) < 10 or 100 * repeated > 20 * len(words))

    got = host_quality.judge_documents(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], *expected(r[1])) for r in made)


def test_bad_hosts_take_their_documents_with_them(spark):
    good = " ".join(f"word{i}" for i in range(20))
    rows = [(i, "bad" if i < 40 else f"fine{i % 5}", good if i % 10 == 0 or i >= 40 else "no text", ) for i in range(200)] + [(900, "new", "no text"), (901, "new", good), (902, None, good)]
    kept = {r.doc_id: r.kept for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert not any(kept[i] for i in range(40))
    assert all(kept[i] for i in range(40, 200)) and kept[902]


def test_exact_copies(rows):
    made, df = rows
    groups = {}
    for r in made:
        groups.setdefault(b"".join(split(r[1])), []).append(r)
    best = {k: min(g, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))[0] for k, g in groups.items()}
    got = content_dedup.find_copies(df).collect()
    want = Counter((r[0], best[k], len(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for r in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)
    left = content_dedup.drop_copies(df)
    assert left.columns == df.columns and sorted(map(str, (r.doc_id for r in left.collect()))) == sorted(map(str, best.values()))


def near_groups(made, size, percent):
    sets = {}
    for r in made:
        w = [x.lower() for x in split(r[1])]
        sets[r[0]] = {tuple(w)} if 0 < len(w) < size else {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
    root = {i: i for i in sets if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in root:
        for b in root:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in root}


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(rows, size):
    made, df = rows
    got = near_dedup.find_near_copies(df, shingle_words=size).collect()
    assert len(got) == len(made)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == near_groups(made, size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("block,partitions", [(2, 1), (5, 8), (1000, 3)])
def test_no_pair_is_missing_wherever_lists_are_cut(rows, spark, block, partitions):
    made, df = rows
    texts = df.where("doc_id is not null").dropDuplicates(["doc_id"])
    classes = near_dedup.sketch_documents(texts, 2, 80, np.zeros(0, np.int64), "doc_id", "text").where("n > 0").selectExpr("*", "id div 40 AS group")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        pairs = near_dedup.missing_pairs(classes, 80, block)
        found = {(r.a, r.b) for r in near_dedup.differ_little(pairs, classes, 80).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    sets = {r[0]: set(near_dedup.shingle_hashes((r[1] or "").encode(), 2).tolist()) for r in made if r[0] is not None}
    alike = {(a, b) for a in sets for b in sets if a < b and a // 40 != b // 40 and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert alike and alike <= found


def test_near_copies_of_short_texts(spark):
    """Sets of four and five shingles are linked, those of three and four are not."""
    texts = ["a b c d e", "a b c d e f", "a b c d", "B C d e f g", "p q", "P Q", "p q r"]
    made = [(i, t) for i, t in enumerate(texts)]
    got = near_dedup.find_near_copies(spark.createDataFrame(made, "doc_id long, text string"), shingle_words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == near_groups(made, 2, 80)


def test_many_near_copies_form_one_group(spark):
    """A few hundred edits of one text, among texts that share a passage."""
    base = [f"w{i}" for i in range(300)]
    edits = [(i, " ".join(base[:i % 280] + [f"x{i}"] + base[i % 280 + 1:])) for i in range(300)]
    others = [(1000 + i, " ".join([f"o{i}x{k}" for k in range(60)] + base[:55])) for i in range(300)]
    got = near_dedup.find_near_copies(spark.createDataFrame(edits + others, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.component_id for r in got if r.doc_id < 1000} == {0}
    assert all(r.kept for r in got if r.doc_id >= 1000)


def test_pairs_on_a_shared_template_are_linked(spark):
    """Most of a pair's union is a template that thousands of texts share; the texts of others are below the threshold."""
    template = [f"t{i}" for i in range(77)]
    own = [[f"o{i % 1500}x{k}" for k in range(4)] + [f"p{i}x{k}" for k in range(10 if i % 1500 < 800 else 14)] for i in range(3000)]
    made = [(i, " ".join(template + words)) for i, words in enumerate(own)]
    got = near_dedup.find_near_copies(spark.createDataFrame(made, "doc_id long, text string"), shingle_words=1).collect()
    sets = np.zeros((len(made), len(names := {w: k for k, w in enumerate({w for _, t in made for w in t.split()})})), dtype=np.float32)
    for i, text in made:
        sets[i, [names[w] for w in text.split()]] = 1
    both, size = sets @ sets.T, sets.sum(axis=1)
    alike = 100 * both >= 80 * (size[:, None] + size - both)
    assert alike.sum() == 3000 + 1600  # pairs only, so the smallest id alike is that of the group
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(alike.argmax(axis=1).tolist()))


def test_mix_reaches_its_targets(rows):
    made, df = rows
    got = source_mix.mix_sources(df).collect()
    sizes = {s: sum(len(split(r[1])) for r in made if r[3] == s) for s in {r[3] for r in made}}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target = 1.5 * sum(sizes.values()), {}
    while True:  # hand out what is left by weight; full sources drop out
        free = [s for s in order if s not in target]
        full = [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert len(got) == len(made)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and r.taken in (0, r["size"], 2 * r["size"])
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_sources(df.repartition(7)).collect()))


def test_mix_is_close_with_many_documents(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 700)), f"s{i % 4 if i % 3 else 0}") for i in range(6000)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    for r in got:
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.01)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    for operator in (host_quality.judge_documents, content_dedup.find_copies, content_dedup.drop_copies, near_dedup.find_near_copies, near_dedup.drop_near_copies, source_mix.mix_sources, source_mix.take_copies):
        assert operator(none).count() == 0
