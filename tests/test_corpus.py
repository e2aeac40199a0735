"""Corpus jobs: HTML extraction on hand-made pages, forum flattening and the
status table against Python's json module, and the text functions."""

import json
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldkit.functions.text import clean_text, split_lines, word_count
from fieldkit.plans import corpus
from fieldkit.sources.web import extract_page, html_rows, read_page

from .compare import assert_same

PY_WS = re.compile(r"\s+")


def py_clean(s):
    return "" if s is None else PY_WS.sub(" ", s).strip()


@pytest.mark.parametrize("html,title,text", [
    ("<p>a<p>b</p>", "", "a b b"),
    ("<html><head><title> T1 </title><title>T2</title></head><body><p>x</p></body></html>", "T1", "x"),
    ("<P>Hello <b>bold</b>world</P><p></p><p>  </p>", "", "Hello bold world"),
    ("<p>a &amp; b &quot;q&quot; &lt;tag&gt;</p>", "", 'a & b "q" <tag>'),
    ("<p>keep<script>var s = '</p><p>no';</script>after</p>", "", "keep after"),
    ("<p>one<!-- <p>hidden</p> -->two</p><style>p{}</style>", "", "one two"),
    ("<div><p>inner<p>deeper</div><p>last</p>", "", "inner deeper deeper last"),
    ("<p>x</span>y</p>", "", "x y"),
    ("no paragraphs here", "", ""),
])
def test_extract_page(html, title, text):
    t, x = extract_page(html)
    assert (py_clean(t), py_clean(x)) == (title, text)


def test_pages_reach_python_a_few_at_a_time(spark):
    # Python must not be handed ten thousand long pages at once, as Arrow batches would.
    pages = spark.createDataFrame([(1, "s", "u", None, 200, "<title>t</title><p>x</p>")], "page_id long, source_name string, url string, fetched_at timestamp, http_status int, html string")
    rows = html_rows(pages)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "InPandas" not in plan and "Arrow" not in plan
    assert [(r.title, r.text) for r in rows.collect()] == [("t", "x")]


def test_open_paragraphs_keep_each_text_once(spark):
    # Each of 300 paragraphs without an end tag holds all later ones.
    html = "".join(f"<p>w{i}" for i in range(300))
    _, texts, paragraphs = read_page(html)
    assert len(texts) == len(paragraphs) == 300
    pages = spark.createDataFrame([(1, "s", "u", None, 200, html)], "page_id long, source_name string, url string, fetched_at timestamp, http_status int, html string")
    assert html_rows(pages).first().text == " ".join(f"w{j}" for i in range(300) for j in range(i, 300))


def test_text_functions(spark):
    # 29 white-space code points, each between two letters.
    ws = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85 \xa0 " + "".join(
        chr(c) for c in range(0x2000, 0x200b)) + "    　"
    assert len(ws) == 29
    samples = [" a b\n", "", None, "x" + ws + "y", "a​b", "é  ü\t\tß"] + [f"p{c}q" for c in ws]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = df.select(clean_text(F.col("t")).alias("c"), word_count(F.col("t")).alias("w")).collect()
    for s, r in zip(samples, got):
        assert r.c == py_clean(s)
        assert r.w == len((s or "").split())
    twice = df.select(clean_text(clean_text(F.col("t"))).alias("c")).collect()
    assert [r.c for r in twice] == [r.c for r in got]
    lines = ["a\r\nb\nc", "a\n", "", "\n\n", "x y\x1cz\x85w", "one"]
    ldf = spark.createDataFrame([(s,) for s in lines], "t string")
    for s, r in zip(lines, ldf.select(split_lines(F.col("t")).alias("l")).collect()):
        assert r.l == s.splitlines()


def reference_forum(base):
    rows = duckdb.sql(f"select listing_id, community, listing_url, payload from '{base}/forum_listings.parquet'").fetchall()
    out, status = [], {}
    for lid, community, lurl, payload in rows:
        try:
            obj = json.loads(payload)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            status[lid] = ("FAIL", None)
            continue
        data = obj.get("data")
        children = data.get("children") if isinstance(data, dict) else None
        if not isinstance(children, list):
            children = []
        for pos, child in enumerate(children, start=1):
            post = child.get("data") if isinstance(child, dict) else None
            post = post if isinstance(post, dict) else {}
            link = post.get("permalink")
            url = "https://forum.example" + link if isinstance(link, str) and link else lurl
            out.append((lid, pos, "forum", "forum:r/" + community, url,
                        py_clean(post.get("title")), py_clean(post.get("selftext"))))
        status[lid] = ("OK", len(children))
    return out, status


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_forum_flatten_and_status(spark, request, which):
    base = request.getfixturevalue(which)
    rows, status = reference_forum(base)
    want = pd.DataFrame(rows, columns=["listing_id", "pos", "source_type", "source_name", "url",
                                       "title", "text"])
    assert assert_same(corpus.forum_listing_flatten(spark, base), want, ["listing_id", "pos"]) > 0
    got = {r.source_id: (r.status, r["count"]) for r in corpus.corpus_ingest_status(spark, base)
           .where("source_type = 'forum'").collect()}
    assert got == status


def test_corpus_and_status_consistent(spark, sf01):
    c = corpus.web_corpus_build(spark, sf01)
    html = corpus.html_page_extract(spark, sf01)
    pages = duckdb.sql(f"select page_id, http_status, html from '{sf01}/web_pages.parquet'").fetchall()
    ok = {p for p, st, h in pages if st == 200 and h is not None}
    got_html = {r.page_id: r for r in html.collect()}
    assert set(got_html) == ok
    for p, st, h in pages:
        if p in ok:
            t, x = extract_page(h)
            assert got_html[p].text == py_clean(x) and got_html[p].title == py_clean(t)
    rows = c.collect()
    assert all(r.word_count == len(r.text.split()) for r in rows)
    assert sum(1 for r in rows if r.source_type == "html") == len(ok)
    st = {r.source_id: r for r in corpus.corpus_ingest_status(spark, sf01)
          .where("source_type = 'html'").collect()}
    for p, status, h in pages:
        if p in ok:
            assert st[p].status == "OK" and st[p]["count"] == len(got_html[p].text)
        else:
            assert st[p].status == "FAIL" and st[p]["count"] is None
    stats = corpus.word_count_stats(spark, sf01).collect()[0]
    wc = pd.Series([r.word_count for r in rows], dtype=float)
    assert stats.n == len(wc)
    assert abs(stats.q50 - wc.quantile(0.5)) < 1e-9 and abs(stats.q75 - wc.quantile(0.75)) < 1e-9
