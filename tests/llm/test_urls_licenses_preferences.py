"""URL rules, licence notices and preference pairs, on made-up rows."""

import random
import re

import pytest

from fieldkit.llm.license_scan import TEMPLATES, scan_licenses
from fieldkit.llm.preference_format import format_preferences
from fieldkit.llm.url_rules import GlobAutomaton, UrlRule, judge_urls


def test_globs_match_like_regular_expressions():
    rng = random.Random(5)
    globs = ["".join(rng.choices(["a", "b", "/", ".", "*", "?"], k=rng.randint(0, 9))) for _ in range(60)] + ["**a", "a**", "*.net/a**", "a" * 70 + "*b"]
    texts = ["".join(rng.choices("ab/.é", k=rng.randint(0, 12))) for _ in range(400)] + ["", "x.net/ab/c", "a" * 75 + "b"]
    found = GlobAutomaton(globs).match(texts)
    for j, glob in enumerate(globs):
        parts = re.findall(r"\*\*|.", glob)
        pattern = re.compile("".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts))
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, j].tolist(), glob


def test_url_verdicts(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/")]
    cases = {
        "http://Example.com/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/de/#t": ("a.www.example.com", "/de/", "com/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://x.org/a.net/es/": ("x.org", "/a.net/es/", None, "allow"),
        "ftp://b.net/es/?://c.com/": ("b.net", "/es/", "net/es/", "block"),
        "http://b.com": ("b.com", "", None, "allow"),
        "b.com/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*cases, *cases])], "page_id long, url string, host string, rule string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*cases.values(), *cases.values()]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased under the MIT license\nMore text."), (2, "x\n\n" + TEMPLATES["MIT-grant"].replace(" to ", "\nto ") + "\n\ny"), (3, "This project has no license."), (4, None), (5, ""),
            (6, "licensed under CC BY NC 4.0\r\nLicensed under the Apache License, version 2.0"), (6, "word " * 9000)]
    got = scan_licenses(spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, license string")).collect()
    assert [(r.doc_id, r.license, {m["id"] for m in r.licenses}) for r in got] == [
        (1, "MIT", {"MIT"}), (2, "MIT-grant", {"MIT-grant"}), (3, None, set()), (4, None, set()), (5, None, set()), (6, "Apache-2.0", {"Apache-2.0", "CC-BY-NC-4.0"}), (6, None, set())]
    assert got[0].dice == 1.0 and got[0].licenses[0].passage == "Released under the MIT license"


def test_notices_inside_longer_lines(spark):
    rows = [(1, "Copyright 2020 X. Released under the MIT License. Contact us."), (2, "word " * 300 + TEMPLATES["BSD-3-Clause"].replace("source", "the source") + " word" * 300), (3, "Released under the moon, the license of poets.")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.license for r in got] == ["MIT", "BSD-3-Clause", None]
    assert got[0].licenses[0].passage == "Released under the MIT License"


def test_each_template_is_told_from_the_others(spark):
    rows = [(i, f"Some text before. {text} And some after it.", name) for i, (name, text) in enumerate(TEMPLATES.items())]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert [r.license for r in got] == list(TEMPLATES)
    assert {"AGPL-3.0-header", "BSD-clauses", "CC0-1.0", "GPL-3.0-header", "GPL-3.0-text", "ISC", "LGPL-3.0-header"} <= {r.license for r in got}


@pytest.fixture
def pair(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn long, role string, text string, block string"
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], schema)


def test_preferences(pair):
    shared = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None)]
    chosen = pair([*shared, (1, 3, "assistant", "Good"), (1, 4, "user", "Ok"), (2, 0, "user", "Same"), (2, 0, "user", "Same"), (3, 0, None, "Alone"), (4, None, "user", "First"), (4, 0, "assistant", "Second")])
    rejected = pair([*shared, (1, 3, "assistant", "Bad answer"), (2, 0, "user", "Same"), (4, None, "user", "First")])
    got = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    one = got[1]
    assert one.prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\n\n"
    assert (one.chosen, one.rejected) == ("<|assistant|>\nGood\n<|user|>\nOk\n", "<|assistant|>\nBad answer\n")
    assert [one.chosen[s.start:s.start + s.length] for s in one.chosen_spans] == ["Good\n"]
    assert [one.rejected[s.start:s.start + s.length] for s in one.rejected_spans] == ["Bad answer\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("<|user|>\nSame\n", "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<|unknown|>\nAlone\n", "")
    assert (got[4].prompt, got[4].chosen) == ("<|user|>\nFirst\n", "<|assistant|>\nSecond\n")


def test_long_conversations_go_on_in_further_rows(pair):
    turns = [(7, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(200)]
    other = [(*t[:3], "changed") if t[1] == 150 else t for t in turns]
    got = format_preferences(pair(turns), pair(other)).orderBy("block").collect()
    assert [r.block for r in got] == [0, 1, 2, 3]
    whole = "".join(f"<|{t[2]}|>\n{t[3]}\n" for t in turns)
    assert "".join(r.prompt for r in got) + "".join(r.chosen for r in got) == whole
    assert "".join(r.rejected for r in got).startswith("<|user|>\nchanged\n")


def test_block_wins_a_tie(spark):
    rules = [UrlRule("allow", "example.com", "/a"), UrlRule("block", "example.com", "/a")]
    pages = spark.createDataFrame([(1, "https://example.com/a/b")], "page_id long, url string")
    assert judge_urls(pages, rules).first().verdict == "block"
