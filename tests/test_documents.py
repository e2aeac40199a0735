"""Document jobs against a plain-Python reading of the same files."""

import os
import re
import tempfile

import duckdb
import pandas as pd
import pytest

from fieldkit.plans import documents as plan
from fieldkit.sources import documents as D

from .compare import assert_same

PY_WS = re.compile(r"\s+")


def reference(base):
    files = duckdb.sql(f"select path, content from '{base}/document_files.parquet'").fetchall()
    frags = duckdb.sql(f"select path, page_no, seq, text from '{base}/ocr_fragments.parquet'").fetchall()
    best = {}
    for path, page, seq, text in frags:
        if text is None:
            continue
        k = (path, page, seq)
        best[k] = max(best.get(k, text), text)
    pages_out, docs = [], []
    for path, content in files:
        b = bytes(content)
        txt_path = path[:-4] + ".txt"
        try:
            s = b.decode("utf-8")
        except UnicodeDecodeError:
            pages_out.append((path, None, None, "decode"))
            docs.append((path, txt_path, None, None, None, "decode"))
            continue
        pages = s.split("\f")
        pages_out += [(path, i + 1, t, None) for i, t in enumerate(pages)]
        text = "".join(pages)
        needs = PY_WS.sub(" ", text).strip() == ""
        if needs:
            for k in sorted(k for k in best if k[0] == path):
                text += best[k] + "\n"
        docs.append((path, txt_path, len(pages), needs, text, None))
    return pages_out, docs


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_documents_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    pages, docs = reference(base)
    want_pages = pd.DataFrame(pages, columns=["path", "page_no", "text", "error"])
    assert assert_same(plan.document_page_scan(spark, base), want_pages) > 0
    want = pd.DataFrame(docs, columns=["path", "txt_path", "n_pages", "needs_ocr", "text", "error"])
    assert assert_same(plan.document_text_extract(spark, base), want, ["path"]) > 0
    words = pd.DataFrame([(d[0], len((d[4] or "").split())) for d in docs], columns=["path", "words"])
    assert_same(plan.word_count(spark, base), words, ["path"])
    lines = []
    for d in docs:
        if d[4] is not None:
            lines += [(d[0], i + 1, l) for i, l in enumerate(d[4].splitlines()[:10])]
    want_lines = pd.DataFrame(lines, columns=["path", "line_no", "line"])
    assert_same(plan.document_first_lines(spark, base), want_lines, ["path", "line_no"])


def test_invalid_and_empty_files(spark):
    import datetime as dt
    # Made-up files: invalid UTF-8 bytes, empty content, blank pages, CRLF text.
    rows = [("/d/bad.pdf", dt.datetime(2024, 1, 1), b"ok\xff\xfe"),
            ("/d/empty.PDF", dt.datetime(2024, 1, 1), b""),
            ("/d/blank", dt.datetime(2024, 1, 1), b" \x0c\n\x0c"),
            ("/d/x.pdf", dt.datetime(2024, 1, 1), "a\r\nb\x0cc".encode())]
    files = spark.createDataFrame(rows, D.FILE_SCHEMA)
    pages = sorted((r.path, r.page_no, r.text, r.error) for r in D.page_rows(files).collect())
    assert ("/d/bad.pdf", None, None, "decode") in pages
    assert ("/d/empty.PDF", 1, "", None) in pages
    assert [p for p in pages if p[0] == "/d/x.pdf"] == [("/d/x.pdf", 1, "a\r\nb", None),
                                                       ("/d/x.pdf", 2, "c", None)]
    frags = spark.createDataFrame([("/d/blank", 1, 2, "y"), ("/d/blank", 1, 1, "x"),
                                   ("/d/blank", 1, 1, "x"), ("/d/x.pdf", 1, 1, "ignored")],
                                  "path string, page_no int, seq int, text string")
    docs = {r.path: r for r in D.with_ocr_fallback(D.document_texts(files), frags).collect()}
    assert docs["/d/blank"].needs_ocr and docs["/d/blank"].text == " \nx\ny\n"
    assert docs["/d/x.pdf"].text == "a\r\nbc" and docs["/d/x.pdf"].n_pages == 2
    assert docs["/d/empty.PDF"].txt_path == "/d/empty.txt" and docs["/d/empty.PDF"].needs_ocr
    assert docs["/d/bad.pdf"].error == "decode" and docs["/d/bad.pdf"].text is None
    root = tempfile.mkdtemp(prefix="fieldkit-docs-")
    first = {r.path: r.status for r in D.write_text_files(
        D.with_ocr_fallback(D.document_texts(files), frags), root).collect()}
    assert first["/d/x.pdf"] == "written" and first["/d/bad.pdf"] == "no text"
    with open(os.path.join(root, "d/x.txt"), encoding="utf-8", newline="") as fh:
        assert fh.read() == "a\r\nbc"
    again = {r.path: r.status for r in D.write_text_files(
        D.with_ocr_fallback(D.document_texts(files), frags), root).collect()}
    assert again["/d/x.pdf"] == "skipped"
