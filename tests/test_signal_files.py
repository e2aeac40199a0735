"""Signal CSV folders, forum elements and text files: nothing is lost on the way."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fieldkit.sources import documents, forum

ROW = "config_id long, algorithm string, symbol string, ts timestamp_ntz, price double, short_ma double, long_ma double, rsi double, oversold_line double, overbought_line double, signal int, action string"
# Made-up symbols that CSV files easily lose.
SYMBOLS = ["", "NA", "null", " a ", 'say "hi", b', "line\r\nbreak\n", "ÄÖ 東京", "\\N", "\\", "'", "#x", "\t"]


def test_an_odd_element_does_not_cost_the_listing(spark):
    children = ["text", 5, None, {}, {"data": 7}, {"data": {"id": "p1", "title": "t", "selftext": "s", "permalink": "/r/1"}}, {"data": {"id": 4, "permalink": 5, "title": None}}, ["a"]]
    payloads = [json.dumps({"data": {"children": children}}), json.dumps({"data": {"children": "none"}}), json.dumps({"data": [1]})]
    listings = spark.createDataFrame(list(enumerate(payloads)), "listing_id long, payload string").withColumns(
        {"community": F.lit("c"), "listing_url": F.lit("u"), "fetched_at": F.lit(None).cast("timestamp")})
    got = {(r.listing_id, r.pos): (r.url, r.title, r.text, r.post_id) for r in forum.flatten_listings(listings).collect()}
    empty = ("u", "", "", None)
    assert got == {(0, i + 1): ("https://forum.example/r/1", "t", "s", "p1") if i == 5 else empty for i in range(8)}


def test_texts_of_files_with_clashing_names(spark, tmp_path):
    paths = ["a/x.PDF", "a/x.pdf", "a/x.pdf.doc", "a/x.PDF.txt.doc"]
    docs = spark.createDataFrame([(p, p) for p in paths], "path string, text string").withColumn("txt_path", documents.text_path(F.col("path")))
    written = documents.write_text_files(docs, f"file://{tmp_path}").collect()
    assert sorted(open(r.txt_file, encoding="utf-8").read() for r in written) == sorted(paths)
    assert sorted(r.status for r in written) == ["clash", "written", "written", "written"]
