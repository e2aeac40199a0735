"""What the jobs write besides the table they return, read back from disk, and the inputs
that once got lost on the way."""

import csv
import io
import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldkit.operators.upsert import append_rows, latest_rows, read_batch_outputs, read_rows
from fieldkit.plans import claims, documents, prices
from fieldkit.sources import claims as C
from fieldkit.sources import documents as D
from fieldkit.sources import forum
from fieldkit.streaming.files import run_document_stream


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.mark.parametrize("job,table,others", [
    (prices.quotes_clean_load, "quotes", {"quarantine": prices.quotes_quarantine}),
    (prices.forecast_evaluation, "metrics", {}),
    (prices.strategy_comparison_report, "comparison", {}),
    (prices.portfolio_backtest_by_config, "results", {"rejected": prices.rejected_configs}),
    (claims.claims_csv_load, "claims", {"quarantine": claims.claims_quarantine}),
])
def test_tables_are_written(spark, odd, tmp_path, job, table, others):
    got = job(spark, odd, str(tmp_path / "out"))
    assert got.count() > 0 and same(got, spark.read.parquet(str(tmp_path / "out" / table)))
    for name, expected in others.items():
        assert same(spark.read.parquet(str(tmp_path / "out" / name)), expected(spark, odd))


def test_document_texts_are_written_once(spark, odd, tmp_path):
    for _ in range(2):
        docs = documents.document_text_extract(spark, odd, str(tmp_path / "out"))
    written = {r.path: r for r in read_batch_outputs(spark, str(tmp_path / "out" / "written")).collect()}
    for r in docs.collect():
        if r.text is not None:
            with open(written[r.path].txt_file, encoding="utf-8", newline="") as fh:
                assert fh.read() == r.text


def test_documents_with_one_text_path_both_keep_their_text(spark, tmp_path):
    docs = spark.createDataFrame([("a/x.pdf", "a/x.txt", "one"), ("a/x.PDF", "a/x.txt", "two"), ("e", ".txt", "")], "path string, txt_path string, text string")
    got = D.write_text_files(docs, str(tmp_path)).collect()
    assert {r.path: r.status for r in got} == {"a/x.pdf": "clash", "a/x.PDF": "written", "e": "written"}
    assert {r.path: open(r.txt_file).read() for r in got} == {"a/x.pdf": "one", "a/x.PDF": "two", "e": ""}
    assert {r.status for r in D.write_text_files(docs, str(tmp_path)).collect()} == {"skipped"}


def test_documents_of_two_waves_with_one_text_path_both_keep_their_text(spark, tmp_path):
    fragments = spark.createDataFrame([], "path string, page_no int, seq int, text string")
    for wave, path in enumerate(["a/x.pdf", "a/x.PDF", "a/x.pdf"]):
        files = spark.createDataFrame([(path, datetime(2024, 1, 1 + wave), path.encode())], D.FILE_SCHEMA)
        files.write.mode("append").parquet(str(tmp_path / "landing"))
        run_document_stream(spark, str(tmp_path / "landing"), fragments, str(tmp_path / "out"), str(tmp_path / "texts"))
    got = read_batch_outputs(spark, str(tmp_path / "out" / "written")).collect()
    assert sorted((r.path, r.status) for r in got) == [("a/x.PDF", "clash"), ("a/x.pdf", "skipped"), ("a/x.pdf", "written")]
    assert all(open(r.txt_file).read() == r.path for r in got)


def test_records_are_cut_as_by_pythons_csv_module(spark):
    """Made-up records with stray, doubled and unclosed quotes."""
    rng = random.Random(1)
    texts = ["claim_id,notes\n" + "".join(rng.choices(["a", '"', ",", "\n", '""', " ", 'b,"c"'], k=rng.randint(1, 14))) for _ in range(300)]
    files = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)], C.FILE_SCHEMA)
    got = {}
    for r in C.split_records(files).orderBy("record_no").collect():
        got.setdefault(int(r.path), []).append(r.fields)
    for i, text in enumerate(texts):
        assert got.get(i, []) == [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:], text


def test_numbers_with_a_letter_behind_them_are_rejected(spark):
    files = spark.createDataFrame([("f", None, "claim_id,total_claim_amount\n1,14d\n2,1.5e3\n3f,2\n")], C.FILE_SCHEMA)
    got = {r.record_no: (r.total_claim_amount, r._reason) for r in C.parse_claims(files).collect()}
    assert got == {1: (None, "bad total_claim_amount"), 2: (1500.0, None), 3: (2.0, "bad claim_id")}


def test_claims_files_are_merged_once(spark, odd, tmp_path):
    first = claims.claims_incremental_load(spark, odd, str(tmp_path / "out"))
    assert same(first, claims.claims_latest(spark, odd))
    before = sorted(os.listdir(tmp_path / "out" / "claims"))
    again = claims.claims_incremental_load(spark, odd, str(tmp_path / "out"))
    assert same(first, again) and sorted(os.listdir(tmp_path / "out" / "claims")) == before


def test_forum_payloads_must_be_json_objects_and_ids_strings(spark):
    post = '{"data": {"children": [{"data": {"id": %s, "title": "t"}}]}}'
    rows = [(1, post % '"p1"'), (2, post % '"p2"' + " junk"), (3, post % "7"), (4, "[1]"), (5, None)]
    listings = spark.createDataFrame(rows, "listing_id long, payload string").withColumns(
        {"community": F.lit("c"), "listing_url": F.lit("u"), "fetched_at": F.lit(None).cast("timestamp")})
    assert {(r.listing_id, r.post_id) for r in forum.flatten_listings(listings).collect()} == {(1, "p1"), (3, None)}


def test_configs_with_periods_of_one_run(spark, odd, tmp_path):
    configs = spark.createDataFrame(
        [(1, "ema", "ma", 1, 3, True, None, None, None, None, 0.0, True), (2, "rsi", "rsi", None, None, None, 1, 30.0, 70.0, None, 0.0, True)],
        spark.read.parquet(f"{odd}/strategy_configs.parquet").schema)
    configs.write.parquet(str(tmp_path / "strategy_configs.parquet"))
    os.symlink(f"{odd}/quotes.parquet", tmp_path / "quotes.parquet")
    got = prices.config_signals(spark, str(tmp_path))
    assert got.where("config_id = 1 and price is not null and abs(short_ma - price) > 1e-9").isEmpty()
    assert {r[0] for r in got.where("config_id = 2 and rsi is not null").select("rsi").distinct().collect()} == {0.0, 100.0}


def test_merging_again_or_out_of_order_changes_nothing(spark, tmp_path):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 5, "x"), (2, 4, "y"), (3, 1, None)]
    schema = "id long, version long, v string"
    assert latest_rows(read_rows(spark, str(tmp_path / "t"), schema), ["id"], ["version"]).isEmpty()
    for batch in (rows[2:], rows[:3], rows[2:]):
        append_rows(spark.createDataFrame(batch, schema), str(tmp_path / "t"))
    got = latest_rows(read_rows(spark, str(tmp_path / "t"), schema), ["id"], ["version"])
    assert sorted(map(tuple, got.collect())) == [(1, 2, "b"), (2, 5, "x"), (3, 1, None)]
