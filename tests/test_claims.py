"""Claims CSV parsing and profiling against Python's csv module as a
brute-force reader, plus hand-made files with the awkward cases."""

import csv
import datetime as dt
import io
import math

import duckdb
import numpy as np
import pytest

from fieldkit.plans import claims as plan
from fieldkit.sources import claims as C

from .compare import assert_same


def _typed(name, raw):
    f = C.CLAIM_SCHEMA[name].dataType.simpleString()
    if raw is None:
        return None, True
    try:
        if f == "bigint":
            if not raw.strip().lstrip("+-").isdigit():
                return None, False
            return int(raw), True
        if f == "double":
            return float(raw), True
        if f == "date":
            return dt.datetime.strptime(raw, "%Y-%m-%d").date(), True
    except ValueError:
        return None, False
    return raw, True


def reference_parse(files):
    """(accepted rows, rejected (path, record_no, reason)) per the loading rules."""
    ok, bad = [], []
    for path, content in files:
        text = content[1:] if content.startswith("﻿") else content
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        header, body = rows[0], rows[1:]
        for i, rec in enumerate(body, start=1):
            if len(rec) > len(header):
                bad.append((path, i, "too many fields"))
                continue
            vals, reason = {}, None
            for name in C.CLAIM_COLUMNS:
                raw = rec[header.index(name)] if name in header and header.index(name) < len(rec) else None
                if raw in C.MISSING_TOKENS:
                    raw = None
                v, good = _typed(name, raw)
                if not good and reason is None:
                    reason = f"bad {name}"
                vals[name] = v
            if reason:
                bad.append((path, i, reason))
            else:
                ok.append((path, i, *[vals[c] for c in C.CLAIM_COLUMNS]))
    return ok, bad


def _files(base):
    df = duckdb.sql(f"select path, content from '{base}/claim_files.parquet'").fetchall()
    return [(p, c) for p, c in df]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_load_matches_csv_module(spark, request, which):
    import pandas as pd
    base = request.getfixturevalue(which)
    ok, bad = reference_parse(_files(base))
    want = pd.DataFrame(ok, columns=["path", "record_no", *C.CLAIM_COLUMNS])
    parsed = plan.parsed_claims(spark, base)
    got = C.accepted_claims(parsed).select("path", "record_no", *C.CLAIM_COLUMNS)
    assert assert_same(got, want, ["path", "record_no"]) > 0
    got_bad = sorted(tuple(r) for r in C.quarantined_claims(parsed)
                     .select("path", "record_no", "reason").collect())
    assert got_bad == sorted(bad)


def test_awkward_file(spark):
    # Made-up claims file: BOM, CRLF, a quoted field with comma, doubled quotes
    # and a line break, missing tokens, '?', a blank line, a short record and a
    # record with an extra field; the notes column is absent.
    header = "claim_id,incident_type,total_claim_amount,policy_bind_date,collision_type"
    content = ("﻿" + header + "\r\n"
               '1,"Theft, minor",12.5,2020-01-02,?\r\n'
               '2,"He said ""hi""\r\nthen left",NA,2020-01-03,N/A\r\n'
               "\r\n"
               "3,Parked Car\r\n"
               "4,Hail,1,2020-01-04,x,extra\r\n"
               "5,Hail,abc,2020-01-05,x\r\n"
               "6,  spaced  ,#N/A,,None\r\n\r\n")
    files = spark.createDataFrame(
        [("a.csv", dt.datetime(2024, 1, 1), content)], C.FILE_SCHEMA)
    parsed = C.parse_claims(files)
    acc = {r.claim_id: r for r in C.accepted_claims(parsed).collect()}
    assert sorted(acc) == [1, 2, 3, 6]
    assert acc[1].incident_type == "Theft, minor" and acc[1].collision_type == "?"
    assert acc[1].policy_bind_date == dt.date(2020, 1, 2) and acc[1].notes is None
    assert acc[2].incident_type == 'He said "hi"\r\nthen left'
    assert acc[2].total_claim_amount is None and acc[2].collision_type is None
    assert acc[3].total_claim_amount is None and acc[3].record_no == 3
    assert acc[6].incident_type == "  spaced  " and acc[6].policy_bind_date is None
    bad = {r.record_no: r.reason for r in C.quarantined_claims(parsed).collect()}
    assert bad == {4: "too many fields", 5: "bad total_claim_amount"}


def test_profiles(spark, sf01):
    ok, _ = reference_parse(_files(sf01))
    n = len(ok)
    shape = plan.table_shape(spark, sf01).collect()[0]
    assert (shape.n_rows, shape.n_columns) == (n, 23)
    cols = ["path", "record_no", *C.CLAIM_COLUMNS]
    nulls = {r.column: r.n_missing for r in plan.null_counts(spark, sf01).collect()}
    for i, c in enumerate(C.CLAIM_COLUMNS):
        assert nulls[c] == sum(1 for r in ok if r[i + 2] is None), c
    with_nulls = {r.column: r.n_missing for r in plan.columns_with_nulls(spark, sf01).collect()}
    assert with_nulls == {c: k for c, k in nulls.items() if k > 0}
    desc = {r.column: r for r in plan.numeric_describe(spark, sf01).collect()}
    for c in plan.NUMERIC_PROFILE:
        v = np.array([r[cols.index(c)] for r in ok if r[cols.index(c)] is not None], dtype=float)
        d = desc[c]
        assert d["count"] == len(v)
        assert math.isclose(d.mean, v.mean(), rel_tol=1e-9)
        assert math.isclose(d.std, v.std(ddof=1), rel_tol=1e-9)
        q = np.quantile(v, [0.25, 0.5, 0.75])
        assert np.allclose([d.q25, d.q50, d.q75], q, rtol=1e-12)
        assert (d.min, d.max) == (v.min(), v.max())
    approx = {r.column: r for r in plan.numeric_describe_approx(spark, sf01).collect()}
    for c in plan.NUMERIC_PROFILE:
        v = np.sort([r[cols.index(c)] for r in ok if r[cols.index(c)] is not None])
        for p, q in ((0.25, approx[c].q25), (0.5, approx[c].q50), (0.75, approx[c].q75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * len(v)) for k in ranks) <= 0.01 * len(v) + 1
    counts = {}
    for r in ok:
        t = r[cols.index("incident_type")]
        if t is not None:
            counts[t] = counts.get(t, 0) + 1
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    got = [(r.incident_type, r.n, r.rank) for r in plan.value_counts(spark, sf01).orderBy("rank").collect()]
    assert got == [(k, v, i + 1) for i, (k, v) in enumerate(order)]
    head = plan.table_head(spark, sf01).collect()
    first = sorted(ok, key=lambda r: (r[0].encode(), r[1]))[:5]
    assert [(r.path, r.record_no, r.claim_id) for r in head] == [(r[0], r[1], r[2]) for r in first]


def test_csv_folder_source(spark, tmp_path):
    # Made-up claims files on disk: one good, one with bytes that are not UTF-8,
    # one empty; a missing folder is reported.
    good = "claim_id,incident_type\r\n7,Hail\r\n8,\"Flood, river\"\r\n"
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "good.csv").write_text(good, encoding="utf-8", newline="")
    (tmp_path / "bad.csv").write_bytes(b"claim_id\n\xff\xfe\n")
    # A file of blank lines has no header; a zero-byte file is not listed at all.
    (tmp_path / "empty.csv").write_bytes(b"\r\n")
    (tmp_path / "zero.csv").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not a claims file")
    files = C.read_claim_csv_folder(spark, str(tmp_path))
    parsed = C.parse_claims(files)
    acc = sorted((r.path, r.claim_id, r.incident_type) for r in C.accepted_claims(parsed).collect())
    assert acc == [("a/good.csv", 7, "Hail"), ("a/good.csv", 8, "Flood, river")]
    status = {r.path: (r.status, r.accepted) for r in C.file_status(files, parsed).collect()}
    assert status == {"a/good.csv": ("OK", 2), "bad.csv": ("UNREADABLE", 0),
                      "empty.csv": ("EMPTY", 0)}
    with pytest.raises(FileNotFoundError):
        C.read_claim_csv_folder(spark, str(tmp_path / "nowhere"))


def test_file_status_totals(spark, sf01):
    status = plan.claims_file_status(spark, sf01).collect()
    assert {r.status for r in status} == {"OK"}
    assert sum(r.accepted for r in status) == plan.claims_csv_load(spark, sf01).count()
    assert sum(r.quarantined for r in status) == plan.claims_quarantine(spark, sf01).count()
