"""Long series are spread over tasks, and long averages are made of shorter ones."""

import gzip

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fieldkit.operators.indicators import IndicatorPlan, indicator_frame, whole_groups, window_sums
from fieldkit.operators.series import SeriesSpec
from fieldkit.operators.strategies import MovingAverageCrossover
from fieldkit.plans import prices


def test_a_block_is_a_small_share_of_a_long_series():
    # A symbol with a million bars keeps ten tasks busy, also with the look-back of an RSI.
    assert IndicatorPlan(sma={200}, rsi={21}).spec_for(SeriesSpec()).block_rows <= 100_000


def test_blocks_of_short_windows_are_short():
    # Each window of a search over many keeps a block in memory.
    assert 200 <= IndicatorPlan(sma={200}).spec_for(SeriesSpec()).block_rows <= 20_000 + 100
    assert IndicatorPlan(sma={200}).spec_for(SeriesSpec(block_rows=300)).block_rows == 300


@pytest.mark.parametrize("size", [1, 3, 7, 100])
def test_tables_hold_whole_groups(size):
    groups = np.repeat([-5, 0, 2, 3, 9], [1, 8, 2, 1, 5])
    rows = pa.RecordBatch.from_arrays([pa.array(groups), pa.array(range(len(groups)))], ["g", "i"])
    tables = [*whole_groups((rows.slice(at, size) for at in range(0, len(groups) + size, size)), "g")]
    assert [i for t in tables for i in t["i"].to_pylist()] == [*range(len(groups))]
    seen = [g for t in tables for g in set(t["g"].to_pylist())]
    assert len(seen) == len(set(seen)) == 5
    assert size < 100 or len(tables) == 2  # short groups share a table


def test_averages_of_many_short_series(spark):
    """Prices are made up for the test; some are missing."""
    prices_of = {f"s{k}": [None if (k * i) % 7 == 3 else 10.0 + (k * i * i) % 13 for i in range(1 + k % 9)] for k in range(60)}
    clean = spark.createDataFrame([(s, i, p, i + 1) for s, ps in prices_of.items() for i, p in enumerate(ps)], "symbol string, ts long, price double, rn long")
    frame = indicator_frame(clean, SeriesSpec(), IndicatorPlan(ema={3}, rsi={2}))
    assert "FlatMapGroups" not in frame._jdf.queryExecution().executedPlan().toString()  # no Python call for each series
    got = {(r.symbol, r.ts): r.ema_3 for r in frame.collect()}
    want = {(s, i): None if np.isnan(v) else v for s, ps in prices_of.items() for i, v in enumerate(pd.Series(ps, dtype="float64").ewm(span=3, adjust=False).mean())}
    assert got == want


def test_searched_signals_take_one_column(spark, tmp_path):
    rows = [("A", f"2024-01-{d:02d} 00:00:00", 10.0 + d % 5, "2024-02-01T00:00:00Z") for d in range(1, 29)]
    feed = spark.createDataFrame(rows, "symbol string, ts string, price double, received_at string")
    feed.select("symbol", feed.ts.cast("timestamp_ntz"), "price", feed.received_at.cast("timestamp")).write.parquet(str(tmp_path / "quotes.parquet"))
    pairs = {f"g{i}": MovingAverageCrossover(s, s + 3) for i, s in enumerate((2, 3, 4))}
    found, _ = prices._series_returns_signals_only(spark, str(tmp_path), pairs)
    assert set(found.columns) == {"symbol", "ts", "price", "rn", "_blk", "crossings", "filled", "ret"}
    assert {abs(i) for r in found.collect() for i in r.crossings} == {1, 2, 3}


def test_long_windows_are_made_of_halves():
    sums = window_sums({50, 200, 333})
    assert {50, 200, 333} <= sums.keys()
    assert all(parts is None or (sum(parts) == n and set(parts) < sums.keys()) for n, parts in sums.items())
    assert max(n for n, parts in sums.items() if parts is None) < 100
    order = list(sums)
    assert all(order.index(part) < order.index(n) for n, parts in sums.items() for part in parts or ())


def test_exports_take_little_disk(spark, odd, tmp_path):
    for job, folder in ((prices.portfolio_signal_export, "a"), (prices.signal_csv_export, "b")):
        job(spark, odd, str(tmp_path / folder))
        files = [*(tmp_path / folder / "signals").rglob("*.csv*")]
        texts = [f for f in files if not f.name.startswith(".")]
        assert texts and all(gzip.open(f, "rt", encoding="utf-8").readline().startswith("symbol,ts,price,") for f in texts)
