"""Price jobs against whole-series reference SQL, on the shared tables and on
the odd tables (nulls, repeats, corrections)."""

import pytest

from fieldkit.plans import prices, prices_sql

from .compare import assert_same, duck

CASES = [
    ("quotes_clean_load", prices_sql.QUOTES_CLEAN_LOAD_SQL, ["symbol", "ts"]),
    ("quotes_quarantine", prices_sql.QUOTES_QUARANTINE_SQL, None),
    ("quotes_null_counts", prices_sql.QUOTES_NULL_COUNTS_SQL, ["column"]),
    ("sma", prices_sql.SMA_SQL, ["symbol", "ts"]),
    ("gains_losses", prices_sql.GAINS_LOSSES_SQL, ["symbol", "ts"]),
    ("simple_returns", prices_sql.SIMPLE_RETURNS_SQL, ["symbol", "ts"]),
    ("forward_returns", prices_sql.FORWARD_RETURNS_SQL, ["symbol", "ts"]),
    ("sma_crossover_signals", prices_sql.SMA_CROSSOVER_SIGNALS_SQL, ["symbol", "ts"]),
    ("positions", prices_sql.POSITIONS_SQL, ["symbol", "ts"]),
    ("strategy_returns", prices_sql.STRATEGY_RETURNS_SQL, ["symbol", "ts"]),
    ("equity_curves", prices_sql.EQUITY_CURVES_SQL, ["symbol", "ts"]),
    ("sma_backtest_report", prices_sql.SMA_BACKTEST_REPORT_SQL, ["symbol"]),
    ("mean_absolute_error", prices_sql.MEAN_ABSOLUTE_ERROR_SQL, ["symbol"]),
    ("root_mean_squared_error", prices_sql.ROOT_MEAN_SQUARED_ERROR_SQL, ["symbol"]),
    ("mean_absolute_percentage_error", prices_sql.MEAN_ABSOLUTE_PERCENTAGE_ERROR_SQL, ["symbol"]),
    ("direction_accuracy", prices_sql.DIRECTION_ACCURACY_SQL, ["symbol"]),
    ("align_series", prices_sql.ALIGN_SERIES_SQL, ["symbol", "model", "ts"]),
    ("forecast_evaluation", prices_sql.FORECAST_EVALUATION_SQL, ["symbol", "model"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    base = request.getfixturevalue(which)
    got = getattr(prices, name)(spark, base)
    want = duck(sql, base, ["quotes", "forecasts"])
    n = assert_same(got, want, key, rel=1e-9, abs_=1e-9)
    assert n > 0


SMALL_BLOCK_CASES = [c for c in CASES if c[0] not in (
    "quotes_quarantine", "quotes_null_counts", "quotes_clean_load", "align_series",
    "forecast_evaluation")]


@pytest.mark.parametrize("name,sql,key", SMALL_BLOCK_CASES, ids=[c[0] for c in SMALL_BLOCK_CASES])
def test_small_blocks_match_whole_series(spark, odd, monkeypatch, name, sql, key):
    """Blocks of 7 rows put thousands of block edges in every long series; halo
    rows and carried state must make the edges invisible."""
    from fieldkit.operators.series import SeriesSpec
    monkeypatch.setattr(prices, "SPEC", SeriesSpec("symbol", "ts", 7))
    got = getattr(prices, name)(spark, odd)
    want = duck(sql, odd, ["quotes"])
    assert assert_same(got, want, key, rel=1e-9, abs_=1e-9) > 0


def test_upsert_merge_equals_clean_load(spark, odd):
    got = prices.quotes_upsert_merge(spark, odd)
    want = duck(prices_sql.QUOTES_CLEAN_LOAD_SQL, odd, ["quotes"])
    assert assert_same(got, want, ["symbol", "ts"]) > 0
