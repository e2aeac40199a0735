"""Forecast trading, portfolio-wide window search and daily bars against plain loops."""

import os

import numpy as np
import pandas as pd
import pytest

from fieldkit.operators.series import SeriesSpec
from fieldkit.plans import prices

from . import reference_series as ref
from .compare import assert_same


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_forecast_backtest(spark, folder, monkeypatch):
    monkeypatch.setattr(prices, "SPEC", SeriesSpec("symbol", "ts", 50))
    issued = pd.read_parquet(f"{folder}/forecasts.parquet")
    issued["issued_at"] = pd.to_datetime(issued.issued_at, utc=True).dt.tz_localize(None)
    by_bar, want = {k: g for k, g in issued.groupby(["symbol", "model", "ts"])}, []
    for symbol, g in ref.per_symbol(ref.clean_frame(folder)):
        ret, filled = ref.returns(g.price), g.price.ffill()
        for model in issued.model[issued.symbol == symbol].unique():
            up = {}
            for i in range(len(g) - 1):
                f = by_bar.get((symbol, model, g.ts[i + 1]))
                f = f[f.issued_at <= g.ts[i]] if f is not None else []
                if len(f):
                    best = f[f.issued_at == f.issued_at.max()].predicted
                    best = best[np.isfinite(best)].max()
                    if not np.isnan(best) and not np.isnan(filled[i]):
                        up[i] = int(best > filled[i])
            if not up:
                continue
            held, strategy, trades, before = [], [], 0, 0
            for i in range(min(up), max(up) + 2):
                now = up.get(i, 0)
                trades += now != before
                if i > min(up) and not np.isnan(ret[i]):
                    held.append(1 + ret[i])
                    strategy.append(1 + before * ret[i] - abs(now - before) * 0.001)
                before = now
            total, hold = (np.prod(x) - 1 if x else None for x in (strategy, held))
            want.append((symbol, model, total, hold, None if total is None else total - hold, trades))
    cols = ["symbol", "model", "total_return", "buy_hold_return", "excess_return", "num_trades"]
    assert want
    assert_same(prices.forecast_backtest(spark, folder), pd.DataFrame(want, columns=cols), ["symbol", "model"], rel=1e-8)


def test_portfolio_ma_search(spark, folder):
    series, want = list(ref.per_symbol(ref.clean_frame(folder))), []
    for short, long in ((5, 20), (5, 40), (30, 40)):
        scores = [(ref.crossover(ref.sma(g.price, short), ref.sma(g.price, long)) * ref.returns(g.price).shift(-1)).sum() for _, g in series]
        want.append((short, long, len(scores), np.mean(scores), sum(s > 1e-12 for s in scores)))
    want = [(*w, 1 + sum(v[3] > w[3] + 1e-9 for v in want)) for w in want]
    cols = ["short_window", "long_window", "n_symbols", "mean_score", "n_positive", "rank"]
    got = prices.portfolio_ma_search(spark, folder, (5, 30), (20, 40))
    assert_same(got, pd.DataFrame(want, columns=cols), ["short_window", "long_window"], rel=1e-8)


def test_daily_price_bars(spark, folder):
    priced = ref.clean_frame(folder).dropna(subset="price")
    bars = priced.groupby(["symbol", priced.ts.dt.date.rename("date")]).price.agg(["first", "max", "min", "last", "count"]).reset_index()
    bars.columns = ["symbol", "date", "open", "high", "low", "close", "n_prices"]
    assert_same(prices.daily_price_bars(spark, folder), bars, ["symbol", "date"])
