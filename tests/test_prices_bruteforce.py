"""Recursive indicators, RSI and hybrid strategies, backtests and reports
against the whole-series pandas restatement in ``reference_series``."""

import math

import numpy as np
import pandas as pd
import pytest

from fieldkit.plans import prices

from . import reference_series as ref
from .compare import assert_same


@pytest.fixture(scope="module")
def clean(sf01):
    return ref.clean_frame(sf01)


def _frame(rows, cols):
    return pd.DataFrame(rows, columns=cols)


def test_ema(spark, sf01, clean):
    rows = []
    for sym, g in ref.per_symbol(clean):
        e20 = g.price.ewm(span=20, adjust=False).mean()
        e50 = g.price.ewm(span=50, adjust=False).mean()
        rows += list(zip([sym] * len(g), g.ts, g.price, e20, e50))
    want = _frame(rows, ["symbol", "ts", "price", "ema_20", "ema_50"])
    assert_same(prices.ema(spark, sf01), want, ["symbol", "ts"], rel=1e-9)


def test_rsi_and_signals(spark, sf01, clean):
    rows = []
    for sym, g in ref.per_symbol(clean):
        r = ref.rsi(g.price, 14)
        rows += list(zip([sym] * len(g), g.ts, r, ref.zone(r, 30, 70)))
    want = _frame(rows, ["symbol", "ts", "rsi", "signal"])
    assert_same(prices.rsi_signals(spark, sf01), want, ["symbol", "ts"], rel=1e-9, abs_=1e-7)
    assert_same(prices.rsi(spark, sf01), want[["symbol", "ts", "rsi"]], ["symbol", "ts"],
                rel=1e-9, abs_=1e-7)


def test_ema_crossover(spark, sf01, clean):
    rows = []
    for sym, g in ref.per_symbol(clean):
        s = g.price.ewm(span=20, adjust=False).mean()
        l = g.price.ewm(span=50, adjust=False).mean()
        rows += list(zip([sym] * len(g), g.ts, s, l, ref.crossover(s, l)))
    want = _frame(rows, ["symbol", "ts", "short_ma", "long_ma", "signal"])
    assert_same(prices.ema_crossover_signals(spark, sf01), want, ["symbol", "ts"], rel=1e-9)


def test_hybrid_modes(spark, sf01, clean):
    conf, anym = [], []
    for sym, g in ref.per_symbol(clean):
        ma = ref.crossover(ref.sma(g.price, 20), ref.sma(g.price, 50))
        r = ref.rsi(g.price, 14)
        conf += list(zip([sym] * len(g), g.ts, ma, r, ref.hybrid(g.price, "confirm")))
        anym += list(zip([sym] * len(g), g.ts, ma, ref.zone(r, 30, 70), ref.hybrid(g.price, "any")))
    assert_same(prices.hybrid_confirm_signals(spark, sf01),
                _frame(conf, ["symbol", "ts", "ma_signal", "rsi", "signal"]), ["symbol", "ts"],
                rel=1e-9, abs_=1e-7)
    assert_same(prices.hybrid_any_signals(spark, sf01),
                _frame(anym, ["symbol", "ts", "ma_signal", "rsi_signal", "signal"]),
                ["symbol", "ts"])


def _default_signals(g):
    p = g.price
    return {"ma": ref.crossover(ref.sma(p, 20), ref.sma(p, 50)),
            "rsi": ref.zone(ref.rsi(p, 14), 30, 70), "hybrid": ref.hybrid(p)}


def test_backtest_summary_and_comparison(spark, sf01, clean):
    rows, comp, best = [], [], []
    labels = {"ma": "MA Crossover", "rsi": "RSI", "hybrid": "Hybrid (MA+RSI)"}
    short = {"ma": "MA Crossover", "rsi": "RSI", "hybrid": "Hybrid"}
    for sym, g in ref.per_symbol(clean):
        res = {k: ref.backtest(g.price, s, 0.001) for k, s in _default_signals(g).items()}
        for k, r in res.items():
            rows.append((sym, k, r["total_return"], r["buy_hold_return"], r["excess_return"],
                         r["num_trades"]))
            pct = lambda v: None if v is None else 100 * v
            comp.append((sym, labels[k], pct(r["total_return"]), pct(r["excess_return"]),
                         r["num_trades"], r["buys"], r["sells"]))
        bh = res["ma"]["buy_hold_return"]
        comp.append((sym, "Buy & Hold", None if bh is None else 100 * bh, 0.0, 0, 1, 0))
        cands = [(k, r) for k, r in res.items() if r["total_return"] is not None
                 and not math.isnan(r["total_return"])]
        if cands:
            k, r = max(cands, key=lambda kr: kr[1]["total_return"])
            best.append((sym, short[k], r["total_return"], r["buy_hold_return"],
                         r["excess_return"], r["num_trades"]))
        else:
            best.append((sym, None, None, None, None, None))
    assert_same(prices.backtest_summary(spark, sf01),
                _frame(rows, ["symbol", "strategy", "total_return", "buy_hold_return",
                              "excess_return", "num_trades"]), ["symbol", "strategy"])
    assert_same(prices.strategy_comparison_report(spark, sf01),
                _frame(comp, ["symbol", "strategy", "total_return_pct", "excess_return_pct",
                              "num_trades", "buy_signals", "sell_signals"]), ["symbol", "strategy"])
    assert_same(prices.best_strategy_selection(spark, sf01),
                _frame(best, ["symbol", "best_strategy", "total_return", "buy_hold_return",
                              "excess_return", "num_trades"]), ["symbol"])


def test_grid_search(spark, sf01, clean):
    rows, best = [], []
    pairs = prices.grid_pairs()
    for sym, g in ref.per_symbol(clean):
        fwd = ref.returns(g.price).shift(-1)
        scores = []
        for i, (s, l) in enumerate(pairs):
            sig = ref.crossover(ref.sma(g.price, s), ref.sma(g.price, l))
            prod = (sig * fwd).dropna()
            score = float(prod.sum()) if len(prod) else 0.0
            rows.append((sym, s, l, i + 1, score, int((sig != 0).sum())))
            scores.append((score, -i, s, l))
        sc, _, s, l = max(scores)
        best.append((sym, s, l, sc))
    assert_same(prices.ma_grid_scores(spark, sf01),
                _frame(rows, ["symbol", "short_window", "long_window", "grid_pos", "score",
                              "num_signals"]), ["symbol", "short_window", "long_window"])
    assert_same(prices.ma_parameter_search(spark, sf01),
                _frame(best, ["symbol", "short_window", "long_window", "best_score"]), ["symbol"])


def test_signal_accuracy_and_dates(spark, sf01, clean):
    acc, dates = [], []
    for sym, g in ref.per_symbol(clean):
        sig = ref.hybrid(g.price)
        fwd = ref.returns(g.price).shift(-1)
        total = int((sig != 0).sum())
        won = int(((sig * fwd) > 0).sum())
        pct = 0.0 if total == 0 else 100.0 * won / total
        acc.append((sym, pct, won, total, pct))
        dates.append((sym, list(g.ts[sig == 1]), list(g.ts[sig == -1])))
    assert_same(prices.signal_accuracy(spark, sf01),
                _frame(acc, ["symbol", "direction_accuracy", "profitable_trades", "total_trades",
                             "win_rate"]), ["symbol"])
    assert_same(prices.signal_dates(spark, sf01),
                _frame(dates, ["symbol", "buy_dates", "sell_dates"]), ["symbol"])


def test_describe_by_symbol(spark, sf01, clean):
    rows, approx = [], {}
    for sym, g in ref.per_symbol(clean):
        v = g.price.dropna()
        n = len(v)
        if n == 0:
            rows.append((sym, 0, None, None, None, None, None, None, None))
            continue
        q = np.quantile(v.values, [0.25, 0.5, 0.75])
        rows.append((sym, n, v.mean(), v.std() if n >= 2 else None, v.min(), q[0], q[1], q[2],
                     v.max()))
        approx[sym] = np.sort(v.values)
    assert_same(prices.price_describe_by_symbol(spark, sf01),
                _frame(rows, ["symbol", "count", "mean", "std", "min", "q25", "q50", "q75",
                              "max"]), ["symbol"], rel=1e-9)
    got = prices.price_quartiles_approx(spark, sf01).collect()
    assert len(got) == len(approx)
    for r in got:
        vals = approx[r.symbol]
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= math.ceil(0.01 * n)
