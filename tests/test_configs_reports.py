"""Strategy configs, parameter maps, reports, custom strategies and the page and
post tables, against plain pandas/Python restatements."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from fieldkit.plans import corpus, prices

from . import reference_series as ref
from .compare import assert_same


@pytest.fixture(scope="module")
def clean(sf01):
    return ref.clean_frame(sf01)


def _configs(base):
    return duckdb.sql(f"select * from '{base}/strategy_configs.parquet'").df()


def _valid(cfg):
    out = []
    for r in cfg.itertuples():
        if not r.enabled:
            continue
        if r.algorithm == "ma" and not pd.isna(r.short_window) and not pd.isna(r.long_window):
            out.append(r)
        elif r.algorithm == "rsi" and not pd.isna(r.rsi_period):
            out.append(r)
        elif r.algorithm == "hybrid" and r.mode in ("confirm", "any"):
            out.append(r)
    return out


def _signals(g, r):
    p = g.price
    if r.algorithm == "ma":
        if r.use_ema:
            s = p.ewm(span=int(r.short_window), adjust=False).mean()
            l = p.ewm(span=int(r.long_window), adjust=False).mean()
        else:
            s, l = ref.sma(p, int(r.short_window)), ref.sma(p, int(r.long_window))
        return ref.crossover(s, l), s, l, pd.Series(np.nan, index=p.index)
    if r.algorithm == "rsi":
        rs = ref.rsi(p, int(r.rsi_period))
        nan = pd.Series(np.nan, index=p.index)
        return ref.zone(rs, r.oversold, r.overbought), nan, nan, rs
    sig = ref.hybrid(p, r.mode, int(r.short_window), int(r.long_window), int(r.rsi_period),
                     r.oversold, r.overbought)
    return (sig, ref.sma(p, int(r.short_window)), ref.sma(p, int(r.long_window)),
            ref.rsi(p, int(r.rsi_period)))


def test_portfolio_export_and_backtest(spark, sf01, clean):
    valid = _valid(_configs(sf01))
    assert {r.config_id for r in valid} == {101, 102, 103, 104, 105, 106, 107, 108, 109, 112}
    rows, totals = [], []
    action = {1: "BUY", -1: "SELL", 0: "HOLD"}
    for sym, g in ref.per_symbol(clean):
        for r in valid:
            sig, s, l, rs = _signals(g, r)
            for i in range(len(g)):
                rows.append((r.config_id, sym, g.ts[i], g.price[i], s[i], l[i], rs[i], int(sig[i]),
                             action[int(sig[i])]))
            b = ref.backtest(g.price, sig, float(r.transaction_cost))
            totals.append((r.config_id, sym, r.name, b["total_return"], b["buy_hold_return"],
                           b["excess_return"], b["num_trades"]))
    cols = ["config_id", "symbol", "ts", "price", "short_ma", "long_ma", "rsi", "signal", "action"]
    assert_same(prices.portfolio_signal_export(spark, sf01), pd.DataFrame(rows, columns=cols),
                ["config_id", "symbol", "ts"], rel=1e-9, abs_=1e-7)
    tcols = ["config_id", "symbol", "name", "total_return", "buy_hold_return", "excess_return",
             "num_trades"]
    assert_same(prices.portfolio_backtest_by_config(spark, sf01),
                pd.DataFrame(totals, columns=tcols), ["config_id", "symbol"], rel=1e-9)
    rejected = {r.config_id: r.reason for r in prices.rejected_configs(spark, sf01).collect()}
    assert set(rejected) == {111, 113, 114}


def test_strategy_parameters(spark, sf01):
    got = {r.config_id: r.parameters for r in prices.strategy_parameters(spark, sf01).collect()}
    assert got[101] == {"algorithm": "Moving Average Crossover", "short_window": "20",
                        "long_window": "50", "ma_type": "SMA"}
    assert got[103]["ma_type"] == "EMA"
    assert got[105] == {"algorithm": "RSI Strategy", "period": "7", "oversold_threshold": "25",
                        "overbought_threshold": "75"}
    keys = {r.config_id: r.k for r in prices.strategy_parameters(spark, sf01)
            .selectExpr("config_id", "map_keys(parameters) AS k").collect()}
    assert keys[106] == ["algorithm", "mode", "ma_short_window", "ma_long_window",
                         "rsi_period", "rsi_oversold", "rsi_overbought"]
    assert got[113]["mode"] == "majority"
    assert 111 not in got and 114 not in got and 110 in got


def test_signal_report_and_summary(spark, sf01, clean):
    rule = "=" * 60
    reports, summary = {}, {}
    for sym, g in ref.per_symbol(clean):
        sig = ref.hybrid(g.price)
        b, s, t = int((sig == 1).sum()), int((sig == -1).sum()), int((sig != 0).sum())
        reports[sym] = (f"\n{rule}\nTrading Signal Report: {sym}\n{rule}\n"
                        "Algorithm: Hybrid Strategy (MA + RSI)\n\nParameters:\n"
                        "    - mode: confirm\n    - ma_short_window: 20\n    - ma_long_window: 50\n"
                        "    - rsi_period: 14\n    - rsi_oversold: 30\n    - rsi_overbought: 70\n"
                        f"\nSignal Summary:\n    Buy:  {b}\n    Sell: {s}\n    Total: {t}\n{rule}\n")
        summary[sym] = (b, s, t)
    got = {r.symbol: r.report for r in prices.signal_report_text(spark, sf01).collect()}
    assert got == reports
    rows = prices.signal_summary(spark, sf01).where(
        "algorithm = 'Hybrid Strategy (MA + RSI)'").collect()
    assert {r.symbol: (r.buy_signals, r.sell_signals, r.total_signals) for r in rows} == summary
    assert rows[0].parameters["mode"] == "confirm"


def test_custom_strategies_agree(spark, sf01, clean):
    got = prices.custom_strategy(spark, sf01).collect()
    by = {}
    for r in got:
        by.setdefault(r.symbol, {})[r.strategy] = r
    for sym, g in ref.per_symbol(clean):
        avg = ref.sma(g.price, 30)
        up = ((g.price - avg) > 1e-12 * avg.abs()).astype("int64")
        sig = up.diff().fillna(0)
        want = ref.backtest(g.price, sig, 0.001)
        for name in ("Momentum", "Momentum_pandas"):
            r = by[sym][name]
            assert r.num_trades == want["num_trades"]
            assert (r.total_return is None) == (want["total_return"] is None)
            if want["total_return"] is not None:
                assert abs(r.total_return - want["total_return"]) < 1e-9


def _latest(items, key, order):
    best = {}
    for it in items:
        k = key(it)
        if k not in best or order(it) > order(best[k]):
            best[k] = it
    return best


def test_page_and_post_tables(spark, odd):
    pages = {r.page_id: r for r in corpus.html_page_extract(spark, odd).collect()}
    meta = duckdb.sql(f"select page_id, url, fetched_at, source_name from '{odd}/web_pages.parquet'").fetchall()
    ok = [(p, u, f) for p, u, f, s in meta if p in pages]
    want = _latest(ok, lambda x: x[1], lambda x: (x[2], x[0]))
    got = {r.url: r for r in corpus.web_page_latest_upsert(spark, odd).collect()}
    assert set(got) == set(want)
    for url, (pid, _, _) in want.items():
        assert got[url].page_id == pid and got[url].text == pages[pid].text
    from fieldkit.sources import forum
    flat = forum.flatten_listings(corpus.forum_listings(spark, odd)).collect()
    posts = [r for r in flat if r.post_id]
    want = _latest(posts, lambda r: r.post_id, lambda r: (r.fetched_at, r.listing_id, r.pos))
    got = {r.post_id: r for r in corpus.forum_post_latest_upsert(spark, odd).collect()}
    assert set(got) == set(want)
    for pid, r in want.items():
        assert (got[pid].listing_id, got[pid].title, got[pid].text) == (r.listing_id, r.title, r.text)
