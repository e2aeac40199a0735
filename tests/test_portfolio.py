"""Trades, daily equity, best configs and the hold-out search against plain loops, with
blocks of a few rows so that trades and positions run across their borders."""

import datetime as dt
import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from fieldkit.operators.series import SeriesSpec
from fieldkit.plans import prices

from . import reference_series as ref
from .compare import assert_same

START = dt.datetime(2024, 1, 1)


def made_up_rows(seed, symbols=("A", "b '\""), n=40):
    """Random prices, some missing or zero, and random signals of three configs."""
    rng = random.Random(seed)
    out = []
    for symbol in symbols:
        length = rng.randint(1, n)
        series = [None if rng.random() < 0.2 else 0.0 if rng.random() < 0.05 else rng.uniform(5, 15) for _ in range(length)]
        for config, cost in ((1, 0.0), (2, 0.001), (7, 0.02)):
            for i, price in enumerate(series):
                signal = rng.choice([0, 0, 0, 1, -1])
                out.append((config, f"config {config}", cost, symbol, START + dt.timedelta(hours=7 * i), price, i + 1, signal))
    return out


def by_series(rows):
    df = pd.DataFrame(rows, columns=["config_id", "name", "cost", "symbol", "ts", "price", "rn", "signal"])
    for (config, symbol), g in df.groupby(["config_id", "symbol"]):
        g = g.reset_index(drop=True)
        price = g.price.astype("float64")
        ret, position, after = ref.returns(price), 0, []
        for i, signal in enumerate(g.signal):
            after.append(None if math.isnan(ret[i]) else position * ret[i] - abs(signal) * g.cost[0])
            position = {1: 1, -1: 0}.get(signal, position)
        yield config, symbol, g, price.ffill(), ret, after, position


def test_holdout_windows_come_from_the_first_half(spark, data_root, monkeypatch):
    monkeypatch.setattr(prices, "SPEC", SeriesSpec("symbol", "ts", 120))
    clean, want = ref.clean_frame(os.path.join(data_root, "sf0.001")), []
    for symbol, g in ref.per_symbol(clean):
        half = len(g) // 2
        ahead = ref.returns(g.price).shift(-1).iloc[:max(half - 1, 0)]
        scores = [(s, l, (ref.crossover(ref.sma(g.price, s), ref.sma(g.price, l))[:len(ahead)] * ahead).sum()) for s, l in prices.grid_pairs((5, 10), (30, 40))]
        short, long, score = max(scores, key=lambda x: x[2])
        signal = ref.crossover(ref.sma(g.price, short), ref.sma(g.price, long))[half:].reset_index(drop=True)
        b = ref.backtest(g.price[half:].reset_index(drop=True), signal, 0.001)
        want.append((symbol, short, long, score, b["total_return"], b["buy_hold_return"], b["excess_return"], b["num_trades"]))
    cols = ["symbol", "short_window", "long_window", "train_score", "total_return", "buy_hold_return", "excess_return", "num_trades"]
    got = prices.ma_holdout_backtest(spark, os.path.join(data_root, "sf0.001"), (5, 10), (30, 40))
    assert_same(got, pd.DataFrame(want, columns=cols), ["symbol"], rel=1e-8, abs_=1e-12)


def test_portfolio_without_a_valid_config(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{folder}/quotes.parquet").limit(50).write.parquet(str(tmp_path / "quotes.parquet"))
    spark.read.parquet(f"{folder}/strategy_configs.parquet").where("algorithm NOT IN ('ma', 'rsi', 'hybrid')").write.parquet(str(tmp_path / "strategy_configs.parquet"))
    for job in (prices.portfolio_backtest_by_config, prices.trade_ledger, prices.portfolio_equity_by_day, prices.portfolio_signal_export):
        assert job(spark, str(tmp_path)).isEmpty()
    best = prices.best_config_by_metric(spark, str(tmp_path)).collect()
    assert best and all(r.config_id is None and r.value is None for r in best)
