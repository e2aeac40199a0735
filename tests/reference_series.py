"""Whole-series pandas restatement of the price rules, used as a brute-force
reference for the blocked Spark jobs (one symbol at a time, plain loops of
pandas calls)."""

from __future__ import annotations

import numpy as np
import pandas as pd

from fieldkit.plans import prices_sql

from .compare import duck

TOL = 1e-12


def clean_frame(base_dir: str) -> pd.DataFrame:
    df = duck(prices_sql.QUOTES_CLEAN_LOAD_SQL, base_dir, ["quotes"])
    return df.sort_values(["symbol", "ts"], kind="stable").reset_index(drop=True)


def sma(p: pd.Series, n: int) -> pd.Series:
    return p.rolling(n).mean()


def crossover(s: pd.Series, l: pd.Series) -> pd.Series:
    up = ((s - l) > TOL * l.abs()).astype("int64")
    return up.diff().fillna(0).astype("int64")


def rsi(p: pd.Series, period: int) -> pd.Series:
    ch = p.diff()
    g = ch.where(ch > 0, 0.0)
    lo = (-ch).where(ch < 0, 0.0)
    ag = g.ewm(alpha=1 / period, adjust=False).mean()
    al = lo.ewm(alpha=1 / period, adjust=False).mean()
    out = pd.Series(np.nan, index=p.index)
    out[(al == 0) & (ag > 0)] = 100.0
    out[(ag == 0) & (al > 0)] = 0.0
    both = (ag > 0) & (al > 0)
    out[both] = 100.0 - 100.0 / (1.0 + ag[both] / al[both])
    out.iloc[: period - 1] = np.nan
    return out


def zone(r: pd.Series, lo: float, hi: float) -> pd.Series:
    prev = r.shift()
    sig = pd.Series(0, index=r.index, dtype="int64")
    sig[(prev >= lo) & (r < lo)] = 1
    sig[((prev <= hi) & (r > hi)) & ~((prev >= lo) & (r < lo))] = -1
    return sig


def hybrid(p: pd.Series, mode="confirm", s=20, l=50, period=14, lo=30.0, hi=70.0) -> pd.Series:
    ma = crossover(sma(p, s), sma(p, l))
    r = rsi(p, period)
    sig = pd.Series(0, index=p.index, dtype="int64")
    if mode == "confirm":
        sig[(ma == 1) & (r < hi)] = 1
        sig[(ma == -1) & (r > lo)] = -1
    else:
        rs = zone(r, lo, hi)
        sig[(ma == 1) | (rs == 1)] = 1
        sig[(ma == -1) | (rs == -1)] = -1
    return sig


def returns(p: pd.Series) -> pd.Series:
    f = p.ffill()
    prev = f.shift()
    return (f / prev.where(prev != 0)) - 1


def backtest(p: pd.Series, sig: pd.Series, cost: float) -> dict:
    ret = returns(p)
    state = pd.Series(np.where(sig == 1, 1.0, np.where(sig == -1, 0.0, np.nan)), index=p.index)
    pos = state.ffill().fillna(0)
    sret = pos.shift().fillna(0) * ret - sig.abs() * cost
    sret[ret.isna()] = np.nan

    def comp(r):
        r = r.dropna()
        return None if len(r) == 0 else float(np.prod(1 + r.values) - 1)

    t, b = comp(sret), comp(ret)
    return {"total_return": t, "buy_hold_return": b,
            "excess_return": None if t is None or b is None else t - b,
            "num_trades": int((sig != 0).sum()), "buys": int((sig == 1).sum()),
            "sells": int((sig == -1).sum())}


def per_symbol(clean: pd.DataFrame):
    for sym, g in clean.groupby("symbol", sort=True):
        yield sym, g.reset_index(drop=True)
