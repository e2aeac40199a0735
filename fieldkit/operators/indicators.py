"""Price indicators over blocked series: moving averages, recursive averages,
gains and losses, RSI and simple returns.

Bounded frames (SMA, lags) run as JVM window functions per (key, block) with
halo rows.  Recursive averages (EMA, RSI smoothing) have no window frame; they run
in a pandas pass over whole (key, block) groups, started ``decay_horizon`` rows early so
block edges are invisible in the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .series import (BLOCK, RN, SeriesSpec, block_window, decay_horizon, frame,
                     with_halo)

PRICE = "price"

# A crossover needs the short average to exceed the long one by more than
# rounding noise: averages of equal prices over different frames can differ in
# the last bit.
CROSS_TOLERANCE = 1e-12

_LONG_WINDOW = 100  # rows
SHORT_BLOCK = 10_000  # rows


def ema_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


@dataclass
class IndicatorPlan:
    """What a job needs from the blocked series: SMA windows, EMA spans, RSI
    periods, and how many rows beyond those it reads back (lags) or ahead (leads)."""

    sma: set[int] = field(default_factory=set)
    ema: set[int] = field(default_factory=set)
    rsi: set[int] = field(default_factory=set)
    extra_back: int = 1
    ahead: int = 0

    def lookback(self) -> int:
        need = [0]
        need += [n - 1 for n in self.sma]
        need += [decay_horizon(1.0 - ema_alpha(n)) for n in self.ema]
        need += [decay_horizon(1.0 - 1.0 / p) + 1 for p in self.rsi]
        return max(need) + self.extra_back

    def spec_for(self, spec: SeriesSpec) -> SeriesSpec:
        """The layout with blocks at least as long as the halo.

        Every window keeps a block in memory.  So blocks are no longer than it takes to keep
        the copied rows a small share, a hundred times the halo, or ``SHORT_BLOCK`` rows."""
        halo = max(self.lookback(), self.ahead, 1)
        return SeriesSpec(spec.key, spec.order, max(halo, min(spec.block_rows, max(100 * halo, SHORT_BLOCK))))


def sma_col(n: int) -> str:
    return f"sma_{n}"


def ema_col(n: int) -> str:
    return f"ema_{n}"


def gain_col(p: int) -> str:
    return f"_avg_gain_{p}"


def loss_col(p: int) -> str:
    return f"_avg_loss_{p}"


def rsi_col(p: int) -> str:
    return f"rsi_{p}"


def _null_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def whole_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by the number ``group``, as tables that cut no group."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch[group].to_numpy()
        if groups[-1] != last:
            start = int(np.searchsorted(groups, groups[-1]))
            if waiting or start:
                yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting, last, batch = [], groups[-1], batch.slice(start)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _recursive_stage(df: DataFrame, spec: SeriesSpec, plan: IndicatorPlan) -> DataFrame:
    """EMAs of price and RSI's smoothed gains and losses, in one pandas pass over the
    (key, block) groups of each partition."""
    emas = sorted(plan.ema)
    rsis = sorted(plan.rsi)
    if not emas and not rsis:
        return df
    # Averages to add: the column each smooths and its centre of mass.
    averages = {ema_col(n): (PRICE, (n - 1) / 2) for n in emas}
    for p in rsis:
        averages |= {gain_col(p): ("_gain", p - 1), loss_col(p): ("_loss", p - 1)}
    if rsis:
        change = F.col("_change")
        df = df.withColumn("_change", price_change(spec)).withColumns(
            {"_gain": gain_of(change), "_loss": loss_of(change)}).drop("_change")
    schema = T.StructType(list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in averages])
    sources = sorted({source for source, _ in averages.values()})

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "_group"):
            group = rows["_group"].to_numpy()
            # Only prices, gains and losses become pandas columns; the others pass through as they are.
            series = rows.select(sources).to_pandas().astype("float64").groupby(group)
            rows = rows.drop_columns("_group")
            by_com = {com: series.ewm(com=com, adjust=False).mean() for com in {com for _, com in averages.values()}}
            for name, (source, com) in averages.items():
                rows = rows.append_column(name, pa.array(by_com[com][source].to_numpy(), from_pandas=True))
            yield from rows.combine_chunks().to_batches()

    # Short series share a batch: a call for each of them would cost far more than its rows.
    ordered = df.withColumn("_group", F.xxhash64(spec.key, BLOCK)).repartition("_group").sortWithinPartitions("_group", RN)
    out = ordered.mapInArrow(smooth, schema)
    return out.withColumns({c: _null_nan(F.col(c)) for c in averages}).drop("_gain", "_loss")


def rsi_from_averages(avg_gain: Column, avg_loss: Column, rn: Column, period: int) -> Column:
    """0-100 RSI; null before row ``period`` and when neither gains nor losses."""
    value = (
        F.when((avg_loss == 0) & (avg_gain > 0), F.lit(100.0))
        .when((avg_gain == 0) & (avg_loss > 0), F.lit(0.0))
        .when((avg_gain > 0) & (avg_loss > 0),
              F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss))
    )
    return F.when(rn >= period, value)


def window_sums(windows: set[int]) -> dict[int, tuple[int, int] | None]:
    """Windows in ascending order, each with two shorter ones that make it up, or None if there are none.

    A sum of two sums costs one addition for each row, however long the window is.  So a long
    window that the others do not make up gets halves of its own."""
    out: dict[int, tuple[int, int] | None] = {}

    def add(n: int) -> None:
        parts = next(((m, n - m) for m in sorted(out, reverse=True) if n - m in out), None)
        if not parts and n >= _LONG_WINDOW:
            parts = (n - n // 2, n // 2)
            for half in sorted(set(parts) - out.keys()):
                add(half)
        out[n] = parts

    for n in sorted(windows):
        if n not in out:
            add(n)
    return out


def indicator_frame(clean: DataFrame, spec: SeriesSpec, plan: IndicatorPlan) -> DataFrame:
    """Blocked, halo-extended series with the planned indicator columns.

    ``clean`` holds (key, order, price, rn).  The result still holds halo rows
    (``_core`` false) so that callers can take lags before ``core_rows``.
    """
    spec = plan.spec_for(spec)
    df = with_halo(clean, spec, plan.lookback(), plan.ahead)
    df = _recursive_stage(df, spec, plan)
    price = F.col(PRICE)
    cols: dict[str, Column] = {}
    sums = window_sums(plan.sma)
    for n, parts in sums.items():
        f = frame(spec, 1 - n, 0)
        total = F.when(F.count(price).over(f) == n, F.sum(price).over(f))
        if parts:
            # The sum of the last rows and of those before them; null if any price is.
            total = F.col(f"_sum_{parts[0]}") + F.lag(f"_sum_{parts[1]}", parts[0]).over(block_window(spec))
        df = df.withColumn(f"_sum_{n}", total)
    cols |= {sma_col(n): F.col(f"_sum_{n}") / n for n in sorted(plan.sma)}
    for p in sorted(plan.rsi):
        cols[rsi_col(p)] = rsi_from_averages(F.col(gain_col(p)), F.col(loss_col(p)),
                                             F.col(RN), p)
    if cols:
        df = df.withColumns(cols)
    return df.drop(*[f"_sum_{n}" for n in sums], *[c for p in plan.rsi for c in (gain_col(p), loss_col(p))])


def effective_spec(spec: SeriesSpec, plan: IndicatorPlan) -> SeriesSpec:
    return plan.spec_for(spec)


def price_change(spec: SeriesSpec) -> Column:
    """Row-to-row change with no filling: null on row 1 or next to a null."""
    return F.col(PRICE) - F.lag(PRICE).over(block_window(spec))


def gain_of(change: Column) -> Column:
    return F.when(change > 0, change).otherwise(F.lit(0.0))


def loss_of(change: Column) -> Column:
    return F.when(change < 0, -change).otherwise(F.lit(0.0))
