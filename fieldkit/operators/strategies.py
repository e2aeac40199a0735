"""Signal strategies: SMA/EMA crossover, RSI zone entry and the MA+RSI hybrid.

A strategy says which indicators it needs (``needs``), adds its signal column on
the halo-extended frame (``add_signal``, which may read earlier rows), and names
the indicator columns it exposes.  User-written strategies follow the same
protocol (see ``SeriesStrategy`` and ``PandasStrategy``) and are accepted
wherever a built-in one is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .indicators import (CROSS_TOLERANCE, PRICE, IndicatorPlan, ema_col, rsi_col,
                         sma_col)
from .series import BLOCK, CORE, RN, SeriesSpec, block_window

# Display names of the three built-in strategies, as each output labels them.
ALGORITHM_LABELS = {
    "ma": "Moving Average Crossover",
    "rsi": "RSI Strategy",
    "hybrid": "Hybrid Strategy (MA + RSI)",
}
MATRIX_PREFIXES = {"ma": "MA_Crossover", "rsi": "RSI", "hybrid": "Hybrid_MA_RSI"}
COMPARISON_LABELS = {"ma": "MA Crossover", "rsi": "RSI", "hybrid": "Hybrid (MA+RSI)"}
BEST_LABELS = {"ma": "MA Crossover", "rsi": "RSI", "hybrid": "Hybrid"}
HYBRID_MODES = ("confirm", "any")


def fmt_number(v) -> str | None:
    """Whole numbers without a fraction ('30'), others in shortest decimal form."""
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def crossover_signal(df: DataFrame, spec: SeriesSpec, short: Column, long: Column,
                     out: str) -> DataFrame:
    """+1 where short rises above long, -1 where it stops being above; 0 on row 1.

    Null averages count as "not above"."""
    up = f"_up_{out}"
    df = df.withColumn(up, F.when(short - long > F.lit(CROSS_TOLERANCE) * F.abs(long), 1)
                       .otherwise(0))
    return df.withColumn(
        out, F.coalesce(F.col(up) - F.lag(up).over(block_window(spec)), F.lit(0)).cast("int")
    ).drop(up)


def crossover_signals(df: DataFrame, spec: SeriesSpec,
                      pairs: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``crossover_signal`` for many (short, long) pairs at once."""
    w = block_window(spec)
    ups = {f"_up_{n}": F.when(s - l > F.lit(CROSS_TOLERANCE) * F.abs(l), 1).otherwise(0)
           for n, (s, l) in pairs.items()}
    df = df.withColumns(ups)
    sigs = {n: F.coalesce(F.col(f"_up_{n}") - F.lag(f"_up_{n}").over(w), F.lit(0)).cast("int")
            for n in pairs}
    return df.withColumns(sigs).drop(*ups)


def zone_entry_signal(df: DataFrame, spec: SeriesSpec, rsi: Column, oversold: float,
                      overbought: float, out: str) -> DataFrame:
    """+1 on entering the oversold zone, -1 on entering the overbought zone."""
    prev = f"_prev_{out}"
    df = df.withColumn(prev, F.lag(rsi).over(block_window(spec)))
    p = F.col(prev)
    sig = (F.when((p >= oversold) & (rsi < oversold), 1)
           .when((p <= overbought) & (rsi > overbought), -1).otherwise(0))
    return df.withColumn(out, sig.cast("int")).drop(prev)


class Strategy(Protocol):
    algorithm: str

    def needs(self, plan: IndicatorPlan) -> None: ...

    def add_signal(self, df: DataFrame, spec: SeriesSpec, out: str) -> DataFrame: ...

    def indicators(self) -> dict[str, Column]: ...

    def parameters(self) -> list[tuple[str, str | None]]: ...


@dataclass(frozen=True)
class MovingAverageCrossover:
    short_window: int = 20
    long_window: int = 50
    use_ema: bool = False
    algorithm: str = "ma"

    def _cols(self) -> tuple[str, str]:
        f = ema_col if self.use_ema else sma_col
        return f(self.short_window), f(self.long_window)

    def needs(self, plan: IndicatorPlan) -> None:
        (plan.ema if self.use_ema else plan.sma).update({self.short_window, self.long_window})

    def indicator_columns(self) -> tuple[Column, Column]:
        s, l = self._cols()
        return F.col(s), F.col(l)

    def add_signal(self, df, spec, out):
        s, l = self.indicator_columns()
        return crossover_signal(df, spec, s, l, out)

    def indicators(self):
        s, l = self._cols()
        return {"short_ma": F.col(s), "long_ma": F.col(l), "rsi": F.lit(None).cast("double")}

    def parameters(self):
        return [("short_window", fmt_number(self.short_window)),
                ("long_window", fmt_number(self.long_window)),
                ("ma_type", "EMA" if self.use_ema else "SMA")]


@dataclass(frozen=True)
class RSIStrategy:
    period: int = 14
    oversold: float = 30.0
    overbought: float = 70.0
    algorithm: str = "rsi"

    def needs(self, plan):
        plan.rsi.add(self.period)

    def add_signal(self, df, spec, out):
        return zone_entry_signal(df, spec, F.col(rsi_col(self.period)), self.oversold,
                                 self.overbought, out)

    def indicators(self):
        null = F.lit(None).cast("double")
        return {"short_ma": null, "long_ma": null, "rsi": F.col(rsi_col(self.period))}

    def parameters(self):
        return [("period", fmt_number(self.period)),
                ("oversold_threshold", fmt_number(self.oversold)),
                ("overbought_threshold", fmt_number(self.overbought))]


@dataclass(frozen=True)
class HybridStrategy:
    ma_short: int = 20
    ma_long: int = 50
    rsi_period: int = 14
    oversold: float = 30.0
    overbought: float = 70.0
    mode: str = "confirm"
    algorithm: str = "hybrid"

    def __post_init__(self):
        if self.mode not in HYBRID_MODES:
            raise ValueError(f"unknown hybrid mode {self.mode!r}")

    def needs(self, plan):
        plan.sma.update({self.ma_short, self.ma_long})
        plan.rsi.add(self.rsi_period)

    def add_signal(self, df, spec, out):
        ma, rs = f"_ma_{out}", f"_rsi_{out}"
        df = crossover_signal(df, spec, F.col(sma_col(self.ma_short)),
                              F.col(sma_col(self.ma_long)), ma)
        rsi = F.col(rsi_col(self.rsi_period))
        if self.mode == "confirm":
            sig = (F.when((F.col(ma) == 1) & (rsi < self.overbought), 1)
                   .when((F.col(ma) == -1) & (rsi > self.oversold), -1).otherwise(0))
            return df.withColumn(out, sig.cast("int")).drop(ma)
        df = zone_entry_signal(df, spec, rsi, self.oversold, self.overbought, rs)
        sig = (F.when((F.col(ma) == -1) | (F.col(rs) == -1), -1)
               .when((F.col(ma) == 1) | (F.col(rs) == 1), 1).otherwise(0))
        return df.withColumn(out, sig.cast("int")).drop(ma, rs)

    def indicators(self):
        return {"short_ma": F.col(sma_col(self.ma_short)),
                "long_ma": F.col(sma_col(self.ma_long)),
                "rsi": F.col(rsi_col(self.rsi_period))}

    def parameters(self):
        return [("mode", self.mode),
                ("ma_short_window", fmt_number(self.ma_short)),
                ("ma_long_window", fmt_number(self.ma_long)),
                ("rsi_period", fmt_number(self.rsi_period)),
                ("rsi_oversold", fmt_number(self.oversold)),
                ("rsi_overbought", fmt_number(self.overbought))]


def make_strategy(algorithm: str, **params) -> Strategy:
    """Build a built-in strategy by name (``ma``, ``rsi`` or ``hybrid``)."""
    if algorithm == "ma":
        return MovingAverageCrossover(**params)
    if algorithm == "rsi":
        return RSIStrategy(**params)
    if algorithm == "hybrid":
        return HybridStrategy(**params)
    raise ValueError(f"unknown algorithm {algorithm!r}; use 'ma', 'rsi' or 'hybrid'")


DEFAULT_STRATEGIES: dict[str, Strategy] = {
    "ma": MovingAverageCrossover(),
    "rsi": RSIStrategy(),
    "hybrid": HybridStrategy(),
}


def parameter_map(strategy: Strategy) -> Column:
    """The strategy's name and settings as a text map, ``algorithm`` first."""
    label = ALGORITHM_LABELS.get(strategy.algorithm, getattr(strategy, "name", strategy.algorithm))
    items = [("algorithm", label)] + list(strategy.parameters())
    args = []
    for k, v in items:
        args += [F.lit(k), F.lit(v).cast("string")]
    return F.create_map(*args)


def settings_map(strategy: Strategy) -> Column:
    """The strategy's settings alone as a text map (no ``algorithm`` entry)."""
    args = []
    for k, v in strategy.parameters():
        args += [F.lit(k), F.lit(v).cast("string")]
    return F.create_map(*args)


@dataclass(frozen=True)
class SeriesStrategy:
    """A user strategy written with Spark columns.

    ``signal`` receives the halo-extended frame and the block window and returns
    a DataFrame with the ``out`` column (1, -1 or 0); it may use ``F.lag`` over
    the window for up to ``lookback`` rows.
    """

    name: str
    signal: Callable[[DataFrame, object, str], DataFrame]
    sma: tuple[int, ...] = ()
    ema: tuple[int, ...] = ()
    rsi: tuple[int, ...] = ()
    lookback: int = 1
    algorithm: str = "custom"

    def needs(self, plan):
        plan.sma.update(self.sma)
        plan.ema.update(self.ema)
        plan.rsi.update(self.rsi)
        plan.extra_back = max(plan.extra_back, self.lookback)

    def add_signal(self, df, spec, out):
        df = self.signal(df, block_window(spec), out)
        return df.withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(0)))

    def indicators(self):
        null = F.lit(None).cast("double")
        return {"short_ma": null, "long_ma": null, "rsi": null}

    def parameters(self):
        return [("name", self.name)]


@dataclass(frozen=True)
class PandasStrategy:
    """A user strategy written as a pandas function of one ordered price series.

    ``fn(prices: pd.Series) -> pd.Series`` of 1/-1/0 must only look back at most
    ``lookback`` rows; it runs once per (key, block) group with that many halo
    rows, so a long series is never handled by one task.
    """

    name: str
    fn: Callable[[pd.Series], pd.Series]
    lookback: int
    algorithm: str = "custom"

    def needs(self, plan):
        plan.extra_back = max(plan.extra_back, self.lookback)

    def add_signal(self, df, spec, out):
        schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.IntegerType())])
        fn = self.fn

        def run(rows: pa.Table) -> pa.Table:
            # Only the prices become a pandas series; the other columns pass through as they are.
            rows = rows.sort_by(RN)
            prices = rows[PRICE].to_pandas().astype("float64").rename(PRICE)
            signal = pd.Series(fn(prices), index=prices.index).fillna(0).astype("int32")
            return rows.append_column(out, pa.array(signal))

        return df.groupBy(spec.key, BLOCK).applyInArrow(run, schema)

    def indicators(self):
        null = F.lit(None).cast("double")
        return {"short_ma": null, "long_ma": null, "rsi": null}

    def parameters(self):
        return [("name", self.name), ("lookback", str(self.lookback))]


__all__ = [
    "ALGORITHM_LABELS", "BEST_LABELS", "COMPARISON_LABELS", "CORE", "DEFAULT_STRATEGIES",
    "HybridStrategy", "MATRIX_PREFIXES", "MovingAverageCrossover", "PandasStrategy",
    "RSIStrategy", "SeriesStrategy", "Strategy", "crossover_signal", "crossover_signals",
    "make_strategy",
    "parameter_map", "settings_map", "zone_entry_signal",
]
