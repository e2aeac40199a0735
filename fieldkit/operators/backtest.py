"""Backtests over blocked series: forward-filled returns, long/flat positions,
returns after costs, equity curves and per-symbol totals.

Several strategies are backtested side by side ("wide"): every signal column gets
its own position and return columns over one shared shuffle of the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .indicators import PRICE, IndicatorPlan, indicator_frame
from .series import (BLOCK, RN, SeriesSpec, block_window, carry_last, carry_product,
                     core_rows, running)
from .strategies import MovingAverageCrossover, Strategy, crossover_signals


def signal_frame(clean: DataFrame, spec: SeriesSpec, strategies: dict[str, Strategy],
                 ahead: int = 0, plan: IndicatorPlan | None = None) -> tuple[DataFrame, SeriesSpec]:
    """Core series rows with one ``<name>`` signal column per strategy and every
    indicator the strategies need.  Returns the frame and the block layout used."""
    plan = plan or IndicatorPlan()
    plan.ahead = max(plan.ahead, ahead)
    for s in strategies.values():
        s.needs(plan)
    spec = plan.spec_for(spec)
    df = indicator_frame(clean, spec, plan)
    crossovers = {n: s for n, s in strategies.items() if isinstance(s, MovingAverageCrossover)}
    if crossovers:
        # All crossovers in two projections, however many window pairs there are.
        df = crossover_signals(df, spec, {n: s.indicator_columns() for n, s in crossovers.items()})
    for name, s in strategies.items():
        if name not in crossovers:
            df = s.add_signal(df, spec, name)
    return df, spec


def with_returns(df: DataFrame, spec: SeriesSpec, signals: list[str]) -> DataFrame:
    """Add ``filled`` (last known price), ``ret`` (simple return) and, per signal
    column ``s``, ``pos_s`` and ``prev_pos_s`` (long 1 / flat 0).

    ``df`` holds core rows only, partitioned by (key, block)."""
    run = running(spec)
    w = block_window(spec)
    state = {s: F.when(F.col(s) == 1, 1).when(F.col(s) == -1, 0) for s in signals}
    local = {"_lf": F.last(PRICE, ignorenulls=True).over(run)}
    for s, st in state.items():
        local[f"_ls_{s}"] = F.last(st, ignorenulls=True).over(run)
    df = df.withColumns(local)
    lags = {"_plf": F.lag("_lf").over(w)}
    for s in signals:
        lags[f"_pls_{s}"] = F.lag(f"_ls_{s}").over(w)
    df = df.withColumns(lags)
    # Write the window stage once: the per-block carry table is then a narrow
    # scan of it, instead of a second run of the windows and their shuffle.
    df = materialize(df, "series-stage")
    carries = {"_cf": F.col(PRICE)}
    for s, st in state.items():
        carries[f"_cs_{s}"] = st
    df = carry_last(df, spec, carries)
    filled = F.coalesce(F.col("_lf"), F.col("_cf"))
    prev = F.coalesce(F.col("_plf"), F.col("_cf"))
    out = {"filled": filled, "ret": F.try_divide(filled, prev) - F.lit(1.0)}
    for s in signals:
        out[f"pos_{s}"] = F.coalesce(F.col(f"_ls_{s}"), F.col(f"_cs_{s}"), F.lit(0)).cast("int")
        out[f"prev_pos_{s}"] = F.coalesce(F.col(f"_pls_{s}"), F.col(f"_cs_{s}"), F.lit(0)).cast("int")
    drop = ["_lf", "_plf", "_cf"] + [f"_{p}_{s}" for s in signals for p in ("ls", "pls", "cs")]
    return df.withColumns(out).drop(*drop)


def strategy_return(signal: str, cost: Column | float) -> Column:
    """Previous position times the return, less the cost of this row's signal.
    Null wherever the return is null, so a cost on such a row is lost."""
    cost_col = cost if isinstance(cost, Column) else F.lit(float(cost))
    return (F.col(f"prev_pos_{signal}") * F.col("ret")
            - F.abs(F.col(signal)) * cost_col)


def with_strategy_returns(df: DataFrame, costs: dict[str, Column | float]) -> DataFrame:
    return df.withColumns({f"sret_{s}": strategy_return(s, c) for s, c in costs.items()})


def with_equity(df: DataFrame, spec: SeriesSpec, factors: dict[str, Column]) -> DataFrame:
    """Running growth factor of each return column, null where the return is null.

    Products run within a block and are carried across blocks."""
    run = running(spec)
    df = df.withColumns({f"_lp_{n}": F.product(F.when(r.isNotNull(), F.lit(1.0) + r)).over(run)
                         for n, r in factors.items()})
    df = carry_product(df, spec, {f"_cp_{n}": F.lit(1.0) + r for n, r in factors.items()})
    return df.withColumns({
        n: F.when(r.isNotNull(), F.coalesce(F.col(f"_lp_{n}"), F.lit(1.0)) * F.col(f"_cp_{n}"))
        for n, r in factors.items()
    }).drop(*[f"_{p}_{n}" for n in factors for p in ("lp", "cp")])


def compounded(r: Column) -> Column:
    """Aggregate: product of (1 + r) over non-null r, less 1; null if none."""
    return F.when(F.count(r) > 0, F.product(F.lit(1.0) + r) - F.lit(1.0))


def totals(df: DataFrame, spec: SeriesSpec, signals: list[str]) -> DataFrame:
    """One row per key: ``total_<s>``, ``trades_<s>``, ``buys_<s>``, ``sells_<s>`` per
    signal and ``buy_hold``.  A partial aggregate, so a hot key costs no more than
    any other."""
    aggs = [compounded(F.col("ret")).alias("buy_hold")]
    for s in signals:
        aggs += [
            compounded(F.col(f"sret_{s}")).alias(f"total_{s}"),
            F.count_if(F.col(s) != 0).alias(f"trades_{s}"),
            F.count_if(F.col(s) == 1).alias(f"buys_{s}"),
            F.count_if(F.col(s) == -1).alias(f"sells_{s}"),
        ]
    return df.groupBy(spec.key).agg(*aggs)


def stack_totals(wide: DataFrame, spec: SeriesSpec, labels: dict[str, str],
                 label_col: str = "strategy") -> DataFrame:
    """Long form of ``totals``: one row per key and signal column."""
    parts = [
        F.struct(F.lit(label).alias(label_col),
                 F.col(f"total_{s}").alias("total_return"),
                 F.col("buy_hold").alias("buy_hold_return"),
                 (F.col(f"total_{s}") - F.col("buy_hold")).alias("excess_return"),
                 F.col(f"trades_{s}").alias("num_trades"),
                 F.col(f"buys_{s}").alias("buy_signals"),
                 F.col(f"sells_{s}").alias("sell_signals"))
        for s, label in labels.items()
    ]
    return wide.select(spec.key, F.inline(F.array(*parts)))


def run_backtest(clean: DataFrame, spec: SeriesSpec, strategies: dict[str, Strategy],
                 costs: dict[str, float] | None = None,
                 plan: IndicatorPlan | None = None) -> tuple[DataFrame, SeriesSpec]:
    """Signals, returns, positions and after-cost returns for every strategy, as
    core rows of the series."""
    costs = costs or {n: 0.001 for n in strategies}
    df, spec = signal_frame(clean, spec, strategies, plan=plan)
    df = core_rows(df)
    df = with_returns(df, spec, list(strategies))
    return with_strategy_returns(df, costs), spec


__all__ = ["BLOCK", "RN", "compounded", "run_backtest", "signal_frame", "stack_totals",
           "strategy_return", "totals", "with_equity", "with_returns",
           "with_strategy_returns"]
