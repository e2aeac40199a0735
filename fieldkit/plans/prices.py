"""Price-signal jobs over the raw feed: each takes (spark, base_dir) and returns
a DataFrame over the whole ``quotes`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest as bt
from ..operators import configs, forecasts, portfolio, profiling, reports
from ..operators import evaluation as ev
from ..operators.indicators import (PRICE, IndicatorPlan, gain_of, indicator_frame,
                                    loss_of, price_change, rsi_col, sma_col, ema_col)
from ..operators.series import BLOCK, RN, SeriesSpec, block_of, block_window, core_rows, number_rows
from ..operators.strategies import (BEST_LABELS, COMPARISON_LABELS, DEFAULT_STRATEGIES,
                                    MATRIX_PREFIXES, ALGORITHM_LABELS,
                                    MovingAverageCrossover, RSIStrategy, HybridStrategy,
                                    settings_map)
from ..sources.quotes import (clean_quotes, quarantine_quotes, raw_null_counts,
                              read_quotes)
from ..session import bounded_broadcast, materialize, scratch_dir
from ..sources.signal_files import read_signals, write_signals
from ..sources.sinks import write_csv
from ._io import saved, table

SPEC = SeriesSpec("symbol", "ts")
COST = 0.001
KEY = ["symbol", "ts"]


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_quotes(spark, table(base_dir, "quotes"))


def clean_series(spark: SparkSession, base_dir: str, spec: SeriesSpec = SPEC) -> DataFrame:
    """The clean price table with each row's ordinal ``rn`` within its symbol.

    De-duplication comes first, as a hash aggregate with map-side combining, so
    even a bar re-delivered millions of times reaches the shuffle as one row
    per map task; the unique bars are then range-partitioned and numbered."""
    raw = quotes(spark, base_dir).select("symbol", "ts", "price", "received_at")
    return number_rows(clean_quotes(raw).drop("received_at"), spec)


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_quotes(quotes(spark, base_dir))


def quotes_clean_load(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean price table and the quarantined rows (``quotes`` and
    ``quarantine`` below ``out``, by default a fresh folder) and return the former."""
    out = out or scratch_dir(spark, "quotes-load")
    saved(quarantine_quotes(quotes(spark, base_dir)), out, "quarantine")
    return saved(clean_prices(spark, base_dir), out, "quotes")


def quotes_quarantine(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the feed's unusable rows, with reasons, as the table ``quarantine``."""
    return saved(quarantine_quotes(quotes(spark, base_dir)), out or scratch_dir(spark, "quotes-quarantine"), "quarantine")


def daily_price_bars(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the first, greatest, least and last price of each symbol and date to the table
    ``bars``, however often the symbol is priced; dates without a usable price have no row."""
    priced = clean_prices(spark, base_dir).where("price IS NOT NULL")
    bars = priced.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.min_by("price", "ts").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"), F.count("*").alias("n_prices"))
    return saved(bars, out or scratch_dir(spark, "daily-bars"), "bars")


def quotes_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_null_counts(quotes(spark, base_dir))


def _indicators(spark, base_dir, plan: IndicatorPlan):
    spec = plan.spec_for(SPEC)
    return indicator_frame(clean_series(spark, base_dir), spec, plan), spec


def sma(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _indicators(spark, base_dir, IndicatorPlan(sma={20, 50}, extra_back=0))
    return core_rows(df).select("symbol", "ts", PRICE, sma_col(20), sma_col(50))


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _indicators(spark, base_dir, IndicatorPlan(ema={20, 50}, extra_back=0))
    return core_rows(df).select("symbol", "ts", PRICE, ema_col(20), ema_col(50))


def gains_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    df, spec = _indicators(spark, base_dir, IndicatorPlan(extra_back=1))
    df = df.withColumn("change", price_change(spec))
    return core_rows(df).select("symbol", "ts", "change",
                                gain_of(F.col("change")).alias("gain"),
                                loss_of(F.col("change")).alias("loss"))


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _indicators(spark, base_dir, IndicatorPlan(rsi={14}, extra_back=0))
    return core_rows(df).select("symbol", "ts", F.col(rsi_col(14)).alias("rsi"))


def _signals(spark, base_dir, strategies, ahead=0):
    df, spec = bt.signal_frame(clean_series(spark, base_dir), SPEC, strategies, ahead=ahead)
    return df, spec


def sma_crossover_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _signals(spark, base_dir, {"signal": MovingAverageCrossover(20, 50)})
    return core_rows(df).select("symbol", "ts", F.col(sma_col(20)).alias("short_ma"),
                                F.col(sma_col(50)).alias("long_ma"), "signal")


def ema_crossover_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _signals(spark, base_dir, {"signal": MovingAverageCrossover(20, 50, use_ema=True)})
    return core_rows(df).select("symbol", "ts", F.col(ema_col(20)).alias("short_ma"),
                                F.col(ema_col(50)).alias("long_ma"), "signal")


def rsi_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _signals(spark, base_dir, {"signal": RSIStrategy()})
    return core_rows(df).select("symbol", "ts", F.col(rsi_col(14)).alias("rsi"), "signal")


def hybrid_confirm_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _signals(spark, base_dir, {"signal": HybridStrategy(),
                                       "ma_signal": MovingAverageCrossover(20, 50)})
    return core_rows(df).select("symbol", "ts", "ma_signal", F.col(rsi_col(14)).alias("rsi"),
                                "signal")


def hybrid_any_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _signals(spark, base_dir, {"signal": HybridStrategy(mode="any"),
                                       "ma_signal": MovingAverageCrossover(20, 50),
                                       "rsi_signal": RSIStrategy()})
    return core_rows(df).select("symbol", "ts", "ma_signal", "rsi_signal", "signal")


def indicator_table(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _indicators(spark, base_dir, IndicatorPlan(sma={20, 50}, rsi={14}, extra_back=0))
    return core_rows(df).select(
        "symbol", "ts", PRICE, F.col(sma_col(20)).alias("short_ma"),
        F.col(sma_col(50)).alias("long_ma"), F.col(rsi_col(14)).alias("rsi"),
        F.lit(30.0).alias("oversold_line"), F.lit(70.0).alias("overbought_line"))


def signal_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    named = {f"{MATRIX_PREFIXES[k]}_signal": s for k, s in DEFAULT_STRATEGIES.items()}
    df, _ = _signals(spark, base_dir, named)
    return core_rows(df).select("symbol", "ts", PRICE, *named)


def _series_returns(spark, base_dir, strategies, plan=None):
    df, spec = bt.signal_frame(clean_series(spark, base_dir), SPEC, strategies, plan=plan)
    return bt.with_returns(core_rows(df), spec, list(strategies)), spec


def simple_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _series_returns(spark, base_dir, {})
    return df.select("symbol", "ts", "ret")


def forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    df, spec = _series_returns(spark, base_dir, {})
    return _forward(df, spec, "ret", "forward_ret").select("symbol", "ts", "forward_ret")


def _forward(df: DataFrame, spec: SeriesSpec, col: str, out: str) -> DataFrame:
    """Next row's value of ``col``: within a block by ``lead``, and for a block's
    last row from the first row of the next block."""
    w = block_window(spec)
    df = df.withColumn("_lead", F.lead(col).over(w))
    firsts = (df.groupBy(spec.key, BLOCK)
              .agg(F.min_by(col, F.col(RN)).alias("_next_first"))
              .withColumn(BLOCK, F.col(BLOCK) - 1))
    df = df.join(firsts, [spec.key, BLOCK], "left")
    last_in_block = (F.col(RN) % F.lit(spec.block_rows)) == 0
    return df.withColumn(out, F.when(last_in_block, F.col("_next_first"))
                         .otherwise(F.col("_lead"))).drop("_lead", "_next_first")


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _series_returns(spark, base_dir, {"signal": MovingAverageCrossover(20, 50)})
    return df.select("symbol", "ts", "signal", F.col("pos_signal").alias("position"))


def strategy_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _series_returns(spark, base_dir, {"signal": MovingAverageCrossover(20, 50)})
    df = bt.with_strategy_returns(df, {"signal": COST})
    return df.select("symbol", "ts", "signal", F.col("pos_signal").alias("position"), "ret",
                     F.col("sret_signal").alias("strategy_ret"))


def equity_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    df, spec = _series_returns(spark, base_dir, {"signal": MovingAverageCrossover(20, 50)})
    df = bt.with_strategy_returns(df, {"signal": COST})
    df = bt.with_equity(df, spec, {"strategy_equity": F.col("sret_signal"),
                                   "buy_hold_equity": F.col("ret")})
    return df.select("symbol", "ts", "strategy_equity", "buy_hold_equity")


def _default_totals(spark, base_dir):
    df, spec = bt.run_backtest(clean_series(spark, base_dir), SPEC, dict(DEFAULT_STRATEGIES))
    return bt.totals(df, spec, list(DEFAULT_STRATEGIES)), spec


def sma_backtest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: did a 20/50 SMA crossover beat buy-and-hold after costs?"""
    df, spec = bt.run_backtest(clean_series(spark, base_dir), SPEC,
                               {"ma": MovingAverageCrossover(20, 50)})
    t = bt.totals(df, spec, ["ma"])
    return t.select("symbol", F.col("total_ma").alias("total_return"),
                    F.col("buy_hold").alias("buy_hold_return"),
                    (F.col("total_ma") - F.col("buy_hold")).alias("excess_return"),
                    F.col("trades_ma").alias("num_trades"))


def backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t, spec = _default_totals(spark, base_dir)
    long = bt.stack_totals(t, spec, {k: k for k in DEFAULT_STRATEGIES})
    return long.select("symbol", "strategy", "total_return", "buy_hold_return",
                       "excess_return", "num_trades")


def strategy_comparison_report(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the default strategies' figures next to buy-and-hold as the table ``comparison``."""
    t, _ = _default_totals(spark, base_dir)

    def row(label: str, total: Column, excess: Column, *counts: Column) -> Column:
        return F.struct(F.lit(label).alias("strategy"), (total * 100).alias("total_return_pct"),
                        (excess * 100).alias("excess_return_pct"),
                        *(c.cast("bigint").alias(n) for n, c in zip(("num_trades", "buy_signals", "sell_signals"), counts)))

    held = F.col("buy_hold")
    rows = [row(COMPARISON_LABELS[k], F.col(f"total_{k}"), F.col(f"total_{k}") - held,
                F.col(f"trades_{k}"), F.col(f"buys_{k}"), F.col(f"sells_{k}")) for k in DEFAULT_STRATEGIES]
    rows.append(row("Buy & Hold", held, F.lit(0.0), F.lit(0), F.lit(1), F.lit(0)))
    return saved(t.select("symbol", F.inline(F.array(*rows))), out or scratch_dir(spark, "strategy-comparison"), "comparison")


def best_strategy_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    t, spec = _default_totals(spark, base_dir)
    long = bt.stack_totals(t, spec, {k: BEST_LABELS[k] for k in DEFAULT_STRATEGIES})
    order = {BEST_LABELS[k]: i for i, k in enumerate(DEFAULT_STRATEGIES)}
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    best = long.where(F.col("total_return").isNotNull()).groupBy("symbol").agg(
        F.max_by(F.struct("strategy", "total_return", "buy_hold_return", "excess_return",
                          "num_trades"),
                 F.struct(F.col("total_return"), -rank[F.col("strategy")])).alias("b"))
    symbols = t.select("symbol")
    return symbols.join(best, "symbol", "left").select(
        "symbol", F.col("b.strategy").alias("best_strategy"),
        F.col("b.total_return").alias("total_return"),
        F.col("b.buy_hold_return").alias("buy_hold_return"),
        F.col("b.excess_return").alias("excess_return"),
        F.col("b.num_trades").alias("num_trades"))


def signal_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t, spec = _default_totals(spark, base_dir)
    parts = [F.struct(F.lit(ALGORITHM_LABELS[k]).alias("algorithm"),
                      settings_map(s).alias("parameters"),
                      F.col(f"buys_{k}").alias("buy_signals"),
                      F.col(f"sells_{k}").alias("sell_signals"),
                      F.col(f"trades_{k}").alias("total_signals"))
             for k, s in DEFAULT_STRATEGIES.items()]
    return t.select("symbol", F.inline(F.array(*parts)))


# ---------------------------------------------------------------- evaluation

def _sma10_metric(spark, base_dir, name, metric):
    df, _ = _indicators(spark, base_dir, IndicatorPlan(sma={10}, extra_back=0))
    a, p = F.col(PRICE), F.col(sma_col(10))
    return core_rows(df).groupBy("symbol").agg(metric(a, p).alias(name))


def mean_absolute_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sma10_metric(spark, base_dir, "mae", ev.mae)


def root_mean_squared_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sma10_metric(spark, base_dir, "rmse", ev.rmse)


def mean_absolute_percentage_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sma10_metric(spark, base_dir, "mape", ev.mape)


def direction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _ = _series_returns(spark, base_dir, {"signal": MovingAverageCrossover(20, 50)})
    return df.groupBy("symbol").agg(
        ev.direction_accuracy(F.col("signal"), F.col("ret")).alias("direction_accuracy"))


def signal_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    df, spec = _series_returns(spark, base_dir, {"signal": HybridStrategy()})
    df = _forward(df, spec, "ret", "fwd")
    return df.groupBy("symbol").agg(*ev.signal_accuracy(F.col("signal"), F.col("fwd")))


def _forecasts(spark, base_dir):
    fc = spark.read.parquet(table(base_dir, "forecasts")).select(
        "symbol", "ts", "model", "predicted", "issued_at")
    return ev.latest_forecasts(fc)


def align_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.align_series(clean_prices(spark, base_dir), _forecasts(spark, base_dir))


def forecast_evaluation(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write each model's errors by symbol as the table ``metrics``."""
    pairs = align_series(spark, base_dir)
    a, p = F.col("actual"), F.col("predicted")
    metrics = pairs.groupBy("symbol", "model").agg(
        ev.strict(ev.mae(a, p), a, p).alias("mae"),
        ev.strict(ev.rmse(a, p), a, p).alias("rmse"),
        ev.strict(ev.mape(a, p), a, p).alias("mape"),
        F.count(F.lit(1)).alias("sample_size"))
    return saved(metrics, out or scratch_dir(spark, "forecast-evaluation"), "metrics")


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and model: would holding whenever the model expected a rise have beaten
    buy-and-hold after costs?  Only forecasts issued by the time of the trade count."""
    rows, spec = _series_returns(spark, base_dir, {})
    issued = spark.read.parquet(table(base_dir, "forecasts"))
    return forecasts.backtest(_forward(rows, spec, "ts", "next_ts"), issued, COST)


# ---------------------------------------------------------------- parameter search

GRID_SHORT = (5, 10, 15, 20, 25)
GRID_LONG = (30, 40, 50, 60, 70, 80, 90)


def grid_pairs(shorts=GRID_SHORT, longs=GRID_LONG) -> list[tuple[int, int]]:
    """Window pairs in short-major order, keeping only short < long."""
    return [(s, l) for s in shorts for l in longs if s < l]


def ma_grid_scores(spark: SparkSession, base_dir: str, shorts=GRID_SHORT, longs=GRID_LONG) -> DataFrame:
    """Score = sum of signal x next row's return per window pair; all pairs are
    scored in one pass over the series (one SMA column per window)."""
    pairs = grid_pairs(shorts, longs)
    strategies = {f"g{i}": MovingAverageCrossover(s, l) for i, (s, l) in enumerate(pairs)}
    df, spec = _series_returns_signals_only(spark, base_dir, strategies)
    df = _forward(df, spec, "ret", "fwd")
    aggs = []
    for i, name in enumerate(strategies, 1):
        aggs += [F.coalesce(F.sum(_signal_of(i) * F.col("fwd")), F.lit(0.0)).alias(f"s_{name}"),
                 F.count_if(_signal_of(i) != 0).alias(f"n_{name}")]
    wide = df.groupBy("symbol").agg(*aggs)
    parts = [F.struct(F.lit(s).alias("short_window"), F.lit(l).alias("long_window"),
                      F.lit(i + 1).alias("grid_pos"), F.col(f"s_g{i}").alias("score"),
                      F.col(f"n_g{i}").alias("num_signals"))
             for i, (s, l) in enumerate(pairs)]
    return wide.select("symbol", F.inline(F.array(*parts)))


def _with_crossings(df: DataFrame, strategies: dict) -> DataFrame:
    """The series with the signals of all strategies as one array, ``crossings``: i for each buy of
    the i-th strategy, and -i for each sell.

    Signals are rare, so a row takes little memory and disk, however many strategies there are."""
    signals = F.array(*(F.col(name) * i for i, name in enumerate(strategies, 1)))
    return core_rows(df).select(*KEY, PRICE, RN, BLOCK, F.array_remove(signals, 0).alias("crossings"))


def _signal_of(i: int | Column) -> Column:
    """The signal of the i-th strategy in ``crossings``."""
    i = i if isinstance(i, Column) else F.lit(i)
    return F.when(F.array_contains("crossings", i), 1).when(F.array_contains("crossings", -i), -1).otherwise(0)


def _series_returns_signals_only(spark, base_dir, strategies):
    df, spec = bt.signal_frame(clean_series(spark, base_dir), SPEC, strategies)
    return bt.with_returns(_with_crossings(df, strategies), spec, []), spec


def ma_parameter_search(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = ma_grid_scores(spark, base_dir)
    best = scores.groupBy("symbol").agg(F.max_by(
        F.struct("short_window", "long_window", "score"),
        F.struct(F.col("score"), -F.col("grid_pos"))).alias("b"))
    return best.select("symbol", F.col("b.short_window").alias("short_window"),
                       F.col("b.long_window").alias("long_window"),
                       F.col("b.score").alias("best_score"))


def portfolio_ma_search(spark: SparkSession, base_dir: str, shorts=range(5, 51, 5), longs=range(20, 201, 20)) -> DataFrame:
    """Rank the window pairs of the given ranges by their mean score over all symbols, each
    counted once.  Means within 1e-9 of each other are equal and share a rank."""
    score = F.col("score")
    by_pair = ma_grid_scores(spark, base_dir, shorts, longs).groupBy("short_window", "long_window").agg(
        F.count("*").alias("n_symbols"), F.avg(score).alias("mean_score"), F.count_if(score > 1e-12).alias("n_positive"))
    # One row for each pair that the caller asked for, so they fit into one array.
    pairs = by_pair.agg(F.collect_list(F.struct("*")).alias("pairs"))
    better = F.size(F.filter("pairs", lambda p: p["mean_score"] > F.col("mean_score") + 1e-9))
    return pairs.select("pairs", F.inline("pairs")).select(*by_pair.columns, (better + 1).alias("rank"))


def ma_holdout_backtest(spark: SparkSession, base_dir: str, shorts=GRID_SHORT, longs=GRID_LONG) -> DataFrame:
    """Per symbol: the best window pair on the first half of the rows, backtested on the second half.

    Averages reach back across the middle; positions, returns and the last known price start
    anew there.  A symbol with one row has nothing to learn from and gets the first pair."""
    pairs = grid_pairs(shorts, longs)
    strategies = {f"g{i}": MovingAverageCrossover(s, l) for i, (s, l) in enumerate(pairs)}
    clean = clean_series(spark, base_dir)
    halves = bounded_broadcast(clean.groupBy("symbol").agg(F.floor(F.count("*") / 2).alias("half")))
    df, spec = bt.signal_frame(clean, SPEC, strategies)
    df = bt.with_returns(_with_crossings(df, strategies), spec, [])
    # A signal on row i earns the return of row i + 1, which must be a training row too.
    df = _forward(df, spec, "ret", "fwd").select("symbol", "ts", PRICE, RN, "fwd", "crossings").join(halves, "symbol")
    df = materialize(df, "holdout-signals")
    training = F.col(RN) < F.col("half")
    scores = df.groupBy("symbol").agg(F.array(*(F.coalesce(F.sum(F.when(training, _signal_of(i) * F.col("fwd"))), F.lit(0.0)) for i in range(1, len(pairs) + 1))).alias("scores"))
    best = scores.withColumn("train_score", F.array_max("scores")).withColumn("pick", F.array_position("scores", F.col("train_score")).cast("int"))
    windows = F.element_at(F.array(*(F.struct(F.lit(s).alias("short_window"), F.lit(l).alias("long_window")) for s, l in pairs)), F.col("pick"))
    best = materialize(best.select("symbol", "pick", "train_score", windows.alias("w")), "holdout-windows")
    test = df.where(F.col(RN) > F.col("half")).join(bounded_broadcast(best.select("symbol", "pick")), "symbol")
    test = test.select("symbol", "ts", PRICE, (F.col(RN) - F.col("half")).alias(RN), _signal_of(F.col("pick")).alias("signal"))
    test = test.withColumn(BLOCK, block_of(F.col(RN), spec.block_rows))
    test = bt.with_strategy_returns(bt.with_returns(test, spec, ["signal"]), {"signal": COST})
    return best.join(bt.totals(test, spec, ["signal"]), "symbol").select(
        "symbol", "w.short_window", "w.long_window", "train_score", F.col("total_signal").alias("total_return"), F.col("buy_hold").alias("buy_hold_return"),
        (F.col("total_signal") - F.col("buy_hold")).alias("excess_return"), F.col("trades_signal").alias("num_trades"))


# ---------------------------------------------------------------- reports

def _hybrid_signals(spark, base_dir):
    df, _ = _signals(spark, base_dir, {"signal": HybridStrategy()})
    return core_rows(df)


def signal_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _hybrid_signals(spark, base_dir)
    return df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.when(F.col("signal") == 1, F.col("ts")))).alias("buy_dates"),
        F.sort_array(F.collect_list(F.when(F.col("signal") == -1, F.col("ts")))).alias("sell_dates"))


def signal_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _hybrid_signals(spark, base_dir)
    counts = df.groupBy("symbol").agg(
        F.count_if(F.col("signal") == 1).alias("b"), F.count_if(F.col("signal") == -1).alias("s"),
        F.count_if(F.col("signal") != 0).alias("t"))
    return counts.select("symbol", reports.signal_report(
        F.col("symbol"), HybridStrategy(), F.col("b"), F.col("s"), F.col("t")).alias("report"))


# ---------------------------------------------------------------- configs

def strategy_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table(base_dir, "strategy_configs"))


def rejected_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled configs that cannot run, with the reason; they produce no rows."""
    return configs.rejected_configs(strategy_configs(spark, base_dir))


def strategy_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return configs.parameters_table(strategy_configs(spark, base_dir))


def _config_rows(spark, base_dir, stored=False):
    valid, _rejected = configs.load_configs(strategy_configs(spark, base_dir))
    return portfolio.config_rows(clean_series(spark, base_dir), SPEC, valid, stored)


def _config_returns(spark, base_dir):
    valid, _rejected = configs.load_configs(strategy_configs(spark, base_dir))
    clean = clean_series(spark, base_dir)
    return portfolio.config_returns(*portfolio.config_rows(clean, SPEC, valid), clean)


def config_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.signal_table(_config_rows(spark, base_dir)[0])


def portfolio_signal_export(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every config's signals to its own folder of gzipped CSV files,
    ``signals/config_id=<id>``, and the configs that cannot run to the table ``rejected``."""
    out = out or scratch_dir(spark, "signal-export")
    saved(rejected_configs(spark, base_dir), out, "rejected")
    rows = portfolio.signal_table(_config_rows(spark, base_dir, stored=True)[0])
    write_csv(rows, f"{out}/signals", ["config_id"], compression="gzip")
    return rows


def signal_action(spark: SparkSession, base_dir: str) -> DataFrame:
    return config_signals(spark, base_dir).select(
        "config_id", "symbol", "ts", "signal", "action")


def portfolio_backtest_by_config(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every config's figures by symbol to the table ``results`` and the
    configs that cannot run to ``rejected``."""
    out = out or scratch_dir(spark, "portfolio-backtest")
    saved(rejected_configs(spark, base_dir), out, "rejected")
    return saved(portfolio.config_totals(*_config_returns(spark, base_dir)), out, "results")


def signal_csv_export(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every config's indicators, threshold lines, signals and actions to its own folder
    of gzipped CSV files below ``out/signals``, and the configs that cannot run to a new table below
    ``out/rejected``; return the rows as read back from the folders."""
    out = out or scratch_dir(spark, "signal-csv")
    rows = portfolio.export_table(_config_rows(spark, base_dir, stored=True)[0])
    export = write_signals(rows, f"{out}/signals", compression="gzip")
    saved(rejected_configs(spark, base_dir), f"{out}/rejected", export.rsplit("/", 1)[1])
    return read_signals(spark, f"{out}/signals")


def trade_ledger(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every round-trip trade of every config to the table ``trades``, open ones
    included, and the configs that cannot run to ``rejected``."""
    out = out or scratch_dir(spark, "trade-ledger")
    saved(rejected_configs(spark, base_dir), out, "rejected")
    return saved(portfolio.trades(*_config_returns(spark, base_dir)), out, "trades")


def portfolio_equity_by_day(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write how an equal-weight portfolio grew day by day under every config to the
    table ``equity``, and the configs that cannot run to ``rejected``."""
    out = out or scratch_dir(spark, "portfolio-equity")
    saved(rejected_configs(spark, base_dir), out, "rejected")
    return saved(portfolio.equity_by_day(*_config_returns(spark, base_dir)), out, "equity")


def best_config_by_metric(spark: SparkSession, base_dir: str, metrics: tuple[str, ...] = portfolio.METRICS, out: str | None = None) -> DataFrame:
    """Write the best config of each symbol by each metric to the table ``best``, and the
    configs that cannot run to ``rejected``."""
    out = out or scratch_dir(spark, "best-config")
    saved(rejected_configs(spark, base_dir), out, "rejected")
    symbols = clean_prices(spark, base_dir).select("symbol").distinct().select("symbol", F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    best = portfolio.best_configs(*_config_returns(spark, base_dir), metrics)
    return saved(symbols.join(best, ["symbol", "metric"], "left"), out, "best")


def custom_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-written strategy (price against its own 30-row SMA, in Spark columns)
    and the same rule as a pandas function, backtested next to the built-in
    crossover on every symbol."""
    from ..operators.custom import momentum_pandas, momentum_spark
    strategies = {"MA_Crossover": MovingAverageCrossover(20, 50),
                  "Momentum": momentum_spark(30), "Momentum_pandas": momentum_pandas(30)}
    df, spec = bt.run_backtest(clean_series(spark, base_dir), SPEC, strategies)
    t = bt.totals(df, spec, list(strategies))
    return bt.stack_totals(t, spec, {k: k for k in strategies}).select(
        "symbol", "strategy", "total_return", "buy_hold_return", "excess_return", "num_trades",
        "buy_signals", "sell_signals")


# ---------------------------------------------------------------- price profiles

def price_describe_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_prices(spark, base_dir)
    values = materialize(clean.select("symbol", F.col("price").alias("value")), "symbol-prices")
    d = profiling.describe(values.where(F.col("value").isNotNull()), ["symbol"])
    symbols = values.select("symbol").distinct()
    return symbols.join(d, "symbol", "left").select(
        "symbol", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def price_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_prices(spark, base_dir).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], 1000)
    return clean.groupBy("symbol").agg(F.count("price").alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


# ---------------------------------------------------------------- merges

MERGE_CUTOFF = "2024-07-01T00:00:00Z"


def utc_month(ts: str) -> "F.Column":
    """Calendar month (UTC) of an instant column, as 'yyyy-MM'."""
    wall = F.convert_timezone(None, F.lit("UTC"), F.col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM")


def _months_from(start: dt.datetime, last: dt.datetime | None) -> list[tuple[dt.datetime, dt.datetime]]:
    """First and next month's first instant, from ``start`` until ``last`` is covered."""
    out = []
    while last and start <= last:
        after = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        out.append((start, after))
        start = after
    return out


def quotes_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the clean table from rows received before the cutoff, then merge
    the later rows month by month of arrival.  Each batch's unusable rows go to a
    quarantine table."""
    from ..operators.upsert import append_rows, latest_rows, read_rows, write_batch_output
    from ..sources.quotes import CLEAN_COLUMNS, QUOTES_SCHEMA, usable_price
    root = scratch_dir(spark, "quotes-merge")
    raw = quotes(spark, base_dir).select(*CLEAN_COLUMNS)
    received = F.col("received_at")
    cutoff = dt.datetime.fromisoformat(MERGE_CUTOFF)
    last = raw.agg(F.unix_micros(F.max(received))).first()[0]
    last = last and dt.datetime.fromtimestamp(last / 1e6, dt.timezone.utc)

    def instant(t: dt.datetime) -> Column:
        return F.lit(t.isoformat()).cast("timestamp")

    # The feed is stored as it arrived, so each range of arrival times reads its own part of it.
    batches = {"initial": raw.where(received < instant(cutoff))}
    batches |= {f"{a:%Y-%m}": raw.where((received >= instant(a)) & (received < instant(b))) for a, b in _months_from(cutoff, last)}
    for name, batch in batches.items():
        append_rows(clean_quotes(batch), f"{root}/clean")
        write_batch_output(quarantine_quotes(batch), f"{root}/quarantine", name)
    return latest_rows(read_rows(spark, f"{root}/clean", QUOTES_SCHEMA), ["symbol", "ts"], ["received_at", F.coalesce(usable_price(F.col("price")), F.lit(-1.0))])
