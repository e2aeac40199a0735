"""Prediction and signal accuracy: aligned forecasts, MAE / RMSE / MAPE, and
direction accuracy of signals against same-row or next-row returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (symbol, ts, model): the latest issued, ties to the
    greatest predicted value; then forecasts with no usable value are dropped."""
    value = F.when(~F.isnan("predicted"), F.col("predicted"))
    pick = F.max(F.struct(F.col("issued_at").alias("i"), value.alias("p")))
    return (forecasts.groupBy("symbol", "ts", "model").agg(pick.alias("_w"))
            .select("symbol", "ts", "model", F.col("_w.p").alias("predicted"))
            .where(F.col("predicted").isNotNull()))


def align_series(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """Pair each forecast with the clean price of the same symbol and bar time."""
    return (predicted.join(actual.select("symbol", "ts", F.col("price").alias("actual")),
                           ["symbol", "ts"], "inner")
            .select("symbol", "model", "ts", "actual", "predicted"))


def mae(a: Column, p: Column) -> Column:
    return F.avg(F.abs(a - p))


def rmse(a: Column, p: Column) -> Column:
    return F.sqrt(F.avg((a - p) * (a - p)))


def mape(a: Column, p: Column) -> Column:
    """Percent error over pairs whose actual is not zero; null if there are none."""
    return F.lit(100.0) * F.avg(F.abs(F.try_divide(a - p, a)))


def strict(metric: Column, a: Column, p: Column) -> Column:
    """A metric that is null as soon as one pair is incomplete, as an average
    over a NaN would be."""
    return F.when(F.count_if(a.isNull() | p.isNull()) == 0, metric)


def percent(num: Column, den: Column) -> Column:
    """100 * num / den, and 0 when den is 0."""
    return F.coalesce(F.lit(100.0) * F.try_divide(num.cast("double"), den.cast("double")),
                      F.lit(0.0))


def direction_accuracy(signal: Column, ret: Column) -> Column:
    """Aggregate: percent of non-zero signals equal to the sign of ``ret``; a
    null or zero return counts as wrong."""
    hits = F.count_if((signal != 0) & (F.signum(ret) == signal))
    return percent(hits, F.count_if(signal != 0))


def signal_accuracy(signal: Column, forward: Column) -> list[Column]:
    """Aggregates: accuracy, profitable and total trades, win rate against the
    next row's return."""
    total = F.count_if(signal != 0)
    won = F.count_if(signal * forward > 0)
    return [percent(won, total).alias("direction_accuracy"),
            won.alias("profitable_trades"), total.alias("total_trades"),
            percent(won, total).alias("win_rate")]
