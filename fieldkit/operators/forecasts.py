"""Trading on price forecasts, with what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize
from .backtest import compounded
from .series import RN


def usable_forecasts(series: DataFrame, issued: DataFrame) -> DataFrame:
    """For each row and model the latest forecast of the next row's price issued by then.

    ``series`` has ``ts``, ``next_ts``, ``filled`` (last known price) and ``rn``; its times are
    taken as UTC.  Forecasts issued together are settled by the greatest.  A row is left out
    if its forecast isn't a finite number or no price is known yet.  ``up`` tells whether a rise is expected."""
    predicted = F.when(~F.isnan("predicted") & (F.abs("predicted") < float("inf")), F.col("predicted"))
    issued = issued.select("symbol", F.col("ts").alias("next_ts"), "model", predicted.alias("predicted"), "issued_at")
    known = series.select("symbol", "next_ts", RN, "filled", F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp").alias("now"))
    latest = known.join(issued, ["symbol", "next_ts"]).where("issued_at <= now").groupBy("symbol", "model", RN, "filled").agg(
        F.max(F.struct("issued_at", "predicted")).alias("last"))
    return latest.where("last.predicted IS NOT NULL AND filled IS NOT NULL").select("symbol", "model", RN, (F.col("last.predicted") > F.col("filled")).cast("int").alias("up"))


def backtest(series: DataFrame, issued: DataFrame, cost: float) -> DataFrame:
    """Returns of holding a symbol while its model expects a rise, against buy-and-hold.

    The test runs from a model's first usable forecast of a symbol to the row after its last
    one.  The position at a row is ``up`` itself, so each row needs only its own forecast and
    that of the row before: both are brought to it by one aggregate, without a window."""
    series = materialize(series.select("symbol", "ts", "next_ts", RN, "filled", "ret"), "forecast-series")
    usable = materialize(usable_forecasts(series, issued), "usable-forecasts")
    periods = usable.groupBy("symbol", "model").agg(F.min(RN).alias("first"), (F.max(RN) + 1).alias("last"))
    none = F.lit(0)
    tested = series.join(bounded_broadcast(periods), "symbol").where(F.col(RN).between(F.col("first"), F.col("last"))).select(
        "symbol", "model", RN, F.when(F.col(RN) > F.col("first"), F.col("ret")).alias("ret"), none.alias("up"), none.alias("before"))
    no_return = F.lit(None).cast("double").alias("ret")
    now = usable.select("symbol", "model", RN, no_return, "up", none.alias("before"))
    then = usable.select("symbol", "model", (F.col(RN) + 1).alias(RN), no_return, none.alias("up"), F.col("up").alias("before"))
    rows = tested.unionByName(now).unionByName(then).groupBy("symbol", "model", RN).agg(F.max("ret").alias("ret"), F.max("up").alias("up"), F.max("before").alias("before"))
    traded = F.col("up") != F.col("before")
    earned = F.col("before") * F.col("ret") - traded.cast("int") * F.lit(cost)
    return rows.groupBy("symbol", "model").agg(
        compounded(earned).alias("total_return"), compounded(F.col("ret")).alias("buy_hold_return"), F.count_if(traded).alias("num_trades")).select(
        "symbol", "model", "total_return", "buy_hold_return", (F.col("total_return") - F.col("buy_hold_return")).alias("excess_return"), "num_trades")
