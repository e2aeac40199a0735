"""The price feed as a stream: keep the clean price table (and the crossover
signals derived from it) current as feed files land, late rows and corrections
included.  No row is dropped for lateness: the clean table is a keyed merge, not
a watermarked aggregation, so state lives in the table rather than in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.backtest import signal_frame
from ..operators.indicators import sma_col
from ..operators.series import DEFAULT_BLOCK_ROWS, SeriesSpec, core_rows, number_rows
from ..operators.strategies import MovingAverageCrossover
from ..operators.upsert import append_rows, latest_rows, read_rows, write_batch_output
from ..sources.quotes import (CLEAN_COLUMNS, QUOTES_SCHEMA, clean_quotes, quarantine_quotes,
                              usable_price)
from .runner import landed_rows, run_available

CLEAN_SCHEMA = "symbol string, ts timestamp_ntz, price double, received_at timestamp, month string"
MONTHS_SCHEMA = "symbol string, month string, n long, version long"
SIGNAL_SCHEMA = "symbol string, ts timestamp_ntz, short_ma double, long_ma double, signal int, version long"


def _month(time: str = "ts") -> Column:
    """Calendar month of a bar time, by which the clean table is partitioned."""
    return F.date_format(time, "yyyy-MM")


def _latest_prices(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, ["symbol", "ts"], ["received_at", F.coalesce(usable_price(F.col("price")), F.lit(-1.0))])


def _read_months(spark: SparkSession, root: str, pairs: DataFrame) -> DataFrame:
    """Clean rows of the given (symbol, month) pairs, reading only those months' folders."""
    months = [r[0] for r in pairs.select("month").distinct().collect()]
    rows = read_rows(spark, f"{root}/clean", CLEAN_SCHEMA).where(F.col("month").isin(months))
    return _latest_prices(rows.join(pairs.select("symbol", "month"), ["symbol", "month"], "left_semi").select(*CLEAN_COLUMNS, "month"))


def _merge_batch(root: str, batch: DataFrame, batch_id: int) -> DataFrame:
    rows = batch.select(*CLEAN_COLUMNS)
    append_rows(clean_quotes(rows).withColumn("month", _month()), f"{root}/clean", ("month",))
    write_batch_output(quarantine_quotes(rows), f"{root}/quarantine", f"b{batch_id}")
    return rows


def run_clean_stream(spark: SparkSession, landing: str, root: str) -> None:
    """Merge every landed feed file into ``root``'s clean table; unusable rows of
    each batch go to ``root/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(root, batch, batch_id)
    run_available(landed_rows(spark, landing, QUOTES_SCHEMA), handle, f"{root}/_progress_clean")


def run_signal_stream(spark: SparkSession, landing: str, root: str, short: int = 20,
                      long: int = 50, block_rows: int = DEFAULT_BLOCK_ROWS) -> None:
    """Keep SMA crossover signals current as feed files land.

    A batch can only change signals from its earliest bar per symbol onward, and
    a signal reads ``long`` earlier rows.  So each batch re-signals, per touched
    symbol, the suffix from that bar plus just enough earlier months to hold
    ``long + 1`` rows (found in the per-month row counts) -- never the whole
    history -- and merges the suffix into the signal table under a newer version.
    """
    spec = SeriesSpec("symbol", "ts", block_rows)
    strategy = MovingAverageCrossover(short, long)
    history = long + 1

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _merge_batch(root, batch, batch_id)
        # Refresh row counts of the months this batch touched.
        touched_months = rows.select("symbol", _month().alias("month")).distinct()
        counts = (_read_months(spark, root, touched_months).groupBy("symbol", "month")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("version", F.lit(batch_id).cast("long")))
        append_rows(counts, f"{root}/months")
        months = latest_rows(read_rows(spark, f"{root}/months", MONTHS_SCHEMA), ["symbol", "month"], ["version"])
        # Months to read: every month from the earliest changed one onward, and
        # earlier months back until they hold enough history rows.
        starts = rows.groupBy("symbol").agg(F.min("ts").alias("t_min"))
        known = months.join(starts, "symbol").withColumn("m_min", _month("t_min"))
        earlier = Window.partitionBy("symbol").orderBy(F.desc("month")).rowsBetween(
            Window.unboundedPreceding, -1)
        before = known.where(F.col("month") < F.col("m_min")).withColumn(
            "_seen", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        needed = (known.where(F.col("month") >= F.col("m_min")).select("symbol", "month")
                  .unionByName(before.where(F.col("_seen") < history).select("symbol", "month")))
        series = _read_months(spark, root, needed).drop("month")
        df, _ = signal_frame(number_rows(series, spec), spec, {"signal": strategy})
        out = (core_rows(df).join(starts, "symbol").where(F.col("ts") >= F.col("t_min"))
               .select("symbol", "ts", F.col(sma_col(short)).alias("short_ma"),
                       F.col(sma_col(long)).alias("long_ma"), "signal",
                       F.lit(batch_id).cast("long").alias("version")))
        append_rows(out, f"{root}/signals")

    run_available(landed_rows(spark, landing, QUOTES_SCHEMA), handle, f"{root}/_progress_signals")


def current_clean(spark: SparkSession, root: str) -> DataFrame:
    return _latest_prices(read_rows(spark, f"{root}/clean", CLEAN_SCHEMA).select(*CLEAN_COLUMNS))


def current_signals(spark: SparkSession, root: str) -> DataFrame:
    return latest_rows(read_rows(spark, f"{root}/signals", SIGNAL_SCHEMA), ["symbol", "ts"], ["version"]).drop("version")
