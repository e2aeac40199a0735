"""The raw price feed: read with its declared schema, reduce to one clean row per
(symbol, ts), and list the rows whose price is unusable.

A feed row is usable when its price is a finite number above zero.  The latest
arrival for a bar wins even when its price is unusable: a bad tick leaves the bar
missing rather than reviving an older value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

CLEAN_COLUMNS = ["symbol", "ts", "price", "received_at"]


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed, enforcing its schema (a file with other types fails here)."""
    return spark.read.schema(QUOTES_SCHEMA).parquet(path)


def usable_price(price: Column) -> Column:
    """The price when it is finite and above zero, else null."""
    return F.when(
        ~F.isnan(price) & (price > 0) & (price < F.lit(float("inf"))), price
    )


def quarantine_reason(price: Column) -> Column:
    """Why a feed price is unusable; null for a usable one."""
    return (
        F.when(price.isNull() | F.isnan(price), F.lit("missing"))
        .when(F.abs(price) == F.lit(float("inf")), F.lit("infinite"))
        .when(price <= 0, F.lit("non_positive"))
    )


def latest_per_bar(raw: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the latest arrival, ties broken by the greatest
    usable price.  Works on any set of feed rows, so the same rule serves batch
    loads, merges and streams."""
    good = usable_price(F.col("price"))
    pick = F.max(F.struct(
        F.col("received_at").alias("r"),
        F.coalesce(good, F.lit(-1.0)).alias("p"),
    ))
    return (
        raw.groupBy("symbol", "ts")
        .agg(pick.alias("_w"))
        .select(
            "symbol", "ts",
            F.when(F.col("_w.p") > 0, F.col("_w.p")).alias("price"),
            F.col("_w.r").alias("received_at"),
        )
    )


def clean_quotes(raw: DataFrame) -> DataFrame:
    """The clean price table: one row per (symbol, ts), latest arrival wins,
    unusable prices null."""
    return latest_per_bar(raw.select(*CLEAN_COLUMNS))


def quarantine_quotes(raw: DataFrame) -> DataFrame:
    """Every raw row with an unusable price and the reason; repeats kept."""
    reason = quarantine_reason(F.col("price"))
    return (
        raw.where(reason.isNotNull())
        .select(
            "symbol", "ts",
            F.when(~F.isnan("price"), F.col("price")).alias("price"),
            "received_at",
            reason.alias("reason"),
        )
    )


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """Rows and missing values per feed column (NaN counts as missing for price)."""
    exprs = [F.count(F.lit(1)).alias("n_rows")]
    for name in CLEAN_COLUMNS:
        miss = F.col(name).isNull()
        if name == "price":
            miss = miss | F.isnan(F.col(name))
        exprs.append(F.count_if(miss).alias(name))
    wide = raw.agg(*exprs)
    stack = ", ".join(f"'{c}', `{c}`" for c in CLEAN_COLUMNS)
    return wide.selectExpr(
        f"stack({len(CLEAN_COLUMNS)}, {stack}) as (column, n_missing)", "n_rows"
    ).select("column", "n_rows", F.col("n_missing").cast("bigint"))
