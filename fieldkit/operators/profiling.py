"""Table profiling: shape, missing values, numeric summaries with exact or
approximate quartiles, value frequencies and a repeatable head.

Exact quartiles never sort values or hold a group in one task: counts by bucket narrow
down where each wanted value lies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize
from .series import SeriesSpec, number_rows

QUARTILES = (0.25, 0.5, 0.75)
BUCKETS = 1024  # into which a range of values is cut


def shape(df: DataFrame, n_columns: int | None = None) -> DataFrame:
    cols = len(df.columns) if n_columns is None else n_columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(cols).cast("int").alias("n_columns"))


def missing(c: Column, dtype: str) -> Column:
    """Null, or NaN for floating columns."""
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column with its count of missing values, in one pass."""
    columns = columns or df.columns
    types = dict(df.dtypes)
    wide = df.agg(*[F.count_if(missing(F.col(f"`{c}`"), types[c])).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column, n_missing)").select(
        "column", F.col("n_missing").cast("bigint"))


def columns_with_nulls(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("n_missing") > 0)


def long_values(df: DataFrame, columns: list[str], name: str = "column") -> DataFrame:
    """Unpivot numeric columns to (name, value double), nulls and NaN dropped."""
    parts = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value"))
             for c in columns]
    out = df.select(F.inline(F.array(*parts)))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(values: DataFrame, keys: list[str], probs=QUARTILES,
                    value: str = "value", weight: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles at position (n - 1) * p of each group's values, each
    counted as often as the column ``weight`` says, without sorting or gathering a group.

    The range in which a wanted value lies is cut into buckets, and counts tell the one that
    holds it; its least and greatest value are the next range, until they are equal.  Each
    round reads ``values`` again, so they should be a written table.  Keys must not be null."""
    v, times = F.col(value), F.col(weight) if weight else F.lit(1)
    whole = materialize(values.groupBy(*keys).agg(F.sum(times).alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi")), "quantile-ranges")
    at = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.array(*(f(x).cast("long") for x in at for f in (F.floor, F.ceil))))
    open_ = whole.select(*keys, F.explode(ranks).alias("_rank"), "_lo", "_hi").withColumn("_left", F.col("_rank"))
    found = []
    while True:
        found.append(open_.where("_lo = _hi").select(*keys, "_rank", F.col("_lo").alias("_v")))
        open_ = open_.where("_lo < _hi")
        if open_.isEmpty():
            break
        ranges = open_.select(*keys, "_lo", "_hi").distinct()
        # Halves, as the width of a range may be beyond the largest double.
        place = (v / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
        buckets = (values.join(bounded_broadcast(ranges), keys).where(v.between(F.col("_lo"), F.col("_hi")))
                   .groupBy(*keys, "_lo", "_hi", F.least(F.floor(place * BUCKETS), F.lit(BUCKETS - 1)).alias("_b"))
                   .agg(F.sum(times).alias("_m"), F.min(v).alias("_least"), F.max(v).alias("_most")))
        # A range has at most BUCKETS rows here.
        before = Window.partitionBy(*keys, "_lo", "_hi").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        buckets = buckets.withColumn("_before", F.coalesce(F.sum("_m").over(before), F.lit(0)))
        inside = (F.col("_left") >= F.col("_before")) & (F.col("_left") < F.col("_before") + F.col("_m"))
        open_ = materialize(open_.join(buckets, [*keys, "_lo", "_hi"]).where(inside).select(
            *keys, "_rank", F.col("_least").alias("_lo"), F.col("_most").alias("_hi"), (F.col("_left") - F.col("_before")).alias("_left")), "quantile-ranges")
    by_rank = reduce(DataFrame.unionByName, found).groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    lows, highs = ([F.col("_at")[f(x).cast("long")] for x in at] for f in (F.floor, F.ceil))
    return whole.join(by_rank, keys).select(*keys, *((lo + (hi - lo) * (x - F.floor(x))).alias(f"q{int(round(p * 100))}")
                                                     for p, x, lo, hi in zip(probs, at, lows, highs)))


_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def infer_columns(records: DataFrame, names: DataFrame, missing_tokens: list[str]) -> DataFrame:
    """Type and summary of each column of records that carry their own ``header`` and ``fields``.

    Records become (column, value) rows and are counted by both before anything else, so a
    value costs one row however often it occurs, and a type is whatever all of a column's
    values allow.  A name that a header repeats stands for its first column.  ``names`` lists every
    ``column``, also those without a record."""
    cells = F.transform(F.array_distinct("header"), lambda c: F.struct(c.alias("column"), F.get("fields", (F.array_position(F.col("header"), c) - 1).cast("int")).alias("value")))
    value = F.when(~F.col("value").isin(missing_tokens), F.col("value"))
    counted = materialize(records.select(F.inline(cells)).groupBy("column", value.alias("value")).agg(F.count("*").alias("n")), "column-values")
    n_records = records.count()
    present = counted.where("value IS NOT NULL")
    text = F.col("value")
    whole = text.rlike(r"^[+-]?\d+$") & text.try_cast("bigint").isNotNull()
    summary = present.groupBy("column").agg(
        F.sum("n").alias("count"), F.every(whole).alias("_whole"), F.every(text.rlike(_DECIMAL)).alias("_decimal"), F.every(F.lower(text).isin("true", "false")).alias("_truth"),
        F.count("*").alias("n_unique"), F.min(F.struct((-F.col("n")).alias("by_count"), text.alias("value"))).alias("_top"))
    kind = (F.when(F.col("_whole"), "bigint").when(F.col("_decimal"), "double").when(F.col("_truth"), "boolean")
            .when(F.col("count").isNull(), "double").otherwise("string"))
    columns = materialize(names.join(summary, "column", "left").withColumn("type", kind), "column-types")
    numeric = F.col("type").isin("bigint", "double")
    numbers = materialize(present.join(F.broadcast(columns.where(numeric).select("column")), "column").select("column", text.cast("double").alias("value"), "n"), "column-numbers")
    mean = numbers.groupBy("column").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    spread = numbers.join(F.broadcast(mean.select("column", "mean")), "column").groupBy("column").agg(
        F.when(F.sum("n") >= 2, F.sqrt(F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)) / (F.sum("n") - 1))).alias("std"))
    out = columns.join(mean, "column", "left").join(spread, "column", "left").join(exact_quantiles(numbers, ["column"], weight="n"), "column", "left")
    texts = {"n_unique": F.col("n_unique"), "top": F.col("_top.value"), "freq": -F.col("_top.by_count")}
    return out.select("column", "type", F.coalesce("count", F.lit(0)).alias("count"), (F.lit(n_records) - F.coalesce("count", F.lit(0))).alias("n_missing"),
                      "mean", "std", "min", "q25", "q50", "q75", "max", *(F.when(~numeric, c).alias(n) for n, c in texts.items()))


def describe(values: DataFrame, keys: list[str], value: str = "value",
             approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per group of non-null
    values.  Exact quartiles by default; ``approx_accuracy`` switches to
    ``percentile_approx`` (rank error at most n / accuracy)."""
    v = F.col(value)
    base = values.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    if approx_accuracy:
        qs = values.groupBy(*keys).agg(
            F.percentile_approx(v, list(QUARTILES), approx_accuracy).alias("_q"))
        qs = qs.select(*keys, *[F.col("_q")[i].alias(f"q{int(p * 100)}")
                                for i, p in enumerate(QUARTILES)])
    else:
        qs = exact_quantiles(values, keys, QUARTILES, value)
    out = base.join(qs, keys, "left")
    return out.select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most common first, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))
    # Ranking by a global order would run in one task; number_rows ranks the
    # distinct values range-partitioned instead.
    keyed = counts.withColumns({"_all": F.lit(0), "_neg": -F.col("n")})
    ranked = number_rows(keyed, SeriesSpec("_all", "_neg"), order_extra=[column])
    return ranked.select(column, "n", F.col("rn").cast("int").alias("rank"))


def head(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows by a unique order, so the result is repeatable."""
    return df.orderBy(*order).limit(n)
