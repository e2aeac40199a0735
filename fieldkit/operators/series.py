"""Ordered series over many symbols without ever holding one symbol in one task.

A feed may put a third of all rows under one symbol, so a plain
``Window.partitionBy("symbol")`` would send that symbol to a single task.  Instead:

1. ``number_rows`` range-partitions the rows on (key, order) -- the range
   partitioner splits a hot key across many partitions -- and gives every row its
   1-based ordinal ``rn`` within its key from per-partition counts.
2. Rows are cut into fixed-size blocks of ``block_rows`` ordinals.  Windows run
   per (key, block).  A frame that looks back ``h`` rows gets the last ``h`` rows of
   the previous block as read-only *halo* rows (``with_halo``), so bounded frames
   are exact at block edges.
3. State that runs from the first row (a forward fill, a position, a running
   product) is reduced per block, scanned over the small block table and joined
   back (``carry_last`` / ``carry_product``).

All columns stay JVM-side expressions; only recursive averages use pandas, and
then per (key, block) group of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize

RN = "rn"
BLOCK = "_blk"
CORE = "_core"

# One task handles one block, so a short block spreads a long series over more tasks and
# needs less memory.  It is still several times as long as the rows copied from the one before.
DEFAULT_BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class SeriesSpec:
    """Names of the key and order columns and the block size in rows."""

    key: str = "symbol"
    order: str = "ts"
    block_rows: int = DEFAULT_BLOCK_ROWS


def number_rows(df: DataFrame, spec: SeriesSpec = SeriesSpec(),
                partitioned: bool = False, order_extra: list[str] | tuple = ()) -> DataFrame:
    """Add ``rn``, the 1-based position of each row within its key in order.

    Rows that tie on ``(key, order, *order_extra)`` get distinct ordinals in an
    arbitrary order.  Pass ``partitioned=True`` when ``df`` was built on
    ``repartitionByRange(key, order)`` already (as the clean load is).  The
    numbering is materialised in the checkpoint folder, so it stays fixed when a
    task is retried.
    """
    k = spec.key
    order = [spec.order, *order_extra]
    ranged = df if partitioned else df.repartitionByRange(k, *order)
    ordered = materialize(
        ranged.sortWithinPartitions(k, *order)
        .withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    # monotonically_increasing_id holds the partition index above bit 33 and
    # the record's place within its partition below it.
    ordered = ordered.withColumns({
        "_pid": F.shiftright("_mid", 33),
        "_loc": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    runs = ordered.groupBy(k, "_pid").agg(
        F.min("_loc").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(k).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # At most one row per key and one more per partition.  Broadcast after counting
    # them, so that the series itself isn't shuffled again for this join.
    out = ordered.join(bounded_broadcast(runs.select(k, "_pid", "_first", "_off")), [k, "_pid"])
    return out.withColumn(
        RN, (F.col("_off") + F.col("_loc") - F.col("_first") + 1).cast("long")
    ).drop("_mid", "_pid", "_loc", "_first", "_off")


def block_of(rn: Column, block_rows: int) -> Column:
    return F.floor((rn - 1) / F.lit(block_rows)).cast("long")


def with_halo(df: DataFrame, spec: SeriesSpec, before: int, after: int = 0) -> DataFrame:
    """Assign rows to blocks and copy the rows a block needs from its neighbours.

    Each row appears in its own block (``_core`` true), and also in the next
    block when it is among that block's ``before`` preceding rows, and in the
    previous block when it is among that block's ``after`` following rows.
    """
    b = spec.block_rows
    if before > b or after > b:
        raise ValueError(f"halo of {max(before, after)} rows exceeds block of {b}")
    pos = (F.col(RN) - 1) % F.lit(b)
    own = block_of(F.col(RN), b)
    blocks = F.array(own)
    if before > 0:
        blocks = F.when(pos >= b - before, F.array_append(blocks, own + 1)).otherwise(blocks)
    if after > 0:
        blocks = F.when((pos < after) & (own > 0), F.array_append(blocks, own - 1)).otherwise(blocks)
    return (
        df.withColumn(BLOCK, F.explode(blocks))
        .withColumn(CORE, F.col(BLOCK) == own)
    )


def block_window(spec: SeriesSpec) -> Window:
    return Window.partitionBy(spec.key, BLOCK).orderBy(RN)


def frame(spec: SeriesSpec, lo: int, hi: int = 0) -> Window:
    return block_window(spec).rowsBetween(lo, hi)


def running(spec: SeriesSpec) -> Window:
    return block_window(spec).rowsBetween(Window.unboundedPreceding, 0)


def core_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(CORE)).drop(CORE)


def _carry_join(df: DataFrame, spec: SeriesSpec, summary: DataFrame) -> DataFrame:
    # One row per block: broadcast after checking its row count, so the series
    # rows never move for the carry.
    return df.join(bounded_broadcast(summary), [spec.key, BLOCK], "left")


def carry_last(df: DataFrame, spec: SeriesSpec, values: dict[str, Column]) -> DataFrame:
    """For each name -> value, add ``name``: the last non-null value in all
    earlier blocks of the key (null if none).  ``df`` holds core rows with ``_blk``."""
    k = spec.key
    aggs = [F.max_by(v, F.when(v.isNotNull(), F.col(RN))).alias(n) for n, v in values.items()]
    per_block = df.groupBy(k, BLOCK).agg(*aggs)
    earlier = Window.partitionBy(k).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = per_block.select(
        k, BLOCK, *[F.last(n, ignorenulls=True).over(earlier).alias(n) for n in values])
    return _carry_join(df, spec, summary)


def carry_product(df: DataFrame, spec: SeriesSpec, values: dict[str, Column]) -> DataFrame:
    """For each name -> factor column, add ``name``: the product of the non-null
    factors in all earlier blocks of the key (1 if none)."""
    k = spec.key
    per_block = df.groupBy(k, BLOCK).agg(
        *[F.coalesce(F.product(v), F.lit(1.0)).alias(n) for n, v in values.items()])
    earlier = Window.partitionBy(k).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = per_block.select(
        k, BLOCK,
        *[F.coalesce(F.product(n).over(earlier), F.lit(1.0)).alias(n) for n in values])
    return _carry_join(df, spec, summary)


def decay_horizon(retain: float) -> int:
    """Rows after which a recursive average with carry-over factor ``retain``
    (0 <= retain < 1) has forgotten its start below the smallest double.

    ``y[t] = retain * y[t-1] + ...`` keeps ``retain**k`` of a value from ``k`` rows
    back.  Past 800 e-folds that share is under 1e-347 of any price, so a block
    that starts its recursion this many rows early reproduces the full-series
    value to the last bit."""
    if not 0.0 <= retain < 1.0:
        raise ValueError("carry-over factor must be at least 0 and below 1")
    if retain == 0.0:
        return 1
    return int(math.ceil(800.0 / -math.log(retain)))
