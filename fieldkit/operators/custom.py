"""Example user-written strategies: buy when the price rises above its own
n-row SMA, sell when it falls back.  One is written with Spark columns, one as a
pandas function; both plug in wherever a built-in strategy is accepted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .indicators import CROSS_TOLERANCE, PRICE, sma_col
from .strategies import PandasStrategy, SeriesStrategy


def momentum_spark(n: int) -> SeriesStrategy:
    def signal(df: DataFrame, window, out: str) -> DataFrame:
        avg = F.col(sma_col(n))
        up = F.when(F.col(PRICE) - avg > F.lit(CROSS_TOLERANCE) * F.abs(avg), 1).otherwise(0)
        df = df.withColumn("_mom_up", up)
        return df.withColumn(out, F.coalesce(F.col("_mom_up") - F.lag("_mom_up").over(window),
                                             F.lit(0))).drop("_mom_up")

    return SeriesStrategy(name=f"momentum_{n}", signal=signal, sma=(n,), lookback=1)


def momentum_pandas(n: int) -> PandasStrategy:
    def fn(prices: pd.Series) -> pd.Series:
        avg = prices.rolling(n).mean()
        up = ((prices - avg) > CROSS_TOLERANCE * avg.abs()).astype("int64")
        return up.diff().fillna(0)

    return PandasStrategy(name=f"momentum_{n}_pandas", fn=fn, lookback=n)
