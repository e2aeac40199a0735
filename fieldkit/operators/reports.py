"""Plain-text signal reports, one per symbol, built JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strategies import ALGORITHM_LABELS, Strategy

RULE = "=" * 60


def signal_report(symbol: Column, strategy: Strategy, buys: Column, sells: Column,
                  total: Column) -> Column:
    """The report block: title, algorithm, one line per parameter and the counts."""
    label = ALGORITHM_LABELS.get(strategy.algorithm, strategy.algorithm)
    params = "".join(f"    - {k}: {v}\n" for k, v in strategy.parameters())
    return F.concat(
        F.lit(f"\n{RULE}\nTrading Signal Report: "), symbol,
        F.lit(f"\n{RULE}\nAlgorithm: {label}\n\nParameters:\n{params}"
              "\nSignal Summary:\n    Buy:  "), buys.cast("string"),
        F.lit("\n    Sell: "), sells.cast("string"),
        F.lit("\n    Total: "), total.cast("string"),
        F.lit(f"\n{RULE}\n"))
