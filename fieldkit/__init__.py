"""fieldkit: Spark-native jobs for price-signal backtests, claims-table profiling
and text-corpus ingestion.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own functions; Python runs on executors only where a recursive average, an HTML
tag stack or a document decoder needs it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
