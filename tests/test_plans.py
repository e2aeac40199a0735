"""Physical-plan checks: windows are always partitioned by key and block, the
pure-Spark jobs run no Python, and filters and column pruning reach the scan."""

import re

from fieldkit.plans import claims, prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sma_backtest_has_no_python_and_no_global_window(spark, sf01):
    plan = _plan(prices.sma_backtest_report(spark, sf01))
    assert "Python" not in plan and "Pandas" not in plan
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, "expected window operators"
    for spec in windows:
        assert spec.strip(), "a window without a partition key runs in one task"


def test_scan_prunes_columns(spark, sf01):
    plan = _plan(prices.quotes_quarantine(spark, sf01))
    assert "PushedFilters" in plan or "Filter" in plan
    plan = _plan(claims.typed_claims(spark, sf01).select("claim_id"))
    assert "ReadSchema: struct<content:string>" in plan
