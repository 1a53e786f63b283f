"""Plan shape: pushdown, pruning, shared windows and no Python on hot paths."""

from pyspark.sql import functions as F

from tickerlake.operators import indicators as ind
from tickerlake.plans.inputs import bars
from tickerlake.plans import indicator_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_stay_in_the_jvm_and_share_one_window_shuffle(spark, sf001):
    plan = _plan(indicator_jobs.sma(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Shuffles: the per-day merge, then one by ticker that serves both the
    # last-stored-day window and every indicator window.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(ticker#" in plan


def test_ticker_filter_reaches_the_scans(spark, sf001):
    df = ind.chart_indicators(bars(spark, sf001).where(F.col("ticker") == "QXAV4.SA"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,QXAV4.SA)]" in plan
