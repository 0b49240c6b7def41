"""Physical plans: built-in expressions only, pruned scans, broadcast dimensions."""

import pytest

from tillstar.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = ["product_performance", "store_performance", "regional_sales", "daily_sales_trends", "churn_features",
            "rfm_segments", "churn_risk_detection", "inventory_turnover_analysis", "store_performance_ranking",
            "daily_sales_summary", "sales_kpis", "conform_sales", "data_quality_audit", "scd2_point_in_time_join",
            "phone_identity", "demand_features"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name + "_job")(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES), name


def test_product_mart_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.product_performance_job(spark, sf0001))
    fact_schema = [s for s in plan.split("FileScan parquet [")[1:] if "margin_amount" in s][0].split("]")[0]
    for unused in ("phone_number", "payment_method", "unit_price", "created_at", "updated_at", "discount_pct"):
        assert unused not in fact_schema
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_store_views_broadcast_the_store_dimension(spark, sf0001):
    plan = _plan(jobs.daily_sales_summary_job(spark, sf0001))
    assert plan.count("BroadcastExchange") >= 2
    assert "SortMergeJoin" not in plan
