"""Demand forecast: shape and sanity of a model whose values are not fixed."""

from pyspark.sql import functions as F

from tillstar.plans import demand, jobs


def test_forecast_one_row_per_product_with_ordered_interval(spark, sf001):
    feats = jobs.demand_features_job(spark, sf001)
    products = feats.select("product_id").distinct().count()
    out = demand.demand_forecast(feats).collect()
    assert len(out) == products
    for r in out:
        for h in (7, 30):
            f, lo, hi = r[f"forecast_{h}d"], r[f"lower_{h}d"], r[f"upper_{h}d"]
            assert f >= 0 and lo >= 0 and lo <= f + 1e-9 and hi >= lo
        assert r.trend in ("rising", "falling", "flat")


def test_drift_of_identical_scores_is_zero(spark, sf001):
    scores = jobs.rule_churn_score_job(spark, sf001)
    r = demand.score_drift(scores, scores).first()
    assert abs(r.psi) < 1e-12 and not r.drifted


def test_drift_detects_shift(spark):
    # made-up score sets: everyone moves from the bottom bin to the top one
    a = spark.range(100).select(F.lit(5).alias("churn_score"))
    b = spark.range(100).select(F.lit(95).alias("churn_score"))
    assert demand.score_drift(a, b).first().drifted


def test_demand_grid_ignores_products_first_sold_after_end(spark):
    import datetime as dt

    from tillstar.plans.demand import demand_features
    # made-up lines: product 1 sells before the end date, product 2 only after it
    sales = spark.createDataFrame(
        [(1, dt.date(2025, 10, 29), 3, False), (2, dt.date(2025, 11, 5), 4, False)],
        "product_id long, sale_date date, quantity int, is_return boolean")
    products = spark.createDataFrame([(1, "A", "S"), (2, "B", "S")], "product_id long, category string, season string")
    dates = spark.createDataFrame([], "date_value date, day_of_week int, is_holiday boolean")
    rows = demand_features(sales, products, dates, "2025-10-31").orderBy("date").collect()
    assert [(r.product_id, str(r.date), r.units) for r in rows] == [
        (1, "2025-10-29", 3), (1, "2025-10-30", 0), (1, "2025-10-31", 0)]
    assert rows[-1].units_prev_7d == 3
