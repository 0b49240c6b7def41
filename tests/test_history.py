"""Dimension history: a sequential re-implementation as the brute-force check."""

import pandas as pd
import pytest

from tests.compare import diff
from tillstar.operators import cleaning, history, quality
from tillstar.plans import jobs

TRACKED = ["unit_cost", "list_price", "category", "status"]
VERSIONED = ["product_code", "product_name", "category", "subcategory", "brand", "unit_cost", "list_price", "status"]
INHERITED = ["color", "size", "material", "season"]


def _same(a, b):
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return a == b


def brute_force_scd2(dim: pd.DataFrame, updates: pd.DataFrame) -> set:
    """Apply updates one at a time, exactly as the rule reads."""
    ups = updates.drop_duplicates()
    ups = ups.sort_values("updated_at").groupby(["product_id", "effective_date"], as_index=False).last()
    versions = {}
    for _, r in dim.iterrows():
        versions[r.product_id] = [dict(start=r.scd_start_date, end=None, **{c: r[c] for c in VERSIONED + INHERITED})]
    for _, u in ups.sort_values(["product_id", "effective_date"]).iterrows():
        vs = versions.get(u.product_id)
        if vs is None:
            versions[u.product_id] = [dict(start=u.effective_date, end=None, **{c: u[c] for c in VERSIONED},
                                           **{c: None for c in INHERITED})]
            continue
        open_v = vs[-1]
        if u.effective_date <= open_v["start"]:
            continue
        if all(_same(open_v[c], u[c]) for c in TRACKED):
            continue
        open_v["end"] = u.effective_date - pd.Timedelta(days=1)
        vs.append(dict(start=u.effective_date, end=None, **{c: u[c] for c in VERSIONED},
                       **{c: open_v[c] for c in INHERITED}))
    out = set()
    for pid, vs in versions.items():
        for v in vs:
            end = None if v["end"] is None else pd.Timestamp(v["end"]).date()
            out.add((pid, pd.Timestamp(v["start"]).date(), end, v["end"] is None,
                     *[None if pd.isna(v[c]) else (float(v[c]) if c in ("unit_cost", "list_price") else v[c])
                       for c in ["product_code", "product_name", "category", "subcategory", "brand"] + INHERITED
                       + ["unit_cost", "list_price", "status"]]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scd2_matches_sequential_application(spark, request, which):
    folder = request.getfixturevalue(which)
    dim = spark.read.parquet(f"{folder}/dim_product.parquet").toPandas()
    ups = spark.read.parquet(f"{folder}/product_updates.parquet").toPandas()
    for df in (dim, ups):
        for c in ("scd_start_date", "effective_date"):
            if c in df:
                df[c] = pd.to_datetime(df[c])
    expected = brute_force_scd2(dim, ups)
    got = set()
    for r in jobs.scd2_apply_products_job(spark, folder).collect():
        got.add(tuple(float(v) if k in ("unit_cost", "list_price") and v is not None else v
                      for k, v in r.asDict().items()))
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scd2_history_passes_range_checks(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.check_scd_ranges_job(spark, folder).collect()
    assert {r.rule for r in rows} == {"start_not_after_end", "no_overlap", "one_current", "current_flag"}
    assert all(r.passed for r in rows), rows


def test_scd_range_checks_catch_broken_history(spark):
    # made-up history rows with an overlap, two open versions and a wrong flag
    import datetime as dt
    d = dt.date
    rows = [
        (1, d(2024, 1, 1), d(2024, 1, 31), False),
        (1, d(2024, 1, 15), None, True),
        (2, d(2024, 1, 1), None, True),
        (2, d(2024, 2, 1), None, False),
        (3, d(2024, 3, 5), d(2024, 3, 1), True),
    ]
    h = spark.createDataFrame(rows, "product_id long, scd_start_date date, scd_end_date date, is_current boolean")
    res = {r.rule: r.failing_products for r in quality.check_scd_ranges(h).collect()}
    assert res == {"start_not_after_end": 1, "no_overlap": 2, "one_current": 2, "current_flag": 2}


def test_point_in_time_join_keeps_every_sale(spark, sf001):
    n = jobs.clean_sales_job(spark, sf001).count()
    assert jobs.scd2_point_in_time_join_job(spark, sf001).count() == n


def test_conformed_keys_unique_stable_and_rows_cleaned(spark, sf001, duck001):
    a = jobs.conformed_star_job(spark, sf001)
    keys = a.select("sale_key", "sale_id").collect()
    assert len({k.sale_key for k in keys}) == len(keys)
    again = {r.sale_id: r.sale_key for r in jobs.conformed_star_job(spark, sf001).select("sale_key", "sale_id").collect()}
    assert all(again[k.sale_id] == k.sale_key for k in keys)
    sql = f"""
      SELECT sale_id, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_id,
             CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, store_id, product_id, customer_id,
             quantity, net_amount, cost_amount, margin_amount, is_return
      FROM ({cleaning.CLEAN_SALES_SQL.replace('FROM fact_sales', 'FROM (' + cleaning.DEDUP_LATEST_SALES_SQL + ')')})
    """
    assert diff(a.drop("sale_key"), duck001, sql) == []


def test_scd1_rerun_changes_nothing(spark, sf001):
    w_dim = spark.read.parquet(f"{sf001}/dim_store.parquet")
    ups = spark.read.parquet(f"{sf001}/store_updates.parquet")
    once = history.scd1_upsert(w_dim, ups)
    twice = history.scd1_upsert(once, ups)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
