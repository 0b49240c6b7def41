"""Snapshots, external tables, the partitioned fact and the warehouse build."""

import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tillstar.operators import cleaning
from tillstar.plans import jobs, marts, warehouse
from tillstar.plans.staging import Staging
from tillstar.sources import sinks, snapshot
from tillstar.sources.tables import read_table

STAR = ("dim_store", "dim_product", "dim_customer", "dim_date", "fact_sales")


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_round_trip_and_rerun(spark, sf0001, scratch):
    tables = {t: read_table(spark, sf0001, t) for t in STAR}
    m = {r.table_name: r for r in snapshot.snapshot_export(spark, tables, scratch, "2025-10-31").collect()}
    assert list(m) == list(STAR)
    for t in STAR:
        back = spark.read.parquet(m[t].path)
        assert back.schema == spark.read.parquet(f"{sf0001}/{t}.parquet").schema
        assert m[t].row_count == tables[t].count()
        assert _same_rows(back, tables[t])
    again = {r.table_name: r.row_count for r in snapshot.snapshot_export(spark, tables, scratch, "2025-10-31").collect()}
    assert spark.read.parquet(m["fact_sales"].path).count() == again["fact_sales"]


def test_snapshot_export_fails_on_missing_table(spark, sf0001, scratch):
    with pytest.raises(Exception):
        snapshot.snapshot_export(spark, {"dim_store": read_table(spark, sf0001, "dim_store"),
                                         "nope": spark.read.parquet(f"{sf0001}/no_such_table.parquet")}, scratch, "2025-10-31")


def test_snapshot_load_replaces_and_errors_when_empty(spark, sf0001, scratch):
    tables = {t: read_table(spark, sf0001, t) for t in STAR}
    snapshot.snapshot_export(spark, tables, scratch, "2025-10-31")
    first = {r.table_name: r.rows_loaded for r in snapshot.snapshot_load(spark, scratch, "2025-10-31", "raw_t1", f"{scratch}/ns").collect()}
    second = {r.table_name: r.rows_loaded for r in snapshot.snapshot_load(spark, scratch, "2025-10-31", "raw_t1").collect()}
    assert first == second
    assert spark.table("raw_t1.fact_sales").count() == tables["fact_sales"].count()
    with pytest.raises(FileNotFoundError):
        snapshot.snapshot_discover(spark, scratch, "1999-01-01")


def test_partitioned_fact_prunes_a_month(spark, sf001, scratch):
    path = f"{scratch}/fact"
    sinks.partitioned_sink(spark.read.parquet(f"{sf001}/fact_sales.parquet"), path, "sale_date")
    month = spark.read.parquet(path).filter(F.col("sale_date").between("2025-01-01", "2025-01-31"))
    plan = month._jdf.queryExecution().executedPlan().toString()
    pf = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "2025-01-01" in pf and "2025-01-31" in pf
    assert "PushedFilters: []" in plan or "sale_date" not in plan.split("PushedFilters")[1].split("]")[0]


def test_store_revenue_on_partitioned_fact_matches(spark, sf001, duck001, scratch):
    from tillstar.plans import kpis
    path = f"{scratch}/fact"
    sinks.partitioned_sink(spark.read.parquet(f"{sf001}/fact_sales.parquet"), path, "sale_date")
    df = kpis.store_revenue_in_range(cleaning.clean_sales(spark.read.parquet(path)), "2025-01-01", "2025-01-31")
    assert diff(df, duck001, kpis.STORE_REVENUE_IN_RANGE_SQL) == []


def test_warehouse_build_sums_products_stores_and_days_in_one_pass(spark, sf0001, scratch, monkeypatch):
    passes = []
    monkeypatch.setattr(marts, "_purchases", lambda sales, f=marts._purchases: passes.append(sales) or f(sales))
    warehouse.warehouse_build(spark, sf0001, scratch, namespaces=("raw_p", "stg_p", "marts_p"))
    assert len(passes) == 3  # these totals, regions and customer values
    st = Staging.open(spark, sf0001)
    alone = warehouse.all_marts(st.sales, st.customers, st.products, st.stores, st.dates)
    for name in ("product_performance", "store_performance", "daily_sales_trends"):
        assert _same_rows(spark.table(f"marts_p.{name}").select(*alone[name].columns), alone[name]), name


def test_purchase_totals_keep_lines_without_a_key(spark):
    lines = spark.createDataFrame([(1, None, 2, False), (None, 5, 3, False), (None, None, 4, False), (1, 5, 9, True)],
                                  "product_id long, store_id long, n int, is_return boolean")
    sales = lines.select("*", *[F.col("n").cast(t).alias(c) for c, t in (("net_amount", "decimal(10,2)"), ("quantity", "int"), ("margin_amount", "decimal(10,2)"))])
    totals = marts.purchase_totals(sales, ("product_id", "store_id"))
    assert {(r[0], r.total_units_sold, r.transaction_count) for r in totals["product_id"].collect()} == {(1, 2, 1), (None, 7, 2)}
    assert {(r[0], r.total_units_sold, r.transaction_count) for r in totals["store_id"].collect()} == {(5, 3, 1), (None, 6, 2)}
    assert marts.purchase_totals(sales.limit(0), ("product_id", "store_id"))["store_id"].isEmpty()


def test_warehouse_build_layers(spark, sf0001, scratch):
    out = warehouse.warehouse_build(spark, sf0001, scratch, namespaces=("raw_w", "stg_w", "marts_w"))
    layers = {r.object_name: r.layer for r in out.collect()}
    assert sum(1 for v in layers.values() if v == "marts") == 6
    for view in warehouse.STAGING_VIEWS:
        assert _same_rows(spark.table(f"stg_w.{view}"), getattr(jobs, view + "_job")(spark, sf0001)), view
    for m in warehouse.MART_NAMES:
        cols = spark.table(f"marts_w.{m}").columns
        assert ("_loaded_at" in cols) == (m != "product_performance")
    assert spark.sql("SHOW PARTITIONS marts_w.churn_features").count() == 1
    stamps = spark.table("marts_w.store_performance").select("_loaded_at").distinct().count()
    assert stamps == 1
    again = {r.object_name: r.row_count for r in warehouse.warehouse_build(spark, sf0001, scratch, namespaces=("raw_w", "stg_w", "marts_w")).collect()}
    assert again == {r.object_name: r.row_count for r in out.collect()}
