"""Stored tables stay whole when a load or a replacement stops, and a rerun completes them."""

import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tillstar.operators import backfill, incremental
from tillstar.operators.cleaning import dedup_latest
from tillstar.plans import jobs
from tillstar.session import scratch_path
from tillstar.sources import snapshot, stored


def sales(spark, rows):
    """Made-up sales: id, date and version."""
    s = spark.createDataFrame(rows, "sale_id long, d string, updated_at long")
    return s.select("sale_id", F.col("d").cast("date").alias("sale_date"), "updated_at", F.lit(1).cast("decimal(10,2)").alias("net_amount"))


def test_a_stopped_append_is_completed(spark):
    root = scratch_path(spark, "t-append")
    sales(spark, [(0, "2025-09-01", 1)]).write.partitionBy("sale_date").parquet(f"{root}/sales")
    batch = sales(spark, [(i, f"2025-09-{i:02}", v) for i in range(1, 31) for v in (1, 2)])
    record = incremental.load_record(spark, f"{root}/load", spark.read.parquet(f"{root}/sales"), batch, 2)
    # The stop: only the last day was stored, which moves the newest stored date.
    record.filter("sale_id = 30").write.mode("append").partitionBy("sale_date").parquet(f"{root}/sales")
    for _ in range(2):
        incremental.incremental_append(spark, f"{root}/sales", batch, f"{root}/load", 2)
        assert sorted((r.sale_id, r.updated_at) for r in spark.read.parquet(f"{root}/sales").collect()) == [(0, 1), *((i, 2) for i in range(1, 31))]


def test_a_future_sale_blocks_no_later_load(spark):
    root = scratch_path(spark, "t-future")
    sales(spark, [(1, "2031-01-01", 1), (2, None, 1)]).write.parquet(f"{root}/sales")
    batch = sales(spark, [(2, "2025-10-30", 2), (3, "2025-10-31", 1), (4, "2025-10-29", 1)])
    incremental.incremental_append(spark, f"{root}/sales", batch, f"{root}/load", partition_by=None)
    assert sorted(r.sale_id for r in spark.read.parquet(f"{root}/sales").collect()) == [1, 2, 3, 4]


def test_replacing_a_table_keeps_the_old_one_until_the_end(spark, monkeypatch):
    path = scratch_path(spark, "t-replace")
    with pytest.raises(FileNotFoundError):
        stored.read_current(spark, path)
    for n in (3, 5, 4):
        stored.replace_table(spark.range(n), path)
        assert stored.read_current(spark, path).count() == n
    stored.replace_table(stored.read_current(spark, path).filter("id > 0"), path)  # reads what it replaces
    with monkeypatch.context() as m:
        m.setattr(stored, "_point_to", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            stored.replace_table(spark.range(9), path)
    broken = F.udf(lambda i: 1 // (i - 1), "long")
    with pytest.raises(Exception, match="ZeroDivision"):
        stored.replace_table(spark.range(9).select(broken("id").alias("id")), path)
    assert stored.read_current(spark, path).count() == 3


def test_a_table_left_out_of_a_repeated_export_is_not_loaded(spark):
    root = scratch_path(spark, "t-snapshot")
    tables = {"one": spark.range(1), "two": spark.range(2)}
    snapshot.snapshot_export(spark, tables, root, "2025-10-31")
    del tables["two"]
    snapshot.snapshot_export(spark, tables, root, "2025-10-31")
    assert [name for name, _ in snapshot.snapshot_discover(spark, root, "2025-10-31")] == ["one"]


def test_backfill_compares_four_columns_in_one_shuffle_of_sales(spark):
    path = scratch_path(spark, "t-compared")
    old = sales(spark, [(1, "2025-10-01", 1), (2, "2025-10-01", 1), (3, "2025-10-03", 1), (3, "2025-10-03", 1), (5, None, 1)])
    backfill.write_days(old, path)
    source = sales(spark, [(1, "2025-10-01", 1), (2, "2025-10-02", 2), (3, "2025-10-03", 1), (4, "2025-10-04", 1), (5, None, 1)])
    days = backfill.compare_days(source, backfill.read_days(spark, path, source))
    found = {str(r.sale_date): (r.added_sales, r.corrected_sales, r.differs, r.filled) for r in days.collect()}
    assert found == {
        "2025-10-01": (0, 0, True, True), "2025-10-02": (0, 1, True, True), "2025-10-03": (0, 0, True, True),
        "2025-10-04": (1, 0, True, True), "None": (0, 0, False, True),
    }
    wide = source.withColumn("note", F.lit("x").cast("string"))
    wide.write.parquet(f"{path}-wide")
    stored = spark.read.parquet(f"{path}-wide")
    plan = backfill.compare_days(stored, stored)._jdf.queryExecution().executedPlan().toString()
    assert "note" not in plan and plan.split("Initial Plan")[-1].count("Exchange hashpartitioning(sale_id") == 1


def test_backfill_leaves_no_trace_of_an_emptied_day(spark):
    path = scratch_path(spark, "t-emptied")
    backfill.write_days(sales(spark, [(1, "2025-10-01", 1), (2, "2025-10-02", 1), (3, None, 1)]), path)
    source = sales(spark, [(1, "2025-10-02", 2), (2, "2025-10-02", 1), (3, "2025-10-03", 2)])
    backfill.backfill_sales(spark, path, source)
    assert sorted((r.sale_id, str(r.sale_date)) for r in spark.read.parquet(path).collect()) == [(1, "2025-10-02"), (2, "2025-10-02"), (3, "2025-10-03")]


def test_backfill_shuffles_whole_sales_once_and_only_of_changed_days(spark):
    path = scratch_path(spark, "t-gathered")
    source = sales(spark, [(1, "2025-10-01", 1), (2, "2025-10-02", 1)])
    source.write.parquet(path)
    source = spark.read.parquet(path)
    days = backfill.compare_days(source, source.limit(0))
    rows = backfill.newest_of_days(source, days.filter("moved is null").localCheckpoint(), days.filter("moved is not null").localCheckpoint())
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("per_file", [1, 500_000])
def test_backfill_follows_sales_that_change_their_day(spark, monkeypatch, per_file):
    monkeypatch.setattr(backfill, "SALES_PER_FILE", per_file)
    path = scratch_path(spark, "t-moved")
    backfill.write_days(sales(spark, [(1, "2025-10-01", 1), (2, "2025-10-01", 1), (3, "2025-10-02", 1), (None, "2025-10-02", 1), (7, None, 1)]), path)
    source = sales(spark, [
        (1, "2025-10-01", 1), (1, "2025-10-02", 2), (1, "2025-10-03", 3),  # moves twice
        (2, "2025-10-01", 1), (2, None, 2), (3, None, 1), (3, "2025-10-02", 4),  # loses and gets its date
        (4, "2025-10-01", 2), (4, "2025-10-01", 2), (5, "2025-10-02", None), (6, "2025-10-01", None), (6, "2025-10-03", 1),
        (None, "2025-10-02", 1), (None, "2025-10-03", 2), (7, None, 1),
    ])
    backfill.backfill_sales(spark, path, source)
    stored, newest = backfill.read_days(spark, path, source), dedup_latest(source)
    assert sorted(map(str, stored.collect())) == sorted(map(str, newest.collect()))


def test_extract_and_external_copy_hold_the_delivered_rows(spark, odd, duck_odd):
    assert diff(jobs.incremental_extract_job(spark, odd), duck_odd, incremental.INCREMENTAL_EXTRACT_SQL) == []
    assert diff(jobs.external_table_copy_job(spark, odd), duck_odd, snapshot.EXTERNAL_TABLE_COPY_SQL) == []
    by_day = "SELECT sale_date, count(*) AS row_count, sum(net_amount) AS net_amount_sum FROM fact_sales WHERE sale_date < DATE '2023-11-20' GROUP BY sale_date"
    assert diff(jobs.partitioned_fact_load_job(spark, odd).filter("sale_date < '2023-11-20'"), duck_odd, by_day) == []


def test_conformed_and_rejected_sales_are_stored_apart(spark, odd):
    report = jobs.conform_sales_job(spark, odd)
    assert report.filter("accepted != (size(failed_rules) = 0)").isEmpty() and report.filter("not accepted").count() > 0
    assert report.count() == spark.read.parquet(f"{odd}/fact_sales.parquet").count()
