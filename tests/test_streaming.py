"""The streams end in the same tables however the sales arrive, and wherever they stop."""

from pathlib import Path

import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.compare import diff
from tillstar.session import scratch_path
from tillstar.streaming import ingest


def _land(fact, landing, parts):
    """Deliver some of four parts of the table, each as files of its own."""
    for part in parts:
        fact.filter(F.pmod(F.xxhash64("sale_id", "updated_at"), F.lit(4)) == part).write.mode("append").parquet(landing)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restart_from_checkpoint(spark, request, folder):
    duck = request.getfixturevalue("duck001" if folder == "sf001" else "duck_odd")
    fact = spark.read.parquet(f"{request.getfixturevalue(folder)}/fact_sales.parquet")
    root = scratch_path(spark, "t-stream")
    landing, sink, ck1, daily, ck2 = (f"{root}/{n}" for n in ("landing", "sink", "ck1", "daily", "ck2"))
    _land(fact, landing, [3, 1])
    ingest.stream_sales_ingest(spark, landing, sink, ck1, max_files_per_trigger=1)
    ingest.stream_daily_sales(spark, sink, daily, ck2)
    _land(fact, landing, [0, 2])
    ingest.stream_sales_ingest(spark, landing, sink, ck1)
    ingest.stream_daily_sales(spark, sink, daily, ck2)
    ingest._keep_oldest(sink)(fact.limit(0), 99)  # a trigger without sales changes nothing
    assert diff(ingest.read_ingested_sales(spark, sink), duck, ingest.STREAM_SALES_INGEST_SQL) == []
    assert diff(ingest.read_daily_totals(spark, daily), duck, ingest.STREAM_DAILY_SALES_SQL) == []


def test_repeated_trigger_changes_nothing(spark, odd, duck_odd):
    fact = spark.read.parquet(f"{odd}/fact_sales.parquet")
    root = scratch_path(spark, "t-stream")
    newest_first = [fact.filter("updated_at >= '2025-01-01'"), fact.filter("updated_at < '2025-01-01'")]
    for batch in (0, 1, 1):
        ingest._keep_oldest(f"{root}/sink")(newest_first[batch], batch)
    stored = spark.read.parquet(f"{root}/sink")
    for _ in range(2):
        ingest._replace_days(f"{root}/sink", f"{root}/daily")(stored, 0)
    assert diff(ingest.read_ingested_sales(spark, f"{root}/sink"), duck_odd, ingest.STREAM_SALES_INGEST_SQL) == []
    assert diff(ingest.read_daily_totals(spark, f"{root}/daily"), duck_odd, ingest.STREAM_DAILY_SALES_SQL) == []


def test_trigger_reads_only_the_id_ranges_of_its_sales(spark, odd, monkeypatch):
    monkeypatch.setattr(ingest, "IDS_PER_RANGE", 5000)
    fact = spark.read.parquet(f"{odd}/fact_sales.parquet")
    sink = scratch_path(spark, "t-stream") + "/sink"
    store = ingest._keep_oldest(sink)
    old, new = fact.filter("sale_id < 3000010000"), fact.filter("sale_id >= 3000010000")
    store(old, 0)
    # Made up for this test: a file that fails whoever reads it.
    for folder in Path(sink.removeprefix("file:")).glob("id_range=*/batch=0"):
        (folder / "part-unreadable.parquet").write_text("not a Parquet file")
    store(new, 1)
    with pytest.raises(Exception, match="part-unreadable"):
        store(old, 2)


def test_daily_totals_survive_files_replaced_after_they_were_planned(spark, odd, duck_odd, monkeypatch):
    fact = spark.read.parquet(f"{odd}/fact_sales.parquet")
    root = scratch_path(spark, "t-stream")
    sink, daily, progress = (f"{root}/{n}" for n in ("sink", "daily", "progress"))
    ingest._keep_oldest(sink)(fact.limit(0), 0)  # the first trigger may find nothing to keep
    ingest._keep_oldest(sink)(fact, 1)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ingest, "_replace_days", lambda *_: stopped)
        with pytest.raises(StreamingQueryException):
            ingest.stream_daily_sales(spark, sink, daily, progress)
    ingest._keep_oldest(sink)(fact, 1)
    ingest.stream_daily_sales(spark, sink, daily, progress)
    assert diff(ingest.read_daily_totals(spark, daily), duck_odd, ingest.STREAM_DAILY_SALES_SQL) == []
