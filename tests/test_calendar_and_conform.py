"""Calendar generation and schema conformance."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.quality import conform_to_schema
from tillstar.sources.calendar import calendar_dimension


def test_calendar_matches_delivered_dimension(spark, sf001):
    given = spark.read.parquet(f"{sf001}/dim_date.parquet")
    holidays = given.filter("is_holiday").select(F.col("date_value").alias("holiday_date"), "holiday_name")
    bounds = given.agg(F.min("date_value").alias("a"), F.max("date_value").alias("b")).first()
    made = calendar_dimension(spark, bounds.a, bounds.b, holidays=holidays)
    assert made.count() == given.count() == (bounds.b - bounds.a).days + 1
    assert made.exceptAll(given.select(*made.columns)).count() == 0


def test_calendar_weekend_parameter(spark):
    c = calendar_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 7), weekend_days=(5, 6, 7))
    assert [r.is_weekend for r in c.orderBy("date_value").collect()] == [False] * 4 + [True] * 3
    assert c.filter("is_holiday").count() == 0


def test_conform_to_schema_types_defaults_and_required(spark):
    # made-up raw rows: a bad number, a missing required id and an absent column
    raw = spark.createDataFrame(
        [("1", "2.50"), ("x", "3.10"), (None, "4.00"), ("4", "abc")], "id string, amount string")
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
    ])
    rows = conform_to_schema(raw, schema, required=["id"], defaults={"status": "Active"}).orderBy("amount").collect()
    got = [(r.id, None if r.amount is None else float(r.amount), r.status, r.failed_rules, r.accepted) for r in rows]
    assert (1, 2.5, "Active", [], True) in got
    assert (None, 3.1, "Active", ["type_id", "not_null_id"], False) in got
    assert (None, 4.0, "Active", ["not_null_id"], False) in got
    assert (4, None, "Active", ["type_amount"], False) in got
