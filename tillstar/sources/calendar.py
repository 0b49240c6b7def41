"""The calendar dimension, generated for a date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import as_date
from tillstar.operators.dims import small_dimension

# ISO day numbers (Monday 1) that count as the weekend.
DEFAULT_WEEKEND_DAYS = (6, 7)


def calendar_dimension(spark: SparkSession, start, end, weekend_days: Sequence[int] = DEFAULT_WEEKEND_DAYS,
                       holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with 14 attributes.

    ``date_id`` is yyyyMMdd; the week is ISO; Monday is day 1; names are full
    English; the fiscal year and quarter equal the calendar's. ``holidays``
    (columns ``holiday_date``, ``holiday_name``) marks holidays; it is broadcast
    when its size is proven small.
    """
    s, e = as_date(start), as_date(end)
    days = spark.range(1).select(F.explode(F.sequence(s, e)).alias("date_value"))
    d = F.col("date_value")
    dow = (F.weekday(d) + 1).cast("int")
    cal = days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_id"),
        "date_value",
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.quarter(d).cast("int").alias("fiscal_quarter"),
        F.year(d).cast("int").alias("year"),
        F.year(d).cast("int").alias("fiscal_year"),
        dow.isin(*weekend_days).alias("is_weekend"),
    )
    if holidays is None:
        return cal.withColumn("is_holiday", F.lit(False)).withColumn("holiday_name", F.lit(None).cast("string"))
    h = small_dimension(holidays.select(F.col("holiday_date").alias("date_value"), "holiday_name"))
    return cal.join(h, "date_value", "left").select(
        *[c for c in cal.columns], F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name",
    ).select("date_id", "date_value", "day_of_week", "day_name", "week_of_year", "month", "month_name", "quarter",
             "fiscal_quarter", "year", "fiscal_year", "is_weekend", "is_holiday", "holiday_name")
