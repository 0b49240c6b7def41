"""Unusual days in the stores' revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.cleaning import CLEAN_SALES_SQL

HISTORY_DAYS = 30
MIN_HISTORY_DAYS = 7
Z_LIMIT = 3.0


def sales_anomalies(sales: DataFrame) -> DataFrame:
    """Days whose revenue is over three standard deviations from the store's last 30 days with sales.

    Days with fewer than seven earlier ones, or with a history that never
    changes, are not judged. Lines are summed per store and day first, so a
    store's window holds one row a day however much it sells.
    """
    daily = sales.filter(~F.col("is_return")).groupBy("store_id", "sale_date").agg(
        F.sum("net_amount").cast("decimal(20,2)").alias("daily_revenue"))
    past = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-HISTORY_DAYS, -1)
    revenue = F.col("daily_revenue").cast("double")
    judged = daily.select(
        "store_id", "sale_date", "daily_revenue",
        F.avg(revenue).over(past).alias("expected_revenue"),
        F.stddev_samp(revenue).over(past).alias("spread"),
        F.count("daily_revenue").over(past).alias("days"),
        (F.max("daily_revenue").over(past) > F.min("daily_revenue").over(past)).alias("varies"),
    ).filter(F.col("varies") & (F.col("days") >= MIN_HISTORY_DAYS))
    z = (revenue - F.col("expected_revenue")) / F.col("spread")
    return judged.withColumn("z_score", z).filter(F.abs("z_score") > Z_LIMIT).select(
        "store_id", "sale_date", "daily_revenue", "expected_revenue", "z_score",
        F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction"),
    )


SALES_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT store_id, sale_date, CAST(sum(net_amount) AS DECIMAL(20,2)) AS daily_revenue
  FROM ({CLEAN_SALES_SQL}) WHERE NOT is_return GROUP BY 1, 2),
h AS (
  SELECT *, avg(CAST(daily_revenue AS DOUBLE)) OVER w AS expected_revenue, stddev_samp(CAST(daily_revenue AS DOUBLE)) OVER w AS s,
         count(*) OVER w AS n, max(daily_revenue) OVER w > min(daily_revenue) OVER w AS varies
  FROM d WINDOW w AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN {HISTORY_DAYS} PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, (CAST(daily_revenue AS DOUBLE) - expected_revenue) / s AS z_score FROM h WHERE varies AND n >= {MIN_HISTORY_DAYS})
SELECT store_id, sale_date, daily_revenue, expected_revenue, z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM z WHERE abs(z_score) > {Z_LIMIT}
"""
