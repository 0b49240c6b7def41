"""Declared tests of the stored marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.marts import (
    CHURN_FEATURES_SQL,
    CUSTOMER_LIFETIME_VALUE_SQL,
    DAILY_SALES_TRENDS_SQL,
    PRODUCT_PERFORMANCE_SQL,
    REGIONAL_SALES_SQL,
    STORE_PERFORMANCE_SQL,
)

NOT_NULL = {
    "product_performance": ("product_id", "product_name", "category"),
    "customer_lifetime_value": ("customer_id",),
    "churn_features": ("customer_id", "days_since_last_purchase", "is_churned", "as_of_date"),
    "regional_sales": ("region", "store_name", "product_category", "year_month"),
    "daily_sales_trends": ("sale_date",),
    "store_performance": ("store_id", "region", "store_name", "total_revenue", "total_profit", "total_units_sold"),
}

UNIQUE = {
    "customer_lifetime_value": "customer_id",
    "churn_features": "customer_id",
    "daily_sales_trends": "sale_date",
    "store_performance": "store_id",
}


def _null_tests(mart: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    counts = mart.agg(F.count(F.lit(1)).alias("checked_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    tests = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in columns])
    return counts.select("checked_rows", F.explode(tests).alias("t")).select("t.column_name", F.lit("not_null").alias("test"), "checked_rows", "t.failing_rows")


def _unique_test(mart: DataFrame, column: str) -> DataFrame:
    repeated = F.col(column).isNotNull() & (F.col("count") > 1)
    return mart.groupBy(column).count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("checked_rows"),
        F.coalesce(F.sum(F.when(repeated, F.col("count"))), F.lit(0)).alias("failing_rows"),
    ).select(F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "checked_rows", "failing_rows")


def audit_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared test of each mart, passed or not.

    A NULL never counts as repeated. Pass the marts as stored, so that damage
    done after they were built is found too.
    """
    parts = [_null_tests(marts[name], columns).withColumn("mart", F.lit(name)) for name, columns in NOT_NULL.items()]
    parts += [_unique_test(marts[name], column).withColumn("mart", F.lit(name)) for name, column in UNIQUE.items()]
    tests = reduce(DataFrame.unionByName, parts)
    return tests.select("mart", "column_name", "test", "checked_rows", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


def _audit_sql() -> str:
    sources = {
        "product_performance": PRODUCT_PERFORMANCE_SQL, "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
        "churn_features": CHURN_FEATURES_SQL, "regional_sales": REGIONAL_SALES_SQL,
        "daily_sales_trends": DAILY_SALES_TRENDS_SQL, "store_performance": STORE_PERFORMANCE_SQL,
    }
    parts = [
        f"SELECT '{m}' AS mart, '{c}' AS column_name, 'not_null' AS test, count(*) AS checked_rows, count(*) - count({c}) AS failing_rows FROM ({sources[m]})"
        for m, columns in NOT_NULL.items() for c in columns
    ]
    parts += [
        f"SELECT '{m}', '{c}', 'unique', count(*), count(*) FILTER (WHERE {c} IS NOT NULL AND n > 1) FROM (SELECT {c}, count(*) OVER (PARTITION BY {c}) AS n FROM ({sources[m]}))"
        for m, c in UNIQUE.items()
    ]
    return "SELECT *, failing_rows = 0 AS passed FROM (" + "\nUNION ALL ".join(parts) + ")"


MART_AUDIT_SQL = _audit_sql()
