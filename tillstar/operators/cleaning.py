"""Staging clean-up of the raw star schema.

Each cleaner is a single projection and filter, so it stays lazy, fuses into
the scan's code-generated stage and lets the optimiser push later filters and
column pruning down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALES_OUT = (
    "sale_id", "store_id", "product_id", "customer_id", "sale_date", "quantity",
    "unit_price", "total_amount", "discount_pct", "discount_amount", "net_amount",
    "cost_amount", "margin_amount", "payment_method", "is_return",
)


def _all_present(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_sales(fact: DataFrame, keep_anonymous: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned sales lines.

    Drops rows missing the sale, store or product id or the sale date, and
    (unless ``keep_anonymous``) anonymous sales; ``keep`` names extra source
    columns to carry at the end. Impossible values become NULL:
    quantity and unit price at or below zero, negative gross and negative cost
    (so returns lose their cost). Discount percent outside 0..100 and negative
    discount amounts become 0. Payment method is upper-cased, NULL becoming
    ``UNKNOWN``; a NULL return flag means not a return. Nothing is deduplicated.
    """
    required = ["sale_id", "store_id", "product_id", "sale_date"]
    if not keep_anonymous:
        required.append("customer_id")
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    dp, da, c = F.col("discount_pct"), F.col("discount_amount"), F.col("cost_amount")
    return fact.filter(_all_present(required)).select(
        "sale_id", "store_id", "product_id", "customer_id", "sale_date",
        F.when(q > 0, q).alias("quantity"),
        F.when(p > 0, p).alias("unit_price"),
        F.when(t >= 0, t).alias("total_amount"),
        F.when((dp < 0) | (dp > 100), F.lit(0).cast("decimal(5,2)")).otherwise(dp).alias("discount_pct"),
        F.when(da < 0, F.lit(0).cast("decimal(10,2)")).otherwise(da).alias("discount_amount"),
        "net_amount",
        F.when(c >= 0, c).alias("cost_amount"),
        "margin_amount",
        F.coalesce(F.upper("payment_method"), F.lit("UNKNOWN")).alias("payment_method"),
        F.coalesce(F.col("is_return"), F.lit(False)).alias("is_return"),
        *keep,
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with an id; negative lifetime spend floored at 0, country upper-cased."""
    s = F.col("lifetime_spend")
    return customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "loyalty_member", "join_date", "first_purchase_date",
        "last_purchase_date", "lifetime_purchases",
        F.when(s < 0, F.lit(0).cast("decimal(12,2)")).otherwise(s).alias("lifetime_spend"),
        F.upper("country").alias("country"),
        "status",
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Products with id, name and category; hierarchy upper-cased, missing
    brands ``UNBRANDED``, non-positive cost or price flagged as -1."""
    b = F.col("brand")
    flag = F.lit(-1).cast("decimal(10,2)")
    return products.filter(_all_present(["product_id", "product_name", "category"])).select(
        "product_id", "product_name", "product_code",
        F.upper("category").alias("category"),
        F.upper("subcategory").alias("subcategory"),
        "color", "size", "material", "season",
        F.when(b.isNull() | (b == ""), F.lit("UNBRANDED")).otherwise(F.upper(b)).alias("brand"),
        F.when(F.col("unit_cost") <= 0, flag).otherwise(F.col("unit_cost")).alias("unit_cost"),
        F.when(F.col("list_price") <= 0, flag).otherwise(F.col("list_price")).alias("list_price"),
        "status", "created_at", "updated_at", "is_current", "scd_start_date",
    )


def clean_stores(stores: DataFrame) -> DataFrame:
    """Stores with id, name and region; city, region and type upper-cased,
    a missing type ``UNKNOWN``; country keeps its case."""
    return stores.filter(_all_present(["store_id", "store_name", "region"])).select(
        "store_id", "store_name", "store_code",
        F.upper("city").alias("city"),
        F.upper("region").alias("region"),
        "country", "latitude", "longitude",
        F.coalesce(F.upper("store_type"), F.lit("UNKNOWN")).alias("store_type"),
        "opening_date", "closing_date", "store_manager", "status", "square_meters",
    )


def clean_dates(dates: DataFrame) -> DataFrame:
    """Calendar days with id and date, without the month name."""
    return dates.filter(_all_present(["date_id", "date_value"])).select(
        "date_id", "date_value", "year", "quarter", "month", "day_of_week", "day_name",
        "week_of_year", "fiscal_year", "fiscal_quarter", "is_weekend", "is_holiday",
        "holiday_name",
    )


def dedup_latest(df: DataFrame, keys: Sequence[str] = ("sale_id",), order_col: str = "updated_at") -> DataFrame:
    """Newest row per key by ``order_col``.

    Written as a ``max_by`` aggregate rather than a ``row_number`` window so the
    choice is made partially on the map side: a key repeated in millions of rows
    never has to be gathered into one task. Rows equal in key and ``order_col``
    must be identical copies for the result to be deterministic.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


# Reference SQL of the cleaners, over the raw tables.
CLEAN_SALES_SQL = """
SELECT sale_id, store_id, product_id, customer_id, sale_date,
       CASE WHEN quantity > 0 THEN quantity END AS quantity,
       CASE WHEN unit_price > 0 THEN unit_price END AS unit_price,
       CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
       CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN CAST(0 AS DECIMAL(5,2)) ELSE discount_pct END AS discount_pct,
       CASE WHEN discount_amount < 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE discount_amount END AS discount_amount,
       net_amount,
       CASE WHEN cost_amount >= 0 THEN cost_amount END AS cost_amount,
       margin_amount,
       coalesce(upper(payment_method), 'UNKNOWN') AS payment_method,
       coalesce(is_return, false) AS is_return
FROM fact_sales
WHERE sale_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  AND customer_id IS NOT NULL AND sale_date IS NOT NULL
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, loyalty_member, join_date, first_purchase_date, last_purchase_date,
       lifetime_purchases,
       CASE WHEN lifetime_spend < 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE lifetime_spend END AS lifetime_spend,
       upper(country) AS country, status
FROM dim_customer WHERE customer_id IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_name, product_code, upper(category) AS category,
       upper(subcategory) AS subcategory, color, size, material, season,
       CASE WHEN brand IS NULL OR brand = '' THEN 'UNBRANDED' ELSE upper(brand) END AS brand,
       CASE WHEN unit_cost <= 0 THEN CAST(-1 AS DECIMAL(10,2)) ELSE unit_cost END AS unit_cost,
       CASE WHEN list_price <= 0 THEN CAST(-1 AS DECIMAL(10,2)) ELSE list_price END AS list_price,
       status, created_at, updated_at, is_current, scd_start_date
FROM dim_product
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
"""

CLEAN_STORES_SQL = """
SELECT store_id, store_name, store_code, upper(city) AS city, upper(region) AS region, country,
       latitude, longitude, coalesce(upper(store_type), 'UNKNOWN') AS store_type,
       opening_date, closing_date, store_manager, status, square_meters
FROM dim_store
WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND region IS NOT NULL
"""

CLEAN_DATES_SQL = """
SELECT date_id, date_value, year, quarter, month, day_of_week, day_name, week_of_year,
       fiscal_year, fiscal_quarter, is_weekend, is_holiday, holiday_name
FROM dim_date WHERE date_id IS NOT NULL AND date_value IS NOT NULL
"""

DEDUP_LATEST_SALES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC) AS _rn FROM fact_sales
) WHERE _rn = 1
"""
