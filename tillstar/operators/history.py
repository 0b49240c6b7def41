"""Dimension history and conformed facts.

Type-2 product history is computed with ordered windows per product instead of
a row-by-row merge: an update that is skipped (no tracked change) always equals
the version still open, so "differs from the open version" reduces to "differs
from the previous row", a ``lag`` comparison. Type-1 store changes are a
newest-row-wins aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import OPEN_END, as_date, month_start
from tillstar.operators.cleaning import CLEAN_SALES_SQL, clean_sales, dedup_latest
from tillstar.operators.dims import small_dimension

# A change to any of these opens a new product version.
TRACKED_PRODUCT_COLUMNS = ("unit_cost", "list_price", "category", "status")

# Columns a product update carries, and descriptive ones kept from the first version.
VERSIONED_PRODUCT_COLUMNS = ("product_code", "product_name", "category", "subcategory", "brand",
                             "unit_cost", "list_price", "status")
INHERITED_PRODUCT_COLUMNS = ("color", "size", "material", "season")

HISTORY_COLUMNS = ("product_id", "scd_start_date", "scd_end_date", "is_current", "product_code", "product_name",
                   "category", "subcategory", "brand", "color", "size", "material", "season", "unit_cost",
                   "list_price", "status")

# Bijective scrambling constant for surrogate sale keys (any odd 64-bit value works).
SALE_KEY_MASK = 0x5DEECE66D


def latest_updates(updates: DataFrame, keys: Sequence[str], order_col: str = "updated_at") -> DataFrame:
    """One update per ``keys``: the row with the greatest ``order_col`` (copies collapse)."""
    return dedup_latest(updates, keys, order_col)


def scd2_apply(current: DataFrame, updates: DataFrame, key: str = "product_id",
               tracked: Sequence[str] = TRACKED_PRODUCT_COLUMNS) -> DataFrame:
    """Product history from the current dimension and a change feed.

    ``current`` holds one open version per product (from ``scd_start_date``);
    ``updates`` carry a product's full state from ``effective_date``. Per
    product, in date order, an update changing a tracked column closes the open
    version the day before and opens a new one; updates dated on or before the
    open version's start, or changing nothing tracked, are ignored.
    """
    ups = latest_updates(updates, [key, "effective_date"])
    base = current.select(
        key, F.col("scd_start_date").alias("_start"),
        *VERSIONED_PRODUCT_COLUMNS, *INHERITED_PRODUCT_COLUMNS, F.lit(0).alias("_src"),
    )
    base_start = base.select(key, F.col("_start").alias("_base_start"))
    ups = ups.join(base_start, key, "left").filter(
        F.col("_base_start").isNull() | (F.col("effective_date") > F.col("_base_start"))
    ).select(
        key, F.col("effective_date").alias("_start"), *VERSIONED_PRODUCT_COLUMNS,
        *[F.lit(None).cast("string").alias(c) for c in INHERITED_PRODUCT_COLUMNS], F.lit(1).alias("_src"),
    )
    seq = base.unionByName(ups)
    w = Window.partitionBy(key).orderBy("_start", "_src")
    changed = F.row_number().over(w) == 1
    for c in tracked:
        changed = changed | ~F.lag(c).over(w).eqNullSafe(F.col(c))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seq = seq.select(
        "*", changed.alias("_opens"),
        *[F.first(c).over(whole).alias(f"_first_{c}") for c in INHERITED_PRODUCT_COLUMNS],
    )
    kept = seq.filter("_opens")
    w2 = Window.partitionBy(key).orderBy("_start")
    end = F.date_sub(F.lead("_start").over(w2), 1)
    out = kept.select(
        key, F.col("_start").alias("scd_start_date"), end.alias("scd_end_date"),
        *VERSIONED_PRODUCT_COLUMNS, *[F.col(f"_first_{c}").alias(c) for c in INHERITED_PRODUCT_COLUMNS],
    ).withColumn("is_current", F.col("scd_end_date").isNull())
    return out.select(*HISTORY_COLUMNS)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only: the product dimension the marts read."""
    return history.filter(F.col("scd_end_date").isNull())


def publish_product_history(history: DataFrame, history_path: str, current_path: str) -> None:
    """Store the history as its own table (sorted by product and start date) and
    the open versions as the product dimension the marts read."""
    stable = history.repartition("product_id").sortWithinPartitions("product_id", "scd_start_date")
    stable.write.mode("overwrite").parquet(history_path)
    current_versions(history).write.mode("overwrite").parquet(current_path)


def scd2_point_in_time_join(sales: DataFrame, history: DataFrame, key: str = "product_id",
                            carry: Sequence[str] = ()) -> DataFrame:
    """Attach the version valid on each line's sale date (both ends inclusive).

    An equi-join on the product id with a range condition; the history is
    broadcast behind a size check, so the fact is never shuffled. Lines with no
    valid version keep NULL version columns.
    """
    h = small_dimension(history.select(
        F.col(key).alias("_hk"), F.col("scd_start_date").alias("version_start"),
        F.coalesce(F.col("scd_end_date"), as_date(OPEN_END)).alias("_hend"),
        F.col("unit_cost").alias("_unit_cost"), F.col("list_price").alias("_list_price"),
        F.col("category").alias("_category"), F.col("status").alias("_status"),
    ))
    cond = (F.col(key) == F.col("_hk")) & F.col("sale_date").between(F.col("version_start"), F.col("_hend"))
    j = sales.join(h, cond, "left")
    return j.select(
        "sale_id", "sale_date", key, "net_amount", *carry, "version_start",
        F.col("_unit_cost").alias("unit_cost"), F.col("_list_price").alias("list_price"),
        F.col("_category").alias("category"), F.col("_status").alias("status"),
    )


def scd1_upsert(dim: DataFrame, updates: DataFrame, key: str = "store_id", order_col: str = "updated_at") -> DataFrame:
    """Overwrite-in-place changes: per key, the newest row of the dimension and the feed."""
    return dedup_latest(dim.unionByName(updates.select(*dim.columns)), [key], order_col)


def conformed_sales(fact: DataFrame) -> DataFrame:
    """One cleaned row per sale with a surrogate key, a yyyyMMdd date key and its month.

    The surrogate key is a bijective scramble of ``sale_id``: unique, stable on
    every rerun and computed without a key-lookup table or a global sequence.
    """
    s = clean_sales(dedup_latest(fact))
    d = F.col("sale_date")
    return s.select(
        F.col("sale_id").bitwiseXOR(F.lit(SALE_KEY_MASK)).alias("sale_key"), "sale_id",
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_id"),
        month_start(d).alias("sale_month"),
        "store_id", "product_id", "customer_id", "quantity", "net_amount", "cost_amount", "margin_amount", "is_return",
    )


def write_conformed_sales(conformed: DataFrame, path: str) -> None:
    """Store the conformed fact partitioned by ``sale_month``; reruns replace written months.

    A month with many rows is split over several tasks.
    """
    conformed.hint("rebalance", "sale_month").write.mode("overwrite").partitionBy("sale_month").parquet(path)


def refresh_customer_lifetime(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Recompute first and last purchase, distinct sales and spend on the customer dimension.

    Customers without purchase lines keep their stored values; sales of ids
    missing from the dimension are ignored.
    """
    agg = fact.filter(F.col("is_return") == F.lit(False)).groupBy("customer_id").agg(
        F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"),
        F.countDistinct("sale_id").alias("_n"), F.sum("net_amount").alias("_spend"),
        F.lit(True).alias("_has"),
    )
    j = customers.join(agg, "customer_id", "left")
    has = F.col("_has").isNotNull()
    return j.select(
        "customer_id", "loyalty_member", "join_date",
        F.when(has, F.col("_first")).otherwise(F.col("first_purchase_date")).alias("first_purchase_date"),
        F.when(has, F.col("_last")).otherwise(F.col("last_purchase_date")).alias("last_purchase_date"),
        F.when(has, F.col("_n").cast("int")).otherwise(F.col("lifetime_purchases")).alias("lifetime_purchases"),
        F.when(has, F.col("_spend").cast("decimal(12,2)")).otherwise(F.col("lifetime_spend")).alias("lifetime_spend"),
        "country", "status", "created_at", "updated_at",
    )


# ------------------------------------------------------------- reference SQL

_LATEST_PRODUCT_UPDATES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, effective_date ORDER BY updated_at DESC) AS _rn
  FROM product_updates) WHERE _rn = 1
"""

SCD2_APPLY_PRODUCTS_SQL = f"""
WITH base AS (
  SELECT product_id, scd_start_date AS start, product_code, product_name, category, subcategory, brand,
         unit_cost, list_price, status, color, size, material, season, 0 AS src FROM dim_product),
u AS (
  SELECT u.product_id, u.effective_date AS start, u.product_code, u.product_name, u.category, u.subcategory,
         u.brand, u.unit_cost, u.list_price, u.status, NULL::VARCHAR AS color, NULL::VARCHAR AS size,
         NULL::VARCHAR AS material, NULL::VARCHAR AS season, 1 AS src
  FROM ({_LATEST_PRODUCT_UPDATES_SQL}) u LEFT JOIN dim_product d ON u.product_id = d.product_id
  WHERE d.product_id IS NULL OR u.effective_date > d.scd_start_date),
seq AS (SELECT * FROM base UNION ALL SELECT * FROM u),
flag AS (
  SELECT *,
    row_number() OVER w = 1
    OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER w OR list_price IS DISTINCT FROM lag(list_price) OVER w
    OR category IS DISTINCT FROM lag(category) OVER w OR status IS DISTINCT FROM lag(status) OVER w AS opens,
    first_value(color) OVER w2 AS f_color, first_value(size) OVER w2 AS f_size,
    first_value(material) OVER w2 AS f_material, first_value(season) OVER w2 AS f_season
  FROM seq
  WINDOW w AS (PARTITION BY product_id ORDER BY start, src),
         w2 AS (PARTITION BY product_id ORDER BY start, src ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
k AS (SELECT * FROM flag WHERE opens)
SELECT product_id, start AS scd_start_date,
       CAST(lead(start) OVER (PARTITION BY product_id ORDER BY start) - INTERVAL 1 DAY AS DATE) AS scd_end_date,
       lead(start) OVER (PARTITION BY product_id ORDER BY start) IS NULL AS is_current,
       product_code, product_name, category, subcategory, brand, f_color AS color, f_size AS size,
       f_material AS material, f_season AS season, unit_cost, list_price, status
FROM k
"""

SCD2_POINT_IN_TIME_JOIN_SQL = f"""
WITH h AS ({SCD2_APPLY_PRODUCTS_SQL})
SELECT s.sale_id, s.sale_date, s.product_id, s.net_amount, h.scd_start_date AS version_start, h.unit_cost,
       h.list_price, h.category, h.status
FROM ({CLEAN_SALES_SQL}) s LEFT JOIN h ON s.product_id = h.product_id
  AND s.sale_date BETWEEN h.scd_start_date AND coalesce(h.scd_end_date, DATE '{OPEN_END}')
"""

SCD1_UPSERT_STORES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC) AS _rn
  FROM (SELECT * FROM dim_store UNION ALL SELECT * FROM store_updates)) WHERE _rn = 1
"""

REFRESH_CUSTOMER_LIFETIME_SQL = """
WITH a AS (
  SELECT customer_id, min(sale_date) AS f, max(sale_date) AS l, count(DISTINCT sale_id) AS n, sum(net_amount) AS s
  FROM fact_sales WHERE is_return = false GROUP BY customer_id)
SELECT c.customer_id, c.loyalty_member, c.join_date,
       CASE WHEN a.customer_id IS NOT NULL THEN a.f ELSE c.first_purchase_date END AS first_purchase_date,
       CASE WHEN a.customer_id IS NOT NULL THEN a.l ELSE c.last_purchase_date END AS last_purchase_date,
       CASE WHEN a.customer_id IS NOT NULL THEN CAST(a.n AS INTEGER) ELSE c.lifetime_purchases END AS lifetime_purchases,
       CASE WHEN a.customer_id IS NOT NULL THEN CAST(a.s AS DECIMAL(12,2)) ELSE c.lifetime_spend END AS lifetime_spend,
       c.country, c.status, c.created_at, c.updated_at
FROM dim_customer c LEFT JOIN a ON c.customer_id = a.customer_id
"""
