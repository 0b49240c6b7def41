"""What price changes did to demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF, as_date
from tillstar.operators.cleaning import DEDUP_LATEST_SALES_SQL, dedup_latest
from tillstar.operators.history import SCD2_APPLY_PRODUCTS_SQL

SALES_SINCE = "2023-11-01"


def price_periods(history: DataFrame) -> DataFrame:
    """Periods of one list price per product, from versions that may differ in other columns only.

    Each names the price and start of the period before, and the start of the next.
    """
    in_order = Window.partitionBy("product_id").orderBy("scd_start_date")
    before = F.lag(F.struct("list_price")).over(in_order)
    starts = history.select("product_id", "scd_start_date", "list_price", before.alias("before"))
    starts = starts.filter(F.col("before").isNull() | ~F.col("before.list_price").eqNullSafe(F.col("list_price")))
    return starts.select(
        "product_id",
        F.lag("scd_start_date").over(in_order).alias("previous_start"),
        F.col("scd_start_date").alias("changed_on"),
        F.lead("scd_start_date").over(in_order).alias("next_start"),
        F.col("before.list_price").alias("old_price"),
        F.col("list_price").alias("new_price"),
    )


def price_change_impact(sales: DataFrame, history: DataFrame, since: str = SALES_SINCE, through: str = DEFAULT_AS_OF) -> DataFrame:
    """Units sold before and after each change of a product's list price, and the elasticity.

    Both sides span the same number of days, those of the shorter of the two price
    periods within ``since`` to ``through``. Of ``sales``, which may hold several
    versions of a sale, the newest counts; returns don't. The elasticity is null if
    nothing was sold before or the old price was not above 0.
    """
    first, last = as_date(since), as_date(through)
    days_before = F.datediff("changed_on", F.greatest("previous_start", first))
    days_after = F.datediff(F.least(F.coalesce("next_start", F.date_add(last, 1)), F.date_add(last, 1)), F.col("changed_on"))
    changes = price_periods(history).filter(F.col("previous_start").isNotNull() & (F.col("changed_on") > first) & (F.col("changed_on") <= last))
    changes = changes.select("product_id", "changed_on", "old_price", "new_price", F.least(days_before, days_after).alias("days_compared"))

    newest = dedup_latest(sales.select("sale_id", "updated_at", "product_id", "sale_date", "quantity", "is_return"))
    bought = newest.filter((F.col("quantity") > 0) & ~F.coalesce("is_return", F.lit(False)))
    # At most one row per product and day meets the changes, however much a product sells.
    daily = bought.groupBy(F.col("product_id").alias("sold"), "sale_date").agg(F.sum("quantity").alias("units"))
    near = (F.col("sale_date") >= F.date_sub("changed_on", F.col("days_compared"))) & (F.col("sale_date") < F.date_add("changed_on", F.col("days_compared")))
    units = lambda side: F.coalesce(F.sum(F.when(side, F.col("units"))), F.lit(0)).cast("long")
    compared = (
        changes.join(daily, (F.col("product_id") == F.col("sold")) & near, "left")
        .groupBy(*changes.columns)
        .agg(units(F.col("sale_date") < F.col("changed_on")).alias("units_before"), units(F.col("sale_date") >= F.col("changed_on")).alias("units_after"))
    )
    demand = F.col("units_after") / F.col("units_before") - 1
    price = F.col("new_price").cast("double") / F.col("old_price").cast("double") - 1
    return compared.withColumn("elasticity", F.when((F.col("units_before") > 0) & (F.col("old_price") > 0), demand / price))


# Reference SQL: each change looks up its sales by itself.
PRICE_CHANGE_IMPACT_SQL = f"""
WITH v AS (
  SELECT product_id, scd_start_date AS d, list_price AS p,
         row_number() OVER w = 1 OR list_price IS DISTINCT FROM lag(list_price) OVER w AS opens
  FROM ({SCD2_APPLY_PRODUCTS_SQL}) WINDOW w AS (PARTITION BY product_id ORDER BY scd_start_date)),
c AS (
  SELECT product_id, d AS changed_on, lag(p) OVER w AS old_price, p AS new_price, lag(d) OVER w AS since,
         CAST(least(date_diff('day', greatest(lag(d) OVER w, DATE '{SALES_SINCE}'), d),
                    date_diff('day', d, least(coalesce(lead(d) OVER w, DATE '9999-01-01'), DATE '{DEFAULT_AS_OF}' + 1))) AS INTEGER) AS n
  FROM v WHERE opens WINDOW w AS (PARTITION BY product_id ORDER BY d)),
s AS (
  SELECT product_id, sale_date, quantity FROM ({DEDUP_LATEST_SALES_SQL}) WHERE quantity > 0 AND is_return IS NOT TRUE),
u AS (
  SELECT product_id, changed_on, old_price, new_price, n AS days_compared,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM s
      WHERE s.product_id = c.product_id AND s.sale_date >= changed_on - n AND s.sale_date < changed_on) AS units_before,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM s
      WHERE s.product_id = c.product_id AND s.sale_date >= changed_on AND s.sale_date < changed_on + n) AS units_after
  FROM c WHERE since IS NOT NULL AND changed_on > DATE '{SALES_SINCE}' AND changed_on <= DATE '{DEFAULT_AS_OF}')
SELECT *, CASE WHEN units_before > 0 AND old_price > 0 THEN
  (units_after / units_before - 1) / (CAST(new_price AS DOUBLE) / CAST(old_price AS DOUBLE) - 1) END AS elasticity
FROM u
"""
