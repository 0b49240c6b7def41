"""The six marts built from the cleaned staging layer.

Shape of every mart: aggregate the fact first (partial aggregation on the map
side, so hot stores or customers never gather in one task), then join the
dimension, then apply windows over the already small aggregate. Store, product
and calendar dimensions are broadcast behind a row-count check; the customer
dimension grows with the data and is joined after aggregation by a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF, as_date, days_between, month_start
from tillstar.functions.numeric import exact_ratio, margin_pct, round_ratio
from tillstar.functions.sqltext import cents, money_ratio, per_count, rdiv
from tillstar.operators.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_DATES_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_SQL,
    CLEAN_STORES_SQL,
)
from tillstar.operators.dims import small_dimension
from tillstar.operators.ranking import global_rank, ntile_from_rank
from tillstar.session import stabilize

# Store segment cut-offs: rank within region, then rank over all stores.
REGIONAL_TOP = 1
REGIONAL_HIGH = 3
REGIONAL_ATTENTION = 9
OVERALL_TOP = 5
OVERALL_HIGH = 15
OVERALL_ATTENTION = 46

# Customer value segments: silent this many days means at risk.
AT_RISK_DAYS = 180

# Regional quartile labels, quartile 1 first.
QUARTILE_LABELS = ("Top Performer", "High Performer", "Mid Performer", "Low Performer")


def _purchases(sales: DataFrame) -> DataFrame:
    return sales.filter(~F.col("is_return"))


def _totals(prefix: str = "total_", units: str = "total_units_sold"):
    return [
        F.sum("net_amount").alias(f"{prefix}revenue"),
        F.sum("quantity").cast("long").alias(units),
        F.sum("margin_amount").alias(f"{prefix}profit"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def purchase_totals(sales: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Totals of purchase lines by each of ``keys`` on its own, from one pass over the sales.

    Meant for keys of few values, such as products, stores and days: the totals are stored.
    """
    sums = stabilize(_purchases(sales).groupingSets([[k] for k in keys], *keys).agg(
        *[F.grouping(k).alias(f"_no_{k}") for k in keys], *_totals()))
    return {k: sums.filter(F.col(f"_no_{k}") == 0).select(k, "total_revenue", "total_units_sold", "total_profit", "transaction_count")
            for k in keys}


def product_performance(sales: DataFrame, products: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Revenue, units, profit and line count per sold product, with its attributes.

    ``totals`` are the sales' ``purchase_totals`` by product, if there are any yet.
    """
    agg = _purchases(sales).groupBy("product_id").agg(*_totals()) if totals is None else totals
    dim = small_dimension(products.select("product_id", "product_name", "category", "subcategory", "brand"))
    return agg.join(dim, "product_id", "left").select(
        "product_id", "product_name", "category", "subcategory", "brand",
        "total_revenue", "total_units_sold", "total_profit", "transaction_count",
    )


def _segment(rank: str, top: int, high: int, attention: int, labels: tuple[str, str, str, str]):
    r = F.col(rank)
    cond_top = (r == 1) if top == 1 else (r <= top)
    return (
        F.when(cond_top, labels[0])
        .when(r <= high, labels[1])
        .when(r >= attention, labels[2])
        .otherwise(labels[3])
    )


def store_performance(
    sales: DataFrame,
    stores: DataFrame,
    regional_cutoffs: tuple[int, int, int] = (REGIONAL_TOP, REGIONAL_HIGH, REGIONAL_ATTENTION),
    overall_cutoffs: tuple[int, int, int] = (OVERALL_TOP, OVERALL_HIGH, OVERALL_ATTENTION),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Store totals with rank in region and overall and two segment labels.

    The rank windows run over one row per store; the store count is fixed by
    the dimension, so a single ordered partition is cheap. ``totals`` are the
    sales' ``purchase_totals`` by store, if there are any yet.
    """
    agg = _purchases(sales).groupBy("store_id").agg(*_totals()) if totals is None else totals
    dim = small_dimension(stores.select("store_id", "store_name", "region"))
    j = agg.join(dim, "store_id", "left")
    by_rev = [F.col("total_revenue").desc(), F.col("store_id").asc()]
    j = j.withColumn("rank_in_region", F.row_number().over(Window.partitionBy("region").orderBy(*by_rev)))
    j = j.withColumn("rank_overall", F.row_number().over(Window.orderBy(*by_rev)))
    rt, rh, ra = regional_cutoffs
    ot, oh, oa = overall_cutoffs
    return j.select(
        "store_id", "store_name", "region", "total_revenue", "total_profit",
        round_ratio("total_revenue", "transaction_count").alias("avg_transaction_value"),
        "transaction_count", "total_units_sold",
        F.col("rank_in_region").cast("int").alias("rank_in_region"),
        F.col("rank_overall").cast("int").alias("rank_overall"),
        _segment("rank_in_region", rt, rh, ra, (
            "Top Store in Region", "High Performing Store", "Needs Attention", "Average Performer",
        )).alias("regional_performance_segment"),
        _segment("rank_overall", ot, oh, oa, (
            "Top Store Overall", "High Performing Store Overall", "Needs Attention Overall",
            "Average Performer Overall",
        )).alias("overall_performance_segment"),
    )


def regional_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Region x store name x category x month totals, ranked within region by profit.

    Sales are first reduced to (store, product, month) totals, which the two
    broadcast dimensions then label; the final grouping by store name and
    category runs over that much smaller set.
    """
    pre = (
        _purchases(sales)
        .groupBy("store_id", "product_id", month_start("sale_date").alias("year_month"))
        .agg(
            F.sum("net_amount").alias("r"), F.sum("quantity").alias("u"),
            F.sum("margin_amount").alias("p"), F.count(F.lit(1)).alias("n"),
        )
    )
    sdim = small_dimension(stores.select("store_id", "region", "store_name"))
    pdim = small_dimension(products.select("product_id", F.col("category").alias("product_category")))
    g = (
        pre.join(sdim, "store_id", "left").join(pdim, "product_id", "left")
        .groupBy("region", "store_name", "product_category", "year_month")
        .agg(
            F.sum("r").cast("decimal(20,2)").alias("total_revenue"), F.sum("u").cast("long").alias("total_units_sold"),
            F.sum("p").cast("decimal(20,2)").alias("total_profit"), F.sum("n").alias("transaction_count"),
        )
    )
    w = Window.partitionBy("region").orderBy(
        F.col("total_profit").desc(), F.col("store_name").asc_nulls_last(),
        F.col("product_category").asc_nulls_last(), F.col("year_month").asc_nulls_last(),
    )
    g = g.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("quartile", F.ntile(4).over(w).cast("int"))
    q = F.col("quartile")
    return g.select(
        "region", "store_name", "product_category", "year_month", "total_revenue",
        "total_units_sold", "total_profit",
        margin_pct("total_profit", "total_revenue").alias("profit_margin"),
        round_ratio("total_revenue", "transaction_count").alias("avg_transaction_value"),
        "transaction_count", "rank", "quartile",
        F.when(q == 1, QUARTILE_LABELS[0]).when(q == 2, QUARTILE_LABELS[1])
        .when(q == 3, QUARTILE_LABELS[2]).otherwise(QUARTILE_LABELS[3]).alias("performance_segment"),
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Additive per-day totals of purchase lines: the state the daily mart is built from."""
    return _purchases(sales).groupBy("sale_date").agg(
        F.sum("net_amount").alias("daily_revenue"),
        F.sum("quantity").cast("long").alias("daily_units"),
        F.sum("margin_amount").alias("daily_profit"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def daily_trends_from_totals(totals: DataFrame, dates: DataFrame) -> DataFrame:
    """The window layer of the daily mart over per-day totals.

    One row per sale day: the day count is bounded by the calendar, so the
    ordered windows run in a single partition over a few thousand rows.
    """
    cal = small_dimension(dates.select(
        F.col("date_value").alias("sale_date"), "year", "quarter", "month", "day_of_week",
        "is_weekend", "is_holiday",
    ))
    d = totals.join(cal, "sale_date", "left")
    by_day = Window.orderBy("sale_date")
    w7 = by_day.rowsBetween(-6, 0)
    w30 = by_day.rowsBetween(-29, 0)
    rev = F.col("daily_revenue")
    d = d.select(
        "*",
        F.avg(rev.cast("double")).over(w7).alias("revenue_moving_average_7day"),
        F.avg(rev.cast("double")).over(w30).alias("revenue_moving_average_30day"),
        F.sum(rev).over(w7).alias("_sum7"),
        F.count(rev).over(w7).alias("_n7"),
        F.lag(rev).over(by_day).alias("prior_day_revenue"),
        F.row_number().over(Window.partitionBy("day_of_week").orderBy(rev.desc(), F.col("sale_date").asc())).alias("weekday_rank"),
    )
    is_weekday = ~F.col("is_weekend")
    return d.select(
        "sale_date",
        F.concat(F.col("year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string")).alias("year_quarter"),
        F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")).alias("year_month"),
        "day_of_week",
        is_weekday.alias("is_weekday"),
        "is_holiday", "daily_revenue", "daily_units", "daily_profit", "transaction_count",
        "revenue_moving_average_7day", "revenue_moving_average_30day",
        # daily / (sum7 / n7) * 100, kept exact in decimal before rounding.
        round_ratio(rev * F.col("_n7"), "_sum7", 2, 100).alias("revenue_vs_weekly_avg"),
        "prior_day_revenue",
        round_ratio(rev - F.col("prior_day_revenue"), "prior_day_revenue", 2, 100).alias("revenue_growth_pct"),
        F.col("weekday_rank").cast("int").alias("weekday_rank"),
        F.when(F.col("is_holiday"), "Holiday").when(is_weekday == F.lit(False), "Weekend")
        .otherwise("Weekday").alias("day_type"),
    )


def daily_sales_trends(sales: DataFrame, dates: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per-day totals with moving averages, day-over-day growth, weekday rank and day type.

    ``totals`` are the sales' ``purchase_totals`` by date, if there are any yet.
    """
    days = daily_totals(sales) if totals is None else totals.withColumnsRenamed(
        {"total_revenue": "daily_revenue", "total_units_sold": "daily_units", "total_profit": "daily_profit"})
    return daily_trends_from_totals(days, dates)


def customer_value_totals(sales: DataFrame) -> DataFrame:
    """Per customer of cleaned purchase lines: lifetime value, lines and last purchase date."""
    return _purchases(sales).groupBy("customer_id").agg(
        F.sum("net_amount").alias("lifetime_value"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.max("sale_date").alias("last_purchase_date"),
    )


def at_risk_count(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: customers whose last purchase is more than 180 days before ``as_of``
    (the ``At Risk`` segment of the value mart), counted without ranking anyone."""
    silent = days_between(as_date(as_of), "last_purchase_date")
    return customer_value_totals(sales).agg(F.count_if(silent > AT_RISK_DAYS).alias("at_risk_customers"))


def customer_lifetime_value(sales: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value, recency, global value rank and quartile, and a value segment.

    The global rank over customers uses ``global_rank`` (range-partitioned with
    per-bucket offsets) instead of a single-partition window, since the number
    of customers grows with the data.
    """
    agg = customer_value_totals(sales)
    ranked = global_rank(
        agg, [F.col("lifetime_value").desc(), F.col("customer_id").asc()],
        rank_col="rank", total_col="_total",
    )
    ranked = ranked.withColumn("quartile", ntile_from_rank("rank", "_total", 4))
    dim = customers.select("customer_id", "loyalty_member", "country", "join_date")
    j = ranked.join(dim, "customer_id", "left")
    r = days_between(as_date(as_of), "last_purchase_date")
    q = F.col("quartile")
    return j.select(
        "customer_id", "loyalty_member", "country", "join_date", "lifetime_value",
        "purchase_count",
        round_ratio("lifetime_value", "purchase_count").alias("avg_order_value"),
        r.alias("days_since_last_purchase"),
        "last_purchase_date", "rank", "quartile",
        F.when(r > AT_RISK_DAYS, "At Risk")
        .when((q == 1) & F.col("loyalty_member"), "VIP Loyal")
        .when(q == 1, "High Value")
        .when(q == 2, "Medium Value")
        .otherwise("Low Value").alias("customer_segment"),
    )


def churn_features(sales: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, spend windows, cadence, return rate and churn label per customer.

    All windows are conditional aggregates of one pass over the customer's lines.
    """
    asof = as_date(as_of)
    s = sales.filter(F.col("sale_date") <= asof).withColumn("_age", F.datediff(asof, F.col("sale_date")))
    buy = ~F.col("is_return")
    age = F.col("_age")
    net = F.col("net_amount")
    agg = s.groupBy("customer_id").agg(
        F.min(F.when(buy, age)).cast("long").alias("days_since_last_purchase"),
        F.count_if(buy & (age <= 30)).alias("purchases_l30d"),
        F.count_if(buy & (age <= 60)).alias("purchases_l60d"),
        F.count_if(buy & (age <= 90)).alias("purchases_l90d"),
        F.coalesce(F.sum(F.when(buy & (age <= 90), net)), F.lit(0)).alias("_l90"),
        F.coalesce(F.sum(F.when(buy & age.between(91, 180), net)), F.lit(0)).alias("_p90"),
        F.count_if(F.col("is_return")).alias("_returns"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(buy).alias("purchase_count"),
        F.datediff(F.max(F.when(buy, F.col("sale_date"))), F.min(F.when(buy, F.col("sale_date")))).alias("_span"),
    )
    cadence = F.when(
        F.col("purchase_count") >= 2,
        F.round(exact_ratio(F.col("_span"), F.col("purchase_count") - 1), 1).cast("double"),
    )
    agg = agg.withColumn("avg_days_between_purchases", cadence)
    recency = F.col("days_since_last_purchase")
    churned = F.coalesce(recency > F.greatest(F.lit(90.0), F.lit(1.5) * F.col("avg_days_between_purchases")), F.lit(False))
    dim = customers.select("customer_id", "loyalty_member")
    return agg.join(dim, "customer_id", "left").select(
        "customer_id", "loyalty_member", "days_since_last_purchase",
        "purchases_l30d", "purchases_l60d", "purchases_l90d",
        F.col("_l90").cast("double").alias("spend_l90d"),
        F.col("_p90").cast("double").alias("spend_prev_90d"),
        F.try_divide(F.col("_l90").cast("double"), F.col("_p90").cast("double")).alias("spend_trend_ratio"),
        F.try_divide(F.col("_returns").cast("double"), F.col("_rows").cast("double")).alias("return_rate"),
        "avg_days_between_purchases",
        "purchase_count",
        churned.alias("is_churned"),
        asof.alias("as_of_date"),
    )


def write_churn_features(features: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store churn features partitioned by ``as_of_date`` and clustered by label and membership.

    Sorting within files by ``is_churned, loyalty_member`` keeps row-group
    statistics tight, so reads filtered on either skip most row groups.
    """
    (
        features.hint("rebalance", "as_of_date")
        .sortWithinPartitions("is_churned", "loyalty_member")
        .write.mode(mode).partitionBy("as_of_date").parquet(path)
    )


# ---------------------------------------------------------------- reference SQL

PRODUCT_PERFORMANCE_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
a AS (
  SELECT product_id, sum(net_amount) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         sum(margin_amount) AS total_profit, count(*) AS transaction_count
  FROM s WHERE NOT is_return GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, p.subcategory, p.brand,
       a.total_revenue, a.total_units_sold, a.total_profit, a.transaction_count
FROM a LEFT JOIN p USING (product_id)
"""

STORE_PERFORMANCE_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), st AS ({CLEAN_STORES_SQL}),
a AS (
  SELECT s.store_id, st.store_name, st.region, sum(net_amount) AS total_revenue,
         sum(margin_amount) AS total_profit, count(*) AS transaction_count,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold
  FROM s LEFT JOIN st USING (store_id) WHERE NOT s.is_return
  GROUP BY s.store_id, st.store_name, st.region),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, store_id) AS INTEGER) AS rank_in_region,
         CAST(row_number() OVER (ORDER BY total_revenue DESC, store_id) AS INTEGER) AS rank_overall
  FROM a)
SELECT store_id, store_name, region, total_revenue, total_profit,
       {per_count('total_revenue', 'transaction_count')} AS avg_transaction_value,
       transaction_count, total_units_sold, rank_in_region, rank_overall,
       CASE WHEN rank_in_region = 1 THEN 'Top Store in Region'
            WHEN rank_in_region <= 3 THEN 'High Performing Store'
            WHEN rank_in_region >= 9 THEN 'Needs Attention'
            ELSE 'Average Performer' END AS regional_performance_segment,
       CASE WHEN rank_overall <= 5 THEN 'Top Store Overall'
            WHEN rank_overall <= 15 THEN 'High Performing Store Overall'
            WHEN rank_overall >= 46 THEN 'Needs Attention Overall'
            ELSE 'Average Performer Overall' END AS overall_performance_segment
FROM r
"""

REGIONAL_SALES_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), st AS ({CLEAN_STORES_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
a AS (
  SELECT st.region, st.store_name, p.category AS product_category,
         CAST(date_trunc('month', s.sale_date) AS DATE) AS year_month,
         sum(net_amount) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         sum(margin_amount) AS total_profit, count(*) AS transaction_count
  FROM s LEFT JOIN st USING (store_id) LEFT JOIN p USING (product_id)
  WHERE NOT s.is_return
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS rank,
    CAST(ntile(4) OVER w AS INTEGER) AS quartile
  FROM a
  WINDOW w AS (PARTITION BY region ORDER BY total_profit DESC, store_name ASC NULLS LAST,
               product_category ASC NULLS LAST, year_month ASC NULLS LAST))
SELECT region, store_name, product_category, year_month, total_revenue, total_units_sold,
       total_profit,
       {money_ratio('total_profit', 'total_revenue', 2, 100)} AS profit_margin,
       {per_count('total_revenue', 'transaction_count')} AS avg_transaction_value,
       transaction_count, rank, quartile,
       CASE quartile WHEN 1 THEN 'Top Performer' WHEN 2 THEN 'High Performer'
                     WHEN 3 THEN 'Mid Performer' ELSE 'Low Performer' END AS performance_segment
FROM r
"""

DAILY_SALES_TRENDS_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), d AS ({CLEAN_DATES_SQL}),
a AS (
  SELECT sale_date, sum(net_amount) AS daily_revenue, CAST(sum(quantity) AS BIGINT) AS daily_units,
         sum(margin_amount) AS daily_profit, count(*) AS transaction_count
  FROM s WHERE NOT is_return GROUP BY sale_date),
j AS (
  SELECT a.*, d.year, d.quarter, d.month, d.day_of_week, NOT d.is_weekend AS is_weekday, d.is_holiday
  FROM a LEFT JOIN d ON a.sale_date = d.date_value),
w AS (
  SELECT *,
    avg(CAST(daily_revenue AS DOUBLE)) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_moving_average_7day,
    avg(CAST(daily_revenue AS DOUBLE)) OVER (ORDER BY sale_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS revenue_moving_average_30day,
    sum(daily_revenue) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum7,
    count(daily_revenue) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    lag(daily_revenue) OVER (ORDER BY sale_date) AS prior_day_revenue,
    CAST(row_number() OVER (PARTITION BY day_of_week ORDER BY daily_revenue DESC, sale_date) AS INTEGER) AS weekday_rank
  FROM j)
SELECT sale_date,
       CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS year_quarter,
       CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS year_month,
       day_of_week, is_weekday, is_holiday, daily_revenue, daily_units, daily_profit, transaction_count,
       revenue_moving_average_7day, revenue_moving_average_30day,
       {rdiv(cents('daily_revenue') + ' * n7 * 100', cents('sum7'), 2)} AS revenue_vs_weekly_avg,
       prior_day_revenue,
       {rdiv(cents('daily_revenue - prior_day_revenue') + ' * 100', cents('prior_day_revenue'), 2)} AS revenue_growth_pct,
       weekday_rank,
       CASE WHEN is_holiday THEN 'Holiday' WHEN is_weekday = false THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM w
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), c AS ({CLEAN_CUSTOMERS_SQL}),
a AS (
  SELECT customer_id, sum(net_amount) AS lifetime_value, count(*) AS purchase_count,
         max(sale_date) AS last_purchase_date
  FROM s WHERE NOT is_return GROUP BY customer_id),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank,
         CAST(ntile(4) OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS quartile
  FROM a)
SELECT r.customer_id, c.loyalty_member, c.country, c.join_date, r.lifetime_value, r.purchase_count,
       {per_count('r.lifetime_value', 'r.purchase_count')} AS avg_order_value,
       CAST(DATE '{DEFAULT_AS_OF}' - r.last_purchase_date AS INTEGER) AS days_since_last_purchase,
       r.last_purchase_date, r.rank, r.quartile,
       CASE WHEN DATE '{DEFAULT_AS_OF}' - r.last_purchase_date > 180 THEN 'At Risk'
            WHEN r.quartile = 1 AND c.loyalty_member THEN 'VIP Loyal'
            WHEN r.quartile = 1 THEN 'High Value'
            WHEN r.quartile = 2 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM r LEFT JOIN c USING (customer_id)
"""

CHURN_FEATURES_SQL = f"""
WITH s AS (SELECT *, DATE '{DEFAULT_AS_OF}' - sale_date AS age FROM ({CLEAN_SALES_SQL}) WHERE sale_date <= DATE '{DEFAULT_AS_OF}'),
c AS ({CLEAN_CUSTOMERS_SQL}),
a AS (
  SELECT customer_id,
    CAST(min(CASE WHEN NOT is_return THEN age END) AS BIGINT) AS days_since_last_purchase,
    count(*) FILTER (WHERE NOT is_return AND age <= 30) AS purchases_l30d,
    count(*) FILTER (WHERE NOT is_return AND age <= 60) AS purchases_l60d,
    count(*) FILTER (WHERE NOT is_return AND age <= 90) AS purchases_l90d,
    coalesce(sum(net_amount) FILTER (WHERE NOT is_return AND age <= 90), 0) AS l90,
    coalesce(sum(net_amount) FILTER (WHERE NOT is_return AND age BETWEEN 91 AND 180), 0) AS p90,
    count(*) FILTER (WHERE is_return) AS returns, count(*) AS n,
    count(*) FILTER (WHERE NOT is_return) AS purchase_count,
    max(sale_date) FILTER (WHERE NOT is_return) - min(sale_date) FILTER (WHERE NOT is_return) AS span
  FROM s GROUP BY customer_id),
f AS (
  SELECT *, CASE WHEN purchase_count >= 2 THEN {rdiv('CAST(span AS HUGEINT)', 'CAST(purchase_count - 1 AS HUGEINT)', 1)} END AS cadence
  FROM a)
SELECT f.customer_id, c.loyalty_member, days_since_last_purchase,
       CAST(purchases_l30d AS BIGINT) AS purchases_l30d, CAST(purchases_l60d AS BIGINT) AS purchases_l60d,
       CAST(purchases_l90d AS BIGINT) AS purchases_l90d,
       CAST(l90 AS DOUBLE) AS spend_l90d, CAST(p90 AS DOUBLE) AS spend_prev_90d,
       CASE WHEN p90 = 0 THEN NULL ELSE CAST(l90 AS DOUBLE) / CAST(p90 AS DOUBLE) END AS spend_trend_ratio,
       CAST(returns AS DOUBLE) / n AS return_rate,
       cadence AS avg_days_between_purchases,
       CAST(purchase_count AS BIGINT) AS purchase_count,
       coalesce(days_since_last_purchase > greatest(90.0, 1.5 * coalesce(cadence, 0)), false) AS is_churned,
       DATE '{DEFAULT_AS_OF}' AS as_of_date
FROM f LEFT JOIN c USING (customer_id)
"""
