"""The analyses as catalog views, for SQL users and dashboards.

Each view states in SQL what the function of the same purpose in ``plans.views``
computes. Views hold no data: they show the source tables as they are when queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DEFAULT_AS_OF
from tillstar.plans.views import HIGH_RISK_DAYS, LOW_RISK_DAYS, MEDIUM_RISK_DAYS, RFM_LABELS, RISK_LABELS

SOURCES = ("fact_sales", "dim_customer", "dim_product", "dim_store")


def _rounded(amount: str, by: str, scale: str = "") -> str:
    """A ratio of two sums, rounded half away from zero to two places; null if the divisor is 0."""
    return f"CAST(round(try_divide(CAST({amount} AS DECIMAL(24,2)), CAST({by} AS DECIMAL(20,2))){scale}, 2) AS DOUBLE)"


def _whole(x: str) -> str:
    return f"CAST(round({x}, 0) AS INT)"


_PERCENT = " * 100"

_PURCHASES = """
  SELECT customer_id, max(sale_date) AS last_purchase_date, min(sale_date) AS first_purchase_date,
         count(DISTINCT sale_id) AS frequency, sum(net_amount) AS monetary
  FROM {source}.fact_sales WHERE NOT is_return GROUP BY customer_id"""

_KNOWN = f"""
  SELECT s.*, c.loyalty_member, datediff(DATE '{{as_of}}', s.last_purchase_date) AS days
  FROM ({_PURCHASES}) s JOIN {{source}}.dim_customer c ON s.customer_id = c.customer_id"""

_RISK = f"""CASE WHEN days > {HIGH_RISK_DAYS} THEN '{RISK_LABELS[0]}' WHEN days > {MEDIUM_RISK_DAYS} THEN '{RISK_LABELS[1]}'
            WHEN days > {LOW_RISK_DAYS} THEN '{RISK_LABELS[2]}' ELSE '{RISK_LABELS[3]}' END AS churn_risk_category"""

_DAILY = f"""
SELECT sale_date, region, country, category, count(*) AS transaction_count, sum(quantity) AS total_units_sold,
       sum(net_amount) AS total_sales_revenue, sum(cost_amount) AS total_cost, sum(margin_amount) AS total_profit,
       {_rounded('sum(margin_amount)', 'sum(net_amount)', _PERCENT)} AS profit_margin_pct{{counts}}
FROM {{{{source}}}}.fact_sales f JOIN {{{{source}}}}.dim_store s ON f.store_id = s.store_id
  JOIN {{{{source}}}}.dim_product p ON f.product_id = p.product_id
WHERE NOT is_return GROUP BY sale_date, region, country, category"""

_TURNOVER = """
  SELECT category, subcategory, count(DISTINCT f.product_id) AS product_count, sum(quantity) AS total_units_sold,
         count(DISTINCT sale_id) AS transaction_count, sum(cost_amount) AS cogs,
         avg(try_divide(CAST(cost_amount AS DOUBLE), CAST(quantity AS DOUBLE))) AS avg_unit_cost, sum(net_amount) AS total_revenue,
         avg(try_divide(net_amount, CAST(quantity AS DECIMAL(10,0)))) AS unit_price, sum(margin_amount) AS total_profit
  FROM {source}.fact_sales f JOIN {source}.dim_product p ON f.product_id = p.product_id
  WHERE NOT is_return GROUP BY category, subcategory"""

_STORES = f"""
SELECT store_id, store_name, region, country, {{kind}}transaction_count{{named}}, total_revenue, total_profit,
       {_rounded('total_profit', 'total_revenue', _PERCENT)} AS profit_margin_pct, unique_customers, units_sold,
       {_rounded('total_revenue', 'transaction_count')} AS avg_transaction_value,
       row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, store_id) AS rank_in_region{{overall}}
FROM (
  SELECT store_id, count(DISTINCT sale_id) AS transaction_count, sum(net_amount) AS total_revenue, sum(margin_amount) AS total_profit,
         count(DISTINCT customer_id) AS unique_customers, sum(quantity) AS units_sold
  FROM {{{{source}}}}.fact_sales WHERE NOT is_return GROUP BY store_id) JOIN {{{{source}}}}.dim_store USING (store_id)"""

# View name: the analysis it publishes and its SQL over the tables of {source}, at {as_of}.
VIEWS = {
    "v_yoy_sales_growth": ("yoy_sales_growth", f"""
SELECT year, month, date_format(make_date(year, month, 1), 'MMMM') AS month_name, monthly_revenue, prev_year_revenue,
       {_rounded('(monthly_revenue - prev_year_revenue)', 'prev_year_revenue', _PERCENT)} AS yoy_growth_pct, transaction_count, units_sold
FROM (
  SELECT *, lag(monthly_revenue) OVER (PARTITION BY month ORDER BY year) AS prev_year_revenue
  FROM (
    SELECT year(sale_date) AS year, month(sale_date) AS month, sum(net_amount) AS monthly_revenue,
           count(*) AS transaction_count, sum(quantity) AS units_sold
    FROM {{source}}.fact_sales WHERE NOT is_return GROUP BY year(sale_date), month(sale_date)))"""),
    "v_rfm_customer_segments": ("rfm_segments", f"""
SELECT *, CAST(round(least(5, CAST(recency_score + frequency_score + monetary_score AS DECIMAL(30,6)) / 3), 1) AS DOUBLE) AS rfm_combined_score,
       CASE WHEN recency_score + frequency_score + monetary_score >= 12 THEN '{RFM_LABELS[0]}'
            WHEN recency_score + frequency_score + monetary_score >= 9 THEN '{RFM_LABELS[1]}'
            WHEN recency_score + frequency_score + monetary_score >= 6 THEN '{RFM_LABELS[2]}' ELSE '{RFM_LABELS[3]}' END AS customer_segment
FROM (
  SELECT customer_id, loyalty_member, days AS recency_days, frequency AS frequency_purchases, monetary AS monetary_value,
         {_whole('least(5, greatest(1, 5 - CAST(days AS DECIMAL(30,6)) / 100))')} AS recency_score,
         {_whole('least(5, CAST(frequency AS DECIMAL(30,6)) / 50)')} AS frequency_score,
         {_whole('least(5, CAST(monetary AS DECIMAL(30,6)) / 1000)')} AS monetary_score
  FROM ({_KNOWN}))"""),
    "v_inventory_turnover_analysis": ("inventory_turnover_analysis", f"""
SELECT category, subcategory, product_count, total_units_sold, transaction_count, cogs AS total_cost_of_goods_sold, avg_unit_cost,
       CAST(cogs AS DOUBLE) / product_count AS avg_inventory_cost,
       CASE WHEN cogs <> 0 THEN CAST(product_count AS DOUBLE) END AS inventory_turnover_ratio,
       CASE WHEN cogs <> 0 THEN {_whole('CAST(365 AS DECIMAL(30,6)) / product_count')} END AS days_inventory_outstanding,
       total_revenue, CAST(round(unit_price, 2) AS DOUBLE) AS avg_selling_price_per_unit, total_profit,
       {_rounded('total_profit', 'total_revenue', _PERCENT)} AS profit_margin_pct
FROM ({_TURNOVER})"""),
    "v_churn_risk_detection": ("churn_risk_detection", f"""
SELECT customer_id, loyalty_member, last_purchase_date, days AS days_since_purchase, frequency AS lifetime_purchases,
       monetary AS lifetime_spend, first_purchase_date, {_RISK},
       CAST(least(greatest(round(CAST((days - 30) * 100 AS DECIMAL(30,6)) / 180, 0), 0), 100) AS INT) AS churn_risk_score,
       datediff(last_purchase_date, first_purchase_date) AS days_as_customer,
       {_rounded('frequency * 30', 'datediff(last_purchase_date, first_purchase_date)')} AS purchases_per_month,
       {_rounded('monetary', 'frequency')} AS avg_order_value
FROM ({_KNOWN}) WHERE days >= {LOW_RISK_DAYS}"""),
    "v_store_performance_ranking": ("store_performance_ranking", _STORES.format(
        kind="store_type, ", named="", overall=",\n       row_number() OVER (ORDER BY total_revenue DESC, store_id) AS rank_overall")),
    "v_daily_sales_summary": ("daily_sales_summary", _DAILY.format(
        counts=",\n       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT f.store_id) AS stores_active")),
    "v_sales_daily": ("sales_daily", _DAILY.format(counts="")),
    "v_rfm_segments": ("rfm_scores_basic", f"""
SELECT customer_id, loyalty_member, days AS recency_days, frequency AS frequency_purchases, monetary AS monetary_value,
       {_whole('5 - CAST(days AS DECIMAL(30,12)) / 90')} AS recency_score,
       {_whole('least(5, CAST(frequency AS DECIMAL(30,6)) / 10)')} AS frequency_score,
       {_whole('least(5, CAST(monetary AS DECIMAL(30,6)) / 500)')} AS monetary_score
FROM ({_KNOWN})"""),
    "v_churn_risk": ("churn_risk_basic", f"""
SELECT customer_id, last_purchase_date, days AS days_since_purchase, frequency AS lifetime_purchases, monetary AS lifetime_spend, {_RISK}
FROM (SELECT *, datediff(DATE '{{as_of}}', last_purchase_date) AS days FROM ({_PURCHASES})) WHERE days >= {LOW_RISK_DAYS}"""),
    "v_inventory_turnover": ("inventory_turnover_basic", f"""
SELECT category, subcategory, product_count, total_units_sold, CAST(cogs AS DOUBLE) / product_count AS avg_inventory_value,
       CASE WHEN cogs <> 0 THEN CAST(product_count AS DOUBLE) END AS turnover_ratio
FROM ({_TURNOVER})"""),
    "v_store_ranking": ("store_ranking_basic", _STORES.format(kind="", named=" AS sales_count", overall="")),
}


def publish_views(spark: SparkSession, source: str, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Create or replace every view in ``target`` over the tables of ``source``; their row counts."""
    rows = []
    for view, (query, sql) in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {target}.{view} AS {sql.format(source=source, as_of=as_of)}")
        rows.append((view, query, spark.table(f"{target}.{view}").count()))
    return spark.createDataFrame(rows, "view_name string, query_name string, row_count long")
