"""Analytic views over the raw tables.

The views read raw, uncleaned sales (text keeps its case, anonymous sales
count unless a customer join removes them) and exclude returns. Per-customer
views aggregate the fact before joining the customer dimension: the join then
matches one row per customer instead of every sale line, and the 20% of lines
without a customer are reduced map-side instead of piling into one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF, as_date
from tillstar.functions.numeric import exact_ratio, margin_pct, round_ratio
from tillstar.functions.sqltext import cents, money_ratio, per_count, rdiv, rint
from tillstar.operators.dims import small_dimension

# Churn-risk bands by days since the last purchase.
HIGH_RISK_DAYS = 90
MEDIUM_RISK_DAYS = 60
LOW_RISK_DAYS = 30
RISK_LABELS = ("High Risk (>90 days)", "Medium Risk (60-90 days)", "Low Risk (30-60 days)", "Active")

# RFM segment labels, best first.
RFM_LABELS = ("VIP (Champions)", "Core (Regular)", "Developing", "At-Risk")


def _sales(fact: DataFrame) -> DataFrame:
    """Non-return lines; a NULL return flag is excluded too."""
    return fact.filter(F.col("is_return") == F.lit(False))


def _dec(x, scale: int = 6):
    return (F.col(x) if isinstance(x, str) else x).cast(f"decimal(30,{scale})")


def _round_int(x):
    return F.round(x, 0).cast("int")


# ------------------------------------------------------------- year over year

def yoy_sales_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month of the nearest earlier year present."""
    m = _sales(fact).groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
    ).agg(
        F.sum("net_amount").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").cast("long").alias("units_sold"),
    )
    prev = F.lag("monthly_revenue").over(Window.partitionBy("month").orderBy("year"))
    m = m.withColumn("prev_year_revenue", prev)
    return m.select(
        "year", "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "monthly_revenue", "prev_year_revenue",
        round_ratio(F.col("monthly_revenue") - F.col("prev_year_revenue"), "prev_year_revenue", 2, 100).alias("yoy_growth_pct"),
        "transaction_count", "units_sold",
    )


# ------------------------------------------------------------ per customer

def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    """Per customer id of non-return lines: first and last date, distinct sales, spend."""
    return _sales(fact).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase_date"),
        F.min("sale_date").alias("first_purchase_date"),
        F.countDistinct("sale_id").alias("frequency"),
        F.sum("net_amount").alias("monetary"),
    )


def _known(summary: DataFrame, customers: DataFrame) -> DataFrame:
    return summary.join(customers.select("customer_id", "loyalty_member"), "customer_id", "inner")


def rfm_segments(fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores per known customer, their mean and a segment."""
    s = _known(customer_purchase_summary(fact), customers)
    r = F.datediff(as_date(as_of), F.col("last_purchase_date"))
    s = s.withColumn("recency_days", r)
    rs = _round_int(F.least(F.lit(5), F.greatest(F.lit(1), F.lit(5) - _dec(F.col("recency_days")) / 100)))
    fs = _round_int(F.least(F.lit(5), _dec("frequency") / 50))
    ms = _round_int(F.least(F.lit(5), _dec("monetary") / 1000))
    s = s.withColumn("recency_score", rs).withColumn("frequency_score", fs).withColumn("monetary_score", ms)
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    mean = _dec(total) / 3
    return s.select(
        "customer_id", "loyalty_member", F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").alias("frequency_purchases"), F.col("monetary").alias("monetary_value"),
        "recency_score", "frequency_score", "monetary_score",
        F.round(F.least(F.lit(5), mean), 1).cast("double").alias("rfm_combined_score"),
        # Thresholds on the mean of three integers, compared on their sum.
        F.when(total >= 12, RFM_LABELS[0]).when(total >= 9, RFM_LABELS[1])
        .when(total >= 6, RFM_LABELS[2]).otherwise(RFM_LABELS[3]).alias("customer_segment"),
    )


def rfm_scores_basic(fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM aggregates with the simpler divisors and an unclamped recency score."""
    s = _known(customer_purchase_summary(fact), customers)
    r = F.datediff(as_date(as_of), F.col("last_purchase_date"))
    return s.select(
        "customer_id", "loyalty_member", r.cast("int").alias("recency_days"),
        F.col("frequency").alias("frequency_purchases"), F.col("monetary").alias("monetary_value"),
        _round_int(F.lit(5) - _dec(r, 12) / 90).alias("recency_score"),
        _round_int(F.least(F.lit(5), _dec("frequency") / 10)).alias("frequency_score"),
        _round_int(F.least(F.lit(5), _dec("monetary") / 500)).alias("monetary_score"),
    )


def _risk_band(r):
    return (
        F.when(r > HIGH_RISK_DAYS, RISK_LABELS[0])
        .when(r > MEDIUM_RISK_DAYS, RISK_LABELS[1])
        .when(r > LOW_RISK_DAYS, RISK_LABELS[2])
        .otherwise(RISK_LABELS[3])
    )


def churn_risk_detection(fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Known customers silent 30 days or more, with band, 0-100 score, tenure and rates."""
    s = _known(customer_purchase_summary(fact), customers)
    r = F.datediff(as_date(as_of), F.col("last_purchase_date"))
    s = s.withColumn("r", r).filter(F.col("r") >= LOW_RISK_DAYS)
    span = F.datediff("last_purchase_date", "first_purchase_date")
    score = F.round(_dec(F.col("r") - 30) * 100 / 180, 0)
    return s.select(
        "customer_id", "loyalty_member", "last_purchase_date",
        F.col("r").cast("int").alias("days_since_purchase"),
        F.col("frequency").alias("lifetime_purchases"), F.col("monetary").alias("lifetime_spend"),
        "first_purchase_date",
        _risk_band(F.col("r")).alias("churn_risk_category"),
        F.least(F.greatest(score, F.lit(0)), F.lit(100)).cast("int").alias("churn_risk_score"),
        span.cast("int").alias("days_as_customer"),
        round_ratio(F.col("frequency") * 30, span).alias("purchases_per_month"),
        round_ratio("monetary", "frequency").alias("avg_order_value"),
    )


def churn_risk_basic(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk bands per customer id of non-return lines, anonymous lines as one group."""
    s = customer_purchase_summary(fact)
    r = F.datediff(as_date(as_of), F.col("last_purchase_date"))
    return s.withColumn("r", r).filter(F.col("r") >= LOW_RISK_DAYS).select(
        "customer_id", "last_purchase_date", F.col("r").cast("int").alias("days_since_purchase"),
        F.col("frequency").alias("lifetime_purchases"), F.col("monetary").alias("lifetime_spend"),
        _risk_band(F.col("r")).alias("churn_risk_category"),
    )


def rule_churn_score(fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule-based 0-100 churn score from recency, distinct sales and spend.

    ``0.5 a + 0.3 b + 0.2 c`` with ``a = (r - 30) x 2``, ``b = (10 - f) x 5`` and
    ``c = round((1000 - m) / 10)``, each limited to 0..100, a NULL input giving 0.
    """
    s = _known(customer_purchase_summary(fact), customers)
    r = F.datediff(as_date(as_of), F.col("last_purchase_date"))
    s = s.withColumn("recency_days", r.cast("int"))

    def clamp100(x):
        return F.coalesce(F.least(F.greatest(x, F.lit(0)), F.lit(100)), F.lit(0))

    a = clamp100((F.col("recency_days") - 30) * 2)
    b = clamp100((F.lit(10) - F.col("frequency")) * 5)
    c = clamp100(F.round((F.lit(1000) - F.col("monetary")) / 10, 0))
    score = F.round((_dec(a) * 5 + _dec(b) * 3 + _dec(c) * 2) / 10, 0).cast("int")
    return s.select(
        "customer_id", "recency_days", F.col("frequency").alias("frequency_purchases"),
        F.col("monetary").alias("monetary_value"), score.alias("churn_score"),
    )


# ----------------------------------------------------------------- inventory

def _turnover_base(fact: DataFrame, products: DataFrame) -> DataFrame:
    dim = small_dimension(products.select("product_id", "category", "subcategory"))
    q = F.col("quantity")
    return _sales(fact).join(dim, "product_id", "inner").groupBy("category", "subcategory").agg(
        F.countDistinct("product_id").alias("product_count"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.countDistinct("sale_id").alias("transaction_count"),
        F.sum("cost_amount").alias("cogs"),
        F.avg(F.when(q != 0, F.try_divide(F.col("cost_amount").cast("double"), q.cast("double")))).alias("avg_unit_cost"),
        F.sum("net_amount").alias("total_revenue"),
        F.avg(F.when(q != 0, F.try_divide(F.col("net_amount"), q.cast("decimal(10,0)")))).alias("_asp"),
        F.sum("margin_amount").alias("total_profit"),
    )


def inventory_turnover_analysis(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and subcategory: products sold, units, cost of goods, turnover,
    days of inventory, revenue, unit prices and margin.

    With no stock data, average inventory cost is cost of goods per product sold,
    so turnover equals the product count; it is NULL when cost of goods is 0.
    """
    b = _turnover_base(fact, products)
    cogs_nonzero = F.col("cogs") != 0
    ratio = F.when(cogs_nonzero, F.col("product_count").cast("double"))
    return b.select(
        "category", "subcategory", "product_count", "total_units_sold", "transaction_count",
        F.col("cogs").alias("total_cost_of_goods_sold"),
        "avg_unit_cost",
        F.try_divide(F.col("cogs").cast("double"), F.col("product_count").cast("double")).alias("avg_inventory_cost"),
        ratio.alias("inventory_turnover_ratio"),
        F.when(cogs_nonzero, F.round(_dec(F.lit(365)) / F.col("product_count"), 0)).cast("int").alias("days_inventory_outstanding"),
        "total_revenue",
        F.round(F.col("_asp"), 2).cast("double").alias("avg_selling_price_per_unit"),
        "total_profit",
        margin_pct("total_profit", "total_revenue").alias("profit_margin_pct"),
    )


def inventory_turnover_basic(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold, units, average inventory value and unrounded turnover per category."""
    b = _turnover_base(fact, products)
    return b.select(
        "category", "subcategory", "product_count", "total_units_sold",
        F.try_divide(F.col("cogs").cast("double"), F.col("product_count").cast("double")).alias("avg_inventory_value"),
        F.when(F.col("cogs") != 0, F.col("product_count").cast("double")).alias("turnover_ratio"),
    )


# -------------------------------------------------------------------- stores

def store_performance_ranking(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: distinct sales, revenue, profit, margin, distinct customers, units,
    ticket size, rank in region and overall (raw text, anonymous sales counted)."""
    agg = _sales(fact).groupBy("store_id").agg(
        F.countDistinct("sale_id").alias("transaction_count"),
        F.sum("net_amount").alias("total_revenue"),
        F.sum("margin_amount").alias("total_profit"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("long").alias("units_sold"),
    )
    dim = small_dimension(stores.select("store_id", "store_name", "region", "country", "store_type"))
    j = agg.join(dim, "store_id", "inner")
    by_rev = [F.col("total_revenue").desc(), F.col("store_id").asc()]
    return j.select(
        "store_id", "store_name", "region", "country", "store_type", "transaction_count",
        "total_revenue", "total_profit",
        margin_pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        "unique_customers", "units_sold",
        round_ratio("total_revenue", "transaction_count").alias("avg_transaction_value"),
        F.row_number().over(Window.partitionBy("region").orderBy(*by_rev)).cast("int").alias("rank_in_region"),
        F.row_number().over(Window.orderBy(*by_rev)).cast("int").alias("rank_overall"),
    )


def store_ranking_basic(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """``store_performance_ranking`` without type and overall rank."""
    return store_performance_ranking(fact, stores).select(
        "store_id", "store_name", "region", "country",
        F.col("transaction_count").alias("sales_count"),
        "total_revenue", "total_profit", "profit_margin_pct", "unique_customers", "units_sold",
        "avg_transaction_value", "rank_in_region",
    )


# --------------------------------------------------------------- daily star

def _daily_star(fact: DataFrame, stores: DataFrame, products: DataFrame, distinct_counts: bool) -> DataFrame:
    """Totals by day, store, category and customer first, so that distinct counts, which
    multiply their input, get few rows."""
    sdim = small_dimension(stores.select("store_id", "region", "country"))
    pdim = small_dimension(products.select("product_id", "category"))
    customer = ["customer_id"] if distinct_counts else []
    sums = {"total_units_sold": "quantity", "total_sales_revenue": "net_amount", "total_cost": "cost_amount", "total_profit": "margin_amount"}
    first = _sales(fact).join(pdim, "product_id", "inner").groupBy("sale_date", "store_id", "category", *customer).agg(
        F.count(F.lit(1)).alias("transaction_count"), *[F.sum(c).alias(name) for name, c in sums.items()])
    distinct = [F.countDistinct("customer_id").alias("unique_customers"), F.countDistinct("store_id").alias("stores_active")]
    g = first.join(sdim, "store_id", "inner").groupBy("sale_date", "region", "country", "category").agg(
        *[F.sum(c).alias(c) for c in ("transaction_count", *sums)], *(distinct if distinct_counts else []))
    g = g.select(*[F.col(c).cast("decimal(20,2)").alias(c) if c.startswith("total_") and c != "total_units_sold" else F.col(c) for c in g.columns])
    cols = [
        "sale_date", "region", "country", "category", "transaction_count", "total_units_sold",
        "total_sales_revenue", "total_cost", "total_profit",
        margin_pct("total_profit", "total_sales_revenue").alias("profit_margin_pct"),
    ]
    if distinct_counts:
        cols += ["unique_customers", "stores_active"]
    return g.select(*cols)


def daily_sales_summary(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Day x region x country x category totals with distinct customers and active stores."""
    return _daily_star(fact, stores, products, True)


def sales_daily(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Day x region x country x category totals and margin, without distinct counts."""
    return _daily_star(fact, stores, products, False)


# ------------------------------------------------------------- reference SQL

_NON_RETURN = "is_return = false"

YOY_SALES_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         sum(net_amount) AS monthly_revenue, count(*) AS transaction_count,
         CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM fact_sales WHERE {_NON_RETURN} GROUP BY 1, 2),
p AS (SELECT *, lag(monthly_revenue) OVER (PARTITION BY month ORDER BY year) AS prev_year_revenue FROM m)
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, monthly_revenue, prev_year_revenue,
       {money_ratio('monthly_revenue - prev_year_revenue', 'prev_year_revenue', 2, 100)} AS yoy_growth_pct,
       transaction_count, units_sold
FROM p
"""

_CUSTOMER_SUMMARY_SQL = f"""
  SELECT f.customer_id, c.loyalty_member, max(sale_date) AS last_purchase_date, min(sale_date) AS first_purchase_date,
         count(DISTINCT sale_id) AS frequency, sum(net_amount) AS monetary,
         DATE '{DEFAULT_AS_OF}' - max(sale_date) AS r
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE f.{_NON_RETURN} GROUP BY f.customer_id, c.loyalty_member
"""

RFM_SEGMENTS_SQL = f"""
WITH s AS ({_CUSTOMER_SUMMARY_SQL}),
sc AS (
  SELECT *,
    CAST(CASE WHEN r IS NULL THEN 1 ELSE least(5, greatest(1, {rint('500 - r', '100')})) END AS INTEGER) AS recency_score,
    CAST(least(5, {rint('frequency', '50')}) AS INTEGER) AS frequency_score,
    CAST(least(5, {rint(cents('monetary'), '100000')}) AS INTEGER) AS monetary_score
  FROM s)
SELECT customer_id, loyalty_member, CAST(r AS INTEGER) AS recency_days, frequency AS frequency_purchases,
       monetary AS monetary_value, recency_score, frequency_score, monetary_score,
       {rdiv('least(15, recency_score + frequency_score + monetary_score)', '3', 1)} AS rfm_combined_score,
       CASE WHEN recency_score + frequency_score + monetary_score >= 12 THEN 'VIP (Champions)'
            WHEN recency_score + frequency_score + monetary_score >= 9 THEN 'Core (Regular)'
            WHEN recency_score + frequency_score + monetary_score >= 6 THEN 'Developing'
            ELSE 'At-Risk' END AS customer_segment
FROM sc
"""

RFM_SCORES_BASIC_SQL = f"""
WITH s AS ({_CUSTOMER_SUMMARY_SQL})
SELECT customer_id, loyalty_member, CAST(r AS INTEGER) AS recency_days, frequency AS frequency_purchases,
       monetary AS monetary_value,
       CAST({rint('450 - r', '90')} AS INTEGER) AS recency_score,
       CAST(least(5, {rint('frequency', '10')}) AS INTEGER) AS frequency_score,
       CAST(least(5, {rint(cents('monetary'), '50000')}) AS INTEGER) AS monetary_score
FROM s
"""

_RISK_CASE = """CASE WHEN r > 90 THEN 'High Risk (>90 days)' WHEN r > 60 THEN 'Medium Risk (60-90 days)'
            WHEN r > 30 THEN 'Low Risk (30-60 days)' ELSE 'Active' END"""

CHURN_RISK_DETECTION_SQL = f"""
WITH s AS ({_CUSTOMER_SUMMARY_SQL})
SELECT customer_id, loyalty_member, last_purchase_date, CAST(r AS INTEGER) AS days_since_purchase,
       frequency AS lifetime_purchases, monetary AS lifetime_spend, first_purchase_date,
       {_RISK_CASE} AS churn_risk_category,
       CAST(least(100, greatest(0, {rint('(r - 30) * 100', '180')})) AS INTEGER) AS churn_risk_score,
       CAST(last_purchase_date - first_purchase_date AS INTEGER) AS days_as_customer,
       {rdiv('frequency * 30', 'last_purchase_date - first_purchase_date', 2)} AS purchases_per_month,
       {rdiv(cents('monetary'), 'frequency * 100', 2)} AS avg_order_value
FROM s WHERE r >= 30
"""

CHURN_RISK_BASIC_SQL = f"""
WITH s AS (
  SELECT customer_id, max(sale_date) AS last_purchase_date, count(DISTINCT sale_id) AS lifetime_purchases,
         sum(net_amount) AS lifetime_spend, DATE '{DEFAULT_AS_OF}' - max(sale_date) AS r
  FROM fact_sales WHERE {_NON_RETURN} GROUP BY customer_id)
SELECT customer_id, last_purchase_date, CAST(r AS INTEGER) AS days_since_purchase, lifetime_purchases,
       lifetime_spend, {_RISK_CASE} AS churn_risk_category
FROM s WHERE r >= 30
"""

RULE_CHURN_SCORE_SQL = f"""
WITH s AS ({_CUSTOMER_SUMMARY_SQL}),
p AS (
  SELECT *,
    coalesce(least(100, greatest(0, (r - 30) * 2)), 0) AS a,
    coalesce(least(100, greatest(0, (10 - frequency) * 5)), 0) AS b,
    coalesce(least(100, greatest(0, {rint('100000 - ' + cents('monetary'), '1000')})), 0) AS c
  FROM s)
SELECT customer_id, CAST(r AS INTEGER) AS recency_days, frequency AS frequency_purchases, monetary AS monetary_value,
       CAST({rint('5 * a + 3 * b + 2 * c', '10')} AS INTEGER) AS churn_score
FROM p
"""

_TURNOVER_BASE_SQL = f"""
  SELECT p.category, p.subcategory, count(DISTINCT f.product_id) AS product_count,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(DISTINCT sale_id) AS transaction_count,
         sum(cost_amount) AS cogs,
         avg(CASE WHEN quantity <> 0 THEN CAST(cost_amount AS DOUBLE) / quantity END) AS avg_unit_cost,
         sum(net_amount) AS total_revenue,
         avg(CASE WHEN quantity <> 0 THEN CAST(net_amount AS DOUBLE) / quantity END) AS asp,
         sum(margin_amount) AS total_profit
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.{_NON_RETURN} GROUP BY p.category, p.subcategory
"""

INVENTORY_TURNOVER_ANALYSIS_SQL = f"""
WITH b AS ({_TURNOVER_BASE_SQL})
SELECT category, subcategory, product_count, total_units_sold, transaction_count,
       cogs AS total_cost_of_goods_sold, avg_unit_cost,
       CAST(cogs AS DOUBLE) / product_count AS avg_inventory_cost,
       CASE WHEN cogs <> 0 THEN CAST(product_count AS DOUBLE) END AS inventory_turnover_ratio,
       CASE WHEN cogs <> 0 THEN CAST({rint('365', 'product_count')} AS INTEGER) END AS days_inventory_outstanding,
       total_revenue, round(asp, 2) AS avg_selling_price_per_unit, total_profit,
       {money_ratio('total_profit', 'total_revenue', 2, 100)} AS profit_margin_pct
FROM b
"""

INVENTORY_TURNOVER_BASIC_SQL = f"""
WITH b AS ({_TURNOVER_BASE_SQL})
SELECT category, subcategory, product_count, total_units_sold,
       CAST(cogs AS DOUBLE) / product_count AS avg_inventory_value,
       CASE WHEN cogs <> 0 THEN CAST(product_count AS DOUBLE) END AS turnover_ratio
FROM b
"""

STORE_PERFORMANCE_RANKING_SQL = f"""
WITH a AS (
  SELECT s.store_id, s.store_name, s.region, s.country, s.store_type,
         count(DISTINCT sale_id) AS transaction_count, sum(net_amount) AS total_revenue,
         sum(margin_amount) AS total_profit, count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.{_NON_RETURN}
  GROUP BY s.store_id, s.store_name, s.region, s.country, s.store_type)
SELECT store_id, store_name, region, country, store_type, transaction_count, total_revenue, total_profit,
       {money_ratio('total_profit', 'total_revenue', 2, 100)} AS profit_margin_pct,
       unique_customers, units_sold,
       {per_count('total_revenue', 'transaction_count')} AS avg_transaction_value,
       CAST(row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, store_id) AS INTEGER) AS rank_in_region,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, store_id) AS INTEGER) AS rank_overall
FROM a
"""

STORE_RANKING_BASIC_SQL = f"""
SELECT store_id, store_name, region, country, transaction_count AS sales_count, total_revenue, total_profit,
       profit_margin_pct, unique_customers, units_sold, avg_transaction_value, rank_in_region
FROM ({STORE_PERFORMANCE_RANKING_SQL})
"""

DAILY_SALES_SUMMARY_SQL = f"""
SELECT f.sale_date, s.region, s.country, p.category, count(*) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, sum(net_amount) AS total_sales_revenue,
       sum(cost_amount) AS total_cost, sum(margin_amount) AS total_profit,
       {money_ratio('sum(margin_amount)', 'sum(net_amount)', 2, 100)} AS profit_margin_pct,
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.store_id) AS stores_active
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id
WHERE f.{_NON_RETURN}
GROUP BY f.sale_date, s.region, s.country, p.category
"""

SALES_DAILY_SQL = f"""
SELECT f.sale_date, s.region, s.country, p.category, count(*) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, sum(net_amount) AS total_sales_revenue,
       sum(cost_amount) AS total_cost, sum(margin_amount) AS total_profit,
       {money_ratio('sum(margin_amount)', 'sum(net_amount)', 2, 100)} AS profit_margin_pct
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id
WHERE f.{_NON_RETURN}
GROUP BY f.sale_date, s.region, s.country, p.category
"""
