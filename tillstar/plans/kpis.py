"""Reports and KPIs built on the raw tables, the cleaned tables and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF, as_date, iso_week_start, month_start
from tillstar.functions.numeric import fraction, margin_pct, round_ratio
from tillstar.functions.sqltext import cents, money_ratio, rdiv
from tillstar.operators.cleaning import CLEAN_SALES_SQL
from tillstar.operators.dims import small_dimension
from tillstar.operators.history import SCD2_APPLY_PRODUCTS_SQL, scd2_point_in_time_join
from tillstar.plans import marts, views

# Inventory movers: turnover above FAST_TURNOVER is fast, below SLOW_TURNOVER slow.
FAST_TURNOVER = 10
SLOW_TURNOVER = 2

# Outreach list sizes.
CHAMPIONS_LIST = 50
HIGH_RISK_LIST = 100

# Days without a purchase after which a buyer counts as churned, or at risk.
CHURN_DAYS = 90
AT_RISK_DAYS = 180


def _sales(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_return") == F.lit(False))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row of ``left`` through a constant key."""
    return left.withColumn("_k", F.lit(1)).join(F.broadcast(right.withColumn("_k", F.lit(1))), "_k").drop("_k")


def price_realization(sales: DataFrame, history: DataFrame) -> DataFrame:
    """How much of list price is realised: per product category and month, actual
    gross against gross at the list price valid on each sale date.

    Cleaned purchase lines are matched to the product version valid on their
    sale date (a broadcast range join on the history), so a price change in
    the middle of a month is priced correctly on each side of it. Lines
    without quantity, gross, a valid version or a positive list price are left
    out.
    """
    lines = scd2_point_in_time_join(
        sales.filter(~F.col("is_return") & F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()),
        history, carry=["quantity", "total_amount"],
    ).filter(F.col("list_price") > 0)
    g = lines.groupBy("category", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount").alias("actual_gross"),
        F.sum(F.col("quantity") * F.col("list_price")).cast("decimal(20,2)").alias("list_gross"),
    )
    return g.select(
        "category", "month", "lines", "units", "actual_gross", "list_gross",
        round_ratio("actual_gross", "list_gross", 2, 100).alias("realization_pct"),
    )


# Days before a store's closing date that its final performance is measured over.
CLOSURE_WINDOW_DAYS = 90


def store_closure_impact(sales: DataFrame, stores: DataFrame, window_days: int = CLOSURE_WINDOW_DAYS) -> DataFrame:
    """Closed stores: revenue in the days before closing against same-region peers.

    For every store with a closing date: revenue and purchase lines in the
    ``window_days`` before it closed, the mean revenue of the other stores of
    its region that sold in the same window, the ratio of the two (percent,
    two places) and the lines dated after closing. Lines are summed per store
    and day first, so the joins copy day totals, not lines.
    """
    closed = small_dimension(stores.filter(F.col("closing_date").isNotNull()).select(
        F.col("store_id").alias("closed_store_id"), F.col("region").alias("closed_region"), "closing_date"))
    regions = small_dimension(stores.select("store_id", "region"))
    days = sales.filter(~F.col("is_return")).groupBy("store_id", "sale_date").agg(
        F.sum("net_amount").alias("net_amount"), F.count(F.lit(1)).alias("lines"))
    s = days.join(regions, "store_id", "inner")
    in_window = s.region.eqNullSafe(closed.closed_region) & F.col("sale_date").between(
        F.date_sub("closing_date", window_days), F.date_sub("closing_date", 1))
    per = s.join(closed, in_window, "inner").groupBy("closed_store_id", "store_id").agg(
        F.sum("net_amount").alias("_rev"), F.sum("lines").alias("_lines"))
    own = per.filter(F.col("store_id") == F.col("closed_store_id")).select(
        "closed_store_id", F.col("_rev").alias("revenue_before"), F.col("_lines").alias("lines_before"))
    peers = per.filter(F.col("store_id") != F.col("closed_store_id")).groupBy("closed_store_id").agg(
        F.count(F.lit(1)).alias("peer_stores"),
        F.try_divide(F.sum("_rev").cast("decimal(24,2)"), F.count(F.lit(1)).cast("decimal(20,0)")).alias("_peer"))
    after = s.join(closed, (F.col("store_id") == F.col("closed_store_id")) & (F.col("sale_date") > F.col("closing_date")),
                   "inner").groupBy("closed_store_id").agg(F.sum("lines").alias("lines_after_closing"))
    j = closed.join(own, "closed_store_id", "left").join(peers, "closed_store_id", "left").join(after, "closed_store_id", "left")
    return j.select(
        F.col("closed_store_id").alias("store_id"), F.col("closed_region").alias("region"), "closing_date",
        F.coalesce("revenue_before", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue_before"),
        F.coalesce("lines_before", F.lit(0)).cast("long").alias("lines_before"),
        F.coalesce("peer_stores", F.lit(0)).cast("long").alias("peer_stores"),
        F.col("_peer").cast("double").alias("peer_avg_revenue"),
        F.round(F.try_divide(F.coalesce("revenue_before", F.lit(0)).cast("decimal(24,2)") * 100, F.col("_peer")), 2)
        .cast("double").alias("revenue_vs_peers_pct"),
        F.coalesce("lines_after_closing", F.lit(0)).cast("long").alias("lines_after_closing"),
    )


# Payment methods a till should send, upper-cased.
PAYMENT_METHODS = ("CASH", "CREDIT CARD", "DEBIT CARD", "MOBILE PAY")


def payment_method_mix(fact: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """Monthly revenue and lines per normalised payment method, with each one's revenue share.

    Values are trimmed and upper-cased; anything else becomes ``OTHER`` and a
    missing value ``UNKNOWN``, so case and blank variants of one method count
    together while unexpected values stay visible.
    """
    norm = F.upper(F.trim(F.col("payment_method")))
    method = F.when(F.col("payment_method").isNull(), "UNKNOWN").when(norm.isin(*methods), norm).otherwise("OTHER")
    g = fact.filter((F.col("is_return") == F.lit(False)) & F.col("sale_date").isNotNull()).groupBy(
        month_start("sale_date").alias("month"), method.alias("payment_method")).agg(
        F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    # One row per month and method: a month's window holds at most six rows.
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return g.select(
        "month", "payment_method", "revenue", "lines",
        F.try_divide(F.col("revenue").cast("decimal(24,2)"), total.cast("decimal(24,2)")).cast("double").alias("revenue_share"),
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Net revenue and line count per month over all lines, returns included."""
    return fact.groupBy(month_start("sale_date").alias("month")).agg(
        F.sum("net_amount").alias("monthly_revenue"), F.count(F.lit(1)).alias("transaction_count"),
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue over all lines (a top-k report)."""
    agg = fact.groupBy("product_id").agg(
        F.sum("net_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("margin_amount").alias("_profit"),
    )
    dim = small_dimension(products.select("product_id", "product_name", "category"))
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    top = agg.join(dim, "product_id", "inner").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id", "product_name", "category", "total_revenue", "units_sold",
        round_ratio("_profit", "total_revenue", 3).alias("margin_pct"),
    )


def customer_activity_status(customers: DataFrame, fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer with spend, distinct purchase days, last purchase and Active/Churned."""
    agg = fact.groupBy("customer_id").agg(
        F.sum("net_amount").alias("lifetime_spend"),
        F.countDistinct("sale_date").alias("purchase_days"),
        F.max("sale_date").alias("last_purchase_date"),
    )
    j = customers.select("customer_id", "status").join(agg, "customer_id", "left")
    cutoff = F.date_sub(as_date(as_of), CHURN_DAYS)
    return j.select(
        "customer_id", "status", "lifetime_spend",
        F.coalesce(F.col("purchase_days"), F.lit(0)).cast("long").alias("purchase_days"),
        "last_purchase_date",
        F.when(F.col("last_purchase_date") < cutoff, "Churned").otherwise("Active").alias("customer_status"),
    )


def region_store_type_sales(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores, revenue, mean line value and lines per region and store type, returns included."""
    per_store = fact.groupBy("store_id").agg(F.sum("net_amount").alias("r"), F.count(F.lit(1)).alias("n"))
    dim = small_dimension(stores.select("store_id", "region", "store_type"))
    g = per_store.join(dim, "store_id", "inner").groupBy("region", "store_type").agg(
        F.countDistinct("store_id").alias("num_stores"),
        F.sum("r").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("n").alias("transaction_count"),
    )
    return g.select(
        "region", "store_type", "num_stores", "total_revenue",
        F.try_divide(F.col("total_revenue").cast("decimal(24,2)"), F.col("transaction_count").cast("decimal(20,0)"))
        .cast("double").alias("avg_transaction"),
        "transaction_count",
    )


def store_revenue_in_range(sales: DataFrame, start=None, end=None) -> DataFrame:
    """Net revenue per store of cleaned lines dated in ``[start, end]``, returns included.

    On a fact stored partitioned by ``sale_date`` the range filter prunes
    partitions at planning time, so only the matching days are read.
    """
    s = sales
    if start is not None:
        s = s.filter(F.col("sale_date") >= as_date(start))
    if end is not None:
        s = s.filter(F.col("sale_date") <= as_date(end))
    return s.groupBy("store_id").agg(F.sum("net_amount").alias("revenue"))


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Monthly revenue, cost of goods, gross margin, discount rate, return rate and ticket."""
    sale = F.col("is_return") == F.lit(False)
    ret = F.col("is_return") == F.lit(True)
    g = fact.groupBy(month_start("sale_date").alias("month")).agg(
        F.sum(F.when(sale, F.col("net_amount"))).alias("revenue"),
        F.sum(F.when(sale, F.col("cost_amount"))).alias("cogs"),
        F.sum("discount_amount").alias("_disc"),
        F.sum("total_amount").alias("_gross"),
        F.count_if(ret).alias("_returns"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct(F.when(sale, F.col("sale_id"))).alias("_tickets"),
    )

    def dratio(a, b):
        return F.try_divide(a.cast("decimal(24,2)"), b.cast("decimal(24,2)")).cast("double")

    return g.select(
        "month", "revenue", "cogs",
        dratio(F.col("revenue") - F.col("cogs"), F.col("revenue")).alias("gross_margin"),
        dratio(F.col("_disc"), F.col("_gross")).alias("discount_rate"),
        fraction("_returns", "_rows").alias("return_rate"),
        dratio(F.col("revenue"), F.col("_tickets")).alias("avg_ticket"),
    )


def store_space_productivity(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct sales and revenue per square metre, per store."""
    agg = _sales(fact).groupBy("store_id").agg(
        F.countDistinct("sale_id").alias("transactions"), F.sum("net_amount").alias("revenue"),
    )
    dim = small_dimension(stores.select("store_id", "square_meters"))
    j = agg.join(dim, "store_id", "inner")
    sqm = F.when(F.col("square_meters") != 0, F.col("square_meters"))
    return j.select(
        "store_id", "square_meters", "transactions", "revenue",
        F.try_divide(F.col("revenue").cast("decimal(24,2)"), sqm.cast("decimal(20,0)")).cast("double").alias("revenue_per_sqm"),
        fraction(F.col("transactions"), sqm).alias("transactions_per_sqm"),
    )


def category_season_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and share of total margin by product category and season."""
    dim = small_dimension(products.select("product_id", "category", "season"))
    g = _sales(fact).join(dim, "product_id", "inner").groupBy("category", "season").agg(
        F.sum("net_amount").alias("revenue"), F.sum("quantity").cast("long").alias("units"),
        F.sum("margin_amount").alias("profit"),
    )
    # One row per category and season: a small, dimension-bounded window.
    total = F.sum("profit").over(Window.partitionBy())
    return g.select(
        "category", "season", "revenue", "units", "profit",
        F.try_divide(F.col("profit").cast("decimal(24,2)"), total.cast("decimal(24,2)")).cast("double").alias("margin_share"),
    )


def discount_response(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units against discount percent per category, with each category's least-squares slope.

    The slope comes from the per-discount totals, so the fact is read once.
    """
    dim = small_dimension(products.select("product_id", "category"))
    j = _sales(fact).join(dim, "product_id", "inner")
    cells = j.groupBy("category", "discount_pct").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.avg(F.col("quantity").cast("double")).alias("avg_units"),
        F.count("quantity").alias("n"),
    )
    category = Window.partitionBy("category")
    used = F.col("discount_pct").isNotNull() & (F.col("n") > 0)
    cells = cells.withColumn("x", F.when(used, F.col("discount_pct").cast("double")))
    lines = F.sum(F.when(used, F.col("n"))).over(category)
    off_x = F.col("x") - F.sum(F.col("x") * F.col("n")).over(category) / lines
    off_y = F.col("avg_units") - F.sum(F.when(used, F.col("units_sold"))).over(category) / lines
    cells = cells.withColumn("off_x", off_x).withColumn("off_y", off_y)
    slope = F.sum(F.expr("n * off_x * off_y")).over(category) / F.sum(F.expr("n * off_x * off_x")).over(category)
    varies = F.max("x").over(category) > F.min("x").over(category)
    return cells.select("category", "discount_pct", "transaction_count", "units_sold", "avg_units", F.when(varies, slope).alias("slope"))


def customer_kpis(customers: DataFrame, fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loyalty, repeat-purchase, churn (90 days) and at-risk (180 days) rates."""
    base = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("loyalty_member")).alias("_loyal"),
    )
    per = _sales(fact).groupBy("customer_id").agg(
        F.countDistinct("sale_id").alias("_n"), F.max("sale_date").alias("_last"),
    ).join(customers.select("customer_id"), "customer_id", "left_semi")
    silent = F.datediff(as_date(as_of), F.col("_last"))
    buyers = per.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_n") >= 2).alias("_repeat"),
        F.count_if(silent > CHURN_DAYS).alias("_churned"),
        F.count_if(silent > AT_RISK_DAYS).alias("_at_risk"),
    )
    j = _one_row_join(base, buyers)
    return j.select(
        "customers", fraction("_loyal", "customers").alias("loyalty_rate"), "buyers",
        fraction("_repeat", "buyers").alias("repeat_rate"),
        fraction("_churned", "buyers").alias("churn_rate"),
        fraction("_at_risk", "buyers").alias("at_risk_rate"),
    )


def inventory_movers(turnover: DataFrame) -> DataFrame:
    """Categories turning over fast (above 10) or slow (below 2)."""
    r = F.col("inventory_turnover_ratio")
    return turnover.filter((r > FAST_TURNOVER) | (r < SLOW_TURNOVER)).select(
        F.when(r > FAST_TURNOVER, "Fast").otherwise("Slow").alias("mover"),
        "category", "subcategory", "inventory_turnover_ratio", "days_inventory_outstanding", "total_revenue",
    )


def outreach_lists(rfm: DataFrame, risk: DataFrame, champions: int = CHAMPIONS_LIST, high_risk: int = HIGH_RISK_LIST) -> DataFrame:
    """Top champions by combined score and the high-risk customers with most spend."""
    c_order = [F.col("rfm_combined_score").desc(), F.col("monetary_value").desc(), F.col("customer_id").asc()]
    c = rfm.filter(F.col("customer_segment") == views.RFM_LABELS[0]).orderBy(*c_order).limit(champions)
    c = c.select(
        F.lit("champions").alias("list"),
        F.row_number().over(Window.orderBy(*c_order)).cast("int").alias("position"),
        "customer_id", F.col("monetary_value").alias("spend"), F.col("rfm_combined_score").cast("double").alias("score"),
    )
    h_order = [F.col("lifetime_spend").desc(), F.col("customer_id").asc()]
    h = risk.filter(F.col("churn_risk_category") == views.RISK_LABELS[0]).orderBy(*h_order).limit(high_risk)
    h = h.select(
        F.lit("high_risk").alias("list"),
        F.row_number().over(Window.orderBy(*h_order)).cast("int").alias("position"),
        "customer_id", F.col("lifetime_spend").alias("spend"), F.col("churn_risk_score").cast("double").alias("score"),
    )
    return c.unionByName(h)


def churn_risk_by_loyalty(risk: DataFrame) -> DataFrame:
    """Customers and mean spend per churn-risk band and loyalty membership."""
    return risk.groupBy("churn_risk_category", "loyalty_member").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.try_divide(F.sum("lifetime_spend").cast("decimal(24,2)"), F.count("lifetime_spend").cast("decimal(20,0)"))
        .cast("double").alias("avg_spend"),
    )


def customer_tenure_value(fact: DataFrame) -> DataFrame:
    """Per customer id of non-return lines: distinct sales, value, ticket, first/last and span."""
    return _sales(fact).groupBy("customer_id").agg(
        F.countDistinct("sale_id").alias("purchase_count"),
        F.sum("net_amount").alias("lifetime_value"),
        F.try_divide(F.sum("net_amount").cast("decimal(24,2)"), F.count("net_amount").cast("decimal(20,0)"))
        .cast("double").alias("avg_transaction_value"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
    ).withColumn("days_as_customer", F.datediff("last_purchase", "first_purchase"))


def executive_scorecard(sales: DataFrame, at_risk_customers: DataFrame) -> DataFrame:
    """Monthly revenue, margin and transactions against the previous calendar month.

    ``at_risk_customers`` is a one-row frame with the at-risk customer count,
    attached to every month. Months are few, so the ordered window is small.
    """
    m = sales.filter(~F.col("is_return")).groupBy(month_start("sale_date").alias("month")).agg(
        F.sum("net_amount").alias("revenue"), F.sum("margin_amount").alias("_profit"),
        F.count(F.lit(1)).alias("transactions"),
    )
    w = Window.orderBy("month")
    prev_is_adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    m = m.select(
        "*",
        F.when(prev_is_adjacent, F.lag("revenue").over(w)).alias("prev_revenue"),
        F.when(prev_is_adjacent, F.lag("transactions").over(w)).alias("prev_transactions"),
    )
    j = _one_row_join(m, at_risk_customers)
    return j.select(
        "month", "revenue", margin_pct("_profit", "revenue").alias("profit_margin_pct"), "transactions",
        "prev_revenue", "prev_transactions",
        round_ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 2, 100).alias("revenue_change_pct"),
        "at_risk_customers",
    )


def period_and_weekday_sales(daily: DataFrame) -> DataFrame:
    """The daily mart rolled up by ISO week, by month and by day of week."""
    def roll(grain: str, period):
        return daily.groupBy(F.lit(grain).alias("grain"), period.alias("period")).agg(
            F.sum("daily_revenue").cast("decimal(20,2)").alias("revenue"), F.sum("daily_units").alias("units"),
            F.sum("daily_profit").cast("decimal(20,2)").alias("profit"), F.sum("transaction_count").alias("transactions"),
            F.count(F.lit(1)).alias("days"),
        )

    u = (
        roll("week", F.date_format(iso_week_start("sale_date"), "yyyy-MM-dd"))
        .unionByName(roll("month", F.date_format("sale_date", "yyyy-MM")))
        .unionByName(roll("weekday", F.col("day_of_week").cast("string")))
    )
    return u.select(
        "grain", "period", "revenue", F.col("units").cast("long").alias("units"), "profit", "transactions", "days",
        F.try_divide(F.col("revenue").cast("decimal(24,2)"), F.col("days").cast("decimal(20,0)")).cast("double").alias("avg_daily_revenue"),
    )


def customer_segment_mix(clv: DataFrame) -> DataFrame:
    """Customers and lifetime revenue per value segment and membership, with revenue share."""
    g = clv.groupBy("customer_segment", "loyalty_member").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_value").cast("decimal(20,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return g.select(
        "customer_segment", "loyalty_member", "customers", "revenue",
        F.try_divide(F.col("revenue").cast("decimal(24,2)"), total.cast("decimal(24,2)")).cast("double").alias("revenue_share"),
    )


def top_bottom_n(entities: dict[str, tuple[DataFrame, str, str]], n: int = 10) -> DataFrame:
    """Best and worst ``n`` rows per entity by revenue; ties to the smaller id.

    ``entities`` maps an entity name to (frame, id column, revenue column).
    Each list is an ordered limit, planned as a distributed top-k.
    """
    out = None
    for entity, (df, id_col, rev_col) in entities.items():
        for direction, rev_order in (("top", F.col(rev_col).desc()), ("bottom", F.col(rev_col).asc())):
            order = [rev_order, F.col(id_col).asc()]
            part = df.select(F.col(id_col), F.col(rev_col)).orderBy(*order).limit(n).select(
                F.lit(entity).alias("entity"), F.lit(direction).alias("direction"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                F.col(id_col).alias("entity_id"), F.col(rev_col).alias("revenue"),
            )
            out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- reference SQL

MONTHLY_SALES_TREND_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(net_amount) AS monthly_revenue,
       count(*) AS transaction_count
FROM fact_sales GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
WITH a AS (
  SELECT f.product_id, p.product_name, p.category, sum(net_amount) AS total_revenue, count(*) AS units_sold,
         sum(margin_amount) AS profit
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY f.product_id, p.product_name, p.category)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, category, total_revenue, units_sold,
       {money_ratio('profit', 'total_revenue', 3)} AS margin_pct
FROM a ORDER BY total_revenue DESC, product_id LIMIT 10
"""

CUSTOMER_ACTIVITY_STATUS_SQL = f"""
SELECT c.customer_id, c.status, sum(f.net_amount) AS lifetime_spend,
       count(DISTINCT f.sale_date) AS purchase_days, max(f.sale_date) AS last_purchase_date,
       CASE WHEN max(f.sale_date) < DATE '{DEFAULT_AS_OF}' - INTERVAL 90 DAY THEN 'Churned' ELSE 'Active' END AS customer_status
FROM dim_customer c LEFT JOIN fact_sales f ON c.customer_id = f.customer_id
GROUP BY c.customer_id, c.status
"""

REGION_STORE_TYPE_SALES_SQL = """
SELECT s.region, s.store_type, count(DISTINCT f.store_id) AS num_stores, sum(net_amount) AS total_revenue,
       avg(net_amount) AS avg_transaction, count(*) AS transaction_count
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.region, s.store_type
"""

# The benchmark form: January 2025.
STORE_REVENUE_IN_RANGE_SQL = f"""
SELECT store_id, sum(net_amount) AS revenue FROM ({CLEAN_SALES_SQL})
WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY store_id
"""

SALES_KPIS_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sum(net_amount) FILTER (WHERE is_return = false) AS revenue,
         sum(cost_amount) FILTER (WHERE is_return = false) AS cogs,
         sum(discount_amount) AS disc, sum(total_amount) AS gross,
         count(*) FILTER (WHERE is_return = true) AS returns, count(*) AS n,
         count(DISTINCT sale_id) FILTER (WHERE is_return = false) AS tickets
  FROM fact_sales GROUP BY 1)
SELECT month, revenue, cogs,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_rate,
       CAST(returns AS DOUBLE) / n AS return_rate,
       CASE WHEN tickets <> 0 THEN CAST(revenue AS DOUBLE) / tickets END AS avg_ticket
FROM g
"""

STORE_SPACE_PRODUCTIVITY_SQL = """
SELECT f.store_id, s.square_meters, count(DISTINCT sale_id) AS transactions, sum(net_amount) AS revenue,
       CASE WHEN s.square_meters <> 0 THEN CAST(sum(net_amount) AS DOUBLE) / s.square_meters END AS revenue_per_sqm,
       CASE WHEN s.square_meters <> 0 THEN CAST(count(DISTINCT sale_id) AS DOUBLE) / s.square_meters END AS transactions_per_sqm
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
WHERE f.is_return = false GROUP BY f.store_id, s.square_meters
"""

CATEGORY_SEASON_SALES_SQL = """
WITH g AS (
  SELECT p.category, p.season, sum(net_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
         sum(margin_amount) AS profit
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.is_return = false GROUP BY p.category, p.season)
SELECT category, season, revenue, units, profit,
       CASE WHEN sum(profit) OVER () <> 0 THEN CAST(profit AS DOUBLE) / CAST(sum(profit) OVER () AS DOUBLE) END AS margin_share
FROM g
"""

DISCOUNT_RESPONSE_SQL = """
WITH j AS (
  SELECT p.category, f.discount_pct, f.quantity
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id WHERE f.is_return = false),
s AS (SELECT category, regr_slope(CAST(quantity AS DOUBLE), CAST(discount_pct AS DOUBLE)) AS slope FROM j GROUP BY category),
c AS (SELECT category, discount_pct, count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
             avg(CAST(quantity AS DOUBLE)) AS avg_units FROM j GROUP BY category, discount_pct)
SELECT c.category, c.discount_pct, c.transaction_count, c.units_sold, c.avg_units,
       CASE WHEN isnan(s.slope) THEN NULL ELSE s.slope END AS slope
FROM c LEFT JOIN s ON c.category IS NOT DISTINCT FROM s.category
"""

CUSTOMER_KPIS_SQL = f"""
WITH b AS (
  SELECT f.customer_id, count(DISTINCT sale_id) AS n, max(sale_date) AS last
  FROM fact_sales f WHERE f.is_return = false AND f.customer_id IN (SELECT customer_id FROM dim_customer)
  GROUP BY f.customer_id),
bs AS (
  SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS rep,
         count(*) FILTER (WHERE DATE '{DEFAULT_AS_OF}' - last > 90) AS ch,
         count(*) FILTER (WHERE DATE '{DEFAULT_AS_OF}' - last > 180) AS ar FROM b),
cs AS (SELECT count(*) AS customers, count(*) FILTER (WHERE loyalty_member) AS loyal FROM dim_customer)
SELECT customers, CASE WHEN customers > 0 THEN CAST(loyal AS DOUBLE) / customers END AS loyalty_rate, buyers,
       CASE WHEN buyers > 0 THEN CAST(rep AS DOUBLE) / buyers END AS repeat_rate,
       CASE WHEN buyers > 0 THEN CAST(ch AS DOUBLE) / buyers END AS churn_rate,
       CASE WHEN buyers > 0 THEN CAST(ar AS DOUBLE) / buyers END AS at_risk_rate
FROM cs, bs
"""

INVENTORY_MOVERS_SQL = f"""
SELECT CASE WHEN inventory_turnover_ratio > 10 THEN 'Fast' ELSE 'Slow' END AS mover, category, subcategory,
       inventory_turnover_ratio, days_inventory_outstanding, total_revenue
FROM ({views.INVENTORY_TURNOVER_ANALYSIS_SQL})
WHERE inventory_turnover_ratio > 10 OR inventory_turnover_ratio < 2
"""

OUTREACH_LISTS_SQL = f"""
(SELECT 'champions' AS list,
        CAST(row_number() OVER (ORDER BY rfm_combined_score DESC, monetary_value DESC, customer_id) AS INTEGER) AS position,
        customer_id, monetary_value AS spend, CAST(rfm_combined_score AS DOUBLE) AS score
 FROM ({views.RFM_SEGMENTS_SQL}) WHERE customer_segment = 'VIP (Champions)'
 ORDER BY rfm_combined_score DESC, monetary_value DESC, customer_id LIMIT 50)
UNION ALL
(SELECT 'high_risk' AS list,
        CAST(row_number() OVER (ORDER BY lifetime_spend DESC, customer_id) AS INTEGER) AS position,
        customer_id, lifetime_spend AS spend, CAST(churn_risk_score AS DOUBLE) AS score
 FROM ({views.CHURN_RISK_DETECTION_SQL}) WHERE churn_risk_category = 'High Risk (>90 days)'
 ORDER BY lifetime_spend DESC, customer_id LIMIT 100)
"""

CHURN_RISK_BY_LOYALTY_SQL = f"""
SELECT churn_risk_category, loyalty_member, count(*) AS customer_count, avg(lifetime_spend)::DOUBLE AS avg_spend
FROM ({views.CHURN_RISK_DETECTION_SQL}) GROUP BY 1, 2
"""

CUSTOMER_TENURE_VALUE_SQL = """
SELECT customer_id, count(DISTINCT sale_id) AS purchase_count, sum(net_amount) AS lifetime_value,
       avg(net_amount)::DOUBLE AS avg_transaction_value, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
       CAST(max(sale_date) - min(sale_date) AS INTEGER) AS days_as_customer
FROM fact_sales WHERE is_return = false GROUP BY customer_id
"""

EXECUTIVE_SCORECARD_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}),
m AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(net_amount) AS revenue,
         sum(margin_amount) AS profit, count(*) AS transactions
  FROM s WHERE NOT is_return GROUP BY 1),
r AS (
  SELECT count(*) AS at_risk_customers FROM (
    SELECT customer_id FROM s WHERE NOT is_return GROUP BY customer_id
    HAVING DATE '{DEFAULT_AS_OF}' - max(sale_date) > 180))
SELECT m.month, m.revenue, {money_ratio('m.profit', 'm.revenue', 2, 100)} AS profit_margin_pct, m.transactions,
       p.revenue AS prev_revenue, p.transactions AS prev_transactions,
       {money_ratio('m.revenue - p.revenue', 'p.revenue', 2, 100)} AS revenue_change_pct,
       r.at_risk_customers
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE) CROSS JOIN r
"""

PERIOD_AND_WEEKDAY_SALES_SQL = f"""
WITH d AS ({marts.DAILY_SALES_TRENDS_SQL}),
u AS (
  SELECT 'week' AS grain, strftime(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER), '%Y-%m-%d') AS period, * FROM d
  UNION ALL SELECT 'month', strftime(sale_date, '%Y-%m'), * FROM d
  UNION ALL SELECT 'weekday', CAST(day_of_week AS VARCHAR), * FROM d)
SELECT grain, period, sum(daily_revenue) AS revenue, CAST(sum(daily_units) AS BIGINT) AS units,
       sum(daily_profit) AS profit, sum(transaction_count) AS transactions, count(*) AS days,
       CAST(sum(daily_revenue) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM u GROUP BY grain, period
"""

CUSTOMER_SEGMENT_MIX_SQL = f"""
WITH g AS (
  SELECT customer_segment, loyalty_member, count(*) AS customers, sum(lifetime_value) AS revenue
  FROM ({marts.CUSTOMER_LIFETIME_VALUE_SQL}) GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM g
"""


def _top_bottom_sql(entity: str, source: str, id_col: str, rev_col: str, n: int = 10) -> str:
    parts = []
    for direction, o in (("top", "DESC"), ("bottom", "ASC")):
        parts.append(
            f"(SELECT '{entity}' AS entity, '{direction}' AS direction, "
            f"CAST(row_number() OVER (ORDER BY {rev_col} {o}, {id_col}) AS INTEGER) AS position, "
            f"{id_col} AS entity_id, {rev_col} AS revenue FROM ({source}) "
            f"ORDER BY {rev_col} {o}, {id_col} LIMIT {n})"
        )
    return " UNION ALL ".join(parts)


TOP_BOTTOM_N_SQL = " UNION ALL ".join([
    _top_bottom_sql("customer", marts.CUSTOMER_LIFETIME_VALUE_SQL, "customer_id", "lifetime_value"),
    _top_bottom_sql("store", marts.STORE_PERFORMANCE_SQL, "store_id", "total_revenue"),
    _top_bottom_sql("product", marts.PRODUCT_PERFORMANCE_SQL, "product_id", "total_revenue"),
])


def _price_realization_sql() -> str:
    return f"""
WITH h AS ({SCD2_APPLY_PRODUCTS_SQL}),
l AS (
  SELECT s.sale_date, s.quantity, s.total_amount, h.category, h.list_price
  FROM ({CLEAN_SALES_SQL}) s JOIN h ON s.product_id = h.product_id
   AND s.sale_date BETWEEN h.scd_start_date AND coalesce(h.scd_end_date, DATE '9999-12-31')
  WHERE NOT s.is_return AND s.quantity IS NOT NULL AND s.total_amount IS NOT NULL AND h.list_price > 0)
SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS actual_gross,
       CAST(sum(quantity * list_price) AS DECIMAL(20,2)) AS list_gross,
       {money_ratio('sum(total_amount)', 'sum(quantity * list_price)', 2, 100)} AS realization_pct
FROM l GROUP BY 1, 2
"""


PRICE_REALIZATION_SQL = _price_realization_sql()

STORE_CLOSURE_IMPACT_SQL = f"""
WITH s AS (SELECT x.*, d.region FROM ({CLEAN_SALES_SQL}) x JOIN dim_store d ON x.store_id = d.store_id WHERE NOT x.is_return),
c AS (SELECT store_id AS closed_store_id, region AS closed_region, closing_date FROM dim_store WHERE closing_date IS NOT NULL),
per AS (
  SELECT c.closed_store_id, s.store_id, sum(s.net_amount) AS rev, count(*) AS lines
  FROM s JOIN c ON s.region IS NOT DISTINCT FROM c.closed_region
   AND s.sale_date BETWEEN c.closing_date - INTERVAL 90 DAY AND c.closing_date - INTERVAL 1 DAY
  GROUP BY 1, 2),
own AS (SELECT closed_store_id, rev, lines FROM per WHERE store_id = closed_store_id),
peers AS (SELECT closed_store_id, count(*) AS n, sum(rev) AS tot FROM per WHERE store_id <> closed_store_id GROUP BY 1),
aft AS (SELECT c.closed_store_id, count(*) AS n FROM s JOIN c ON s.store_id = c.closed_store_id AND s.sale_date > c.closing_date GROUP BY 1)
SELECT c.closed_store_id AS store_id, c.closed_region AS region, c.closing_date,
       CAST(coalesce(own.rev, 0) AS DECIMAL(20,2)) AS revenue_before, coalesce(own.lines, 0) AS lines_before,
       coalesce(peers.n, 0) AS peer_stores,
       CAST(peers.tot AS DOUBLE) / peers.n AS peer_avg_revenue,
       {rdiv(cents('coalesce(own.rev, 0)') + ' * peers.n * 100', cents('peers.tot'), 2)} AS revenue_vs_peers_pct,
       coalesce(aft.n, 0) AS lines_after_closing
FROM c LEFT JOIN own USING (closed_store_id) LEFT JOIN peers USING (closed_store_id) LEFT JOIN aft USING (closed_store_id)
"""

PAYMENT_METHOD_MIX_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CASE WHEN payment_method IS NULL THEN 'UNKNOWN'
              WHEN upper(trim(payment_method)) IN ('CASH', 'CREDIT CARD', 'DEBIT CARD', 'MOBILE PAY') THEN upper(trim(payment_method))
              ELSE 'OTHER' END AS payment_method,
         sum(net_amount) AS revenue, count(*) AS lines
  FROM fact_sales WHERE is_return = false AND sale_date IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_method, revenue, lines,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS revenue_share
FROM g
"""
