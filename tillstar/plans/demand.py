"""Demand features and forecasts per product and day, extra churn features, and score drift.

The demand grid is dense (every day from a product's first sale to the
reporting date), so trailing sums are plain row frames over one product's
days; the grid's size is products x calendar days, bounded by the dimensions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF, as_date
from tillstar.operators.dims import small_dimension

# Trailing windows of the demand features, in days.
TRAILING_DAYS = (7, 14, 30)

# Forecast horizons in days and the central share of residuals the interval spans.
HORIZONS = (7, 30)
INTERVAL = 0.8

# Score drift: ten bins of ten points, shares floored, alarm above 0.1.
DRIFT_BINS = 10
DRIFT_FLOOR = 0.0001
DRIFT_THRESHOLD = 0.1


# ------------------------------------------------------------ churn extras

def extended_churn_features(sales: DataFrame, customers: DataFrame, churn: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Returns in days 91-180, log cadence, monthly purchase slope over 12 months, days since joining.

    The slope is computed in the same single pass: with x = 1..12 months
    ending at the reporting month, slope = (sum x*y - 6.5 sum y) / 143.
    """
    asof = as_date(as_of)
    s = sales.filter(F.col("sale_date") <= asof)
    age = F.datediff(asof, F.col("sale_date"))
    mid = age.between(91, 180)
    months_back = (F.year(asof) * 12 + F.month(asof)) - (F.year("sale_date") * 12 + F.month("sale_date"))
    x = F.lit(12) - months_back
    in_year = (months_back >= 0) & (months_back <= 11) & ~F.col("is_return")
    g = s.groupBy("customer_id").agg(
        F.count_if(F.col("is_return") & mid).alias("returns_91_180"),
        F.count_if(mid).alias("_mid_rows"),
        F.sum(F.when(in_year, x).otherwise(0)).alias("_sxy"),
        F.count_if(in_year).alias("_sy"),
    )
    cad = churn.select("customer_id", "avg_days_between_purchases")
    joined = customers.select("customer_id", "join_date")
    j = g.join(cad, "customer_id", "left").join(joined, "customer_id", "left")
    return j.select(
        "customer_id", "returns_91_180",
        F.try_divide(F.col("returns_91_180").cast("double"), F.col("_mid_rows").cast("double")).alias("return_rate_91_180"),
        F.log1p("avg_days_between_purchases").alias("log_cadence"),
        ((F.col("_sxy") - 6.5 * F.col("_sy")) / 143.0).cast("double").alias("purchase_slope"),
        F.datediff(asof, F.col("join_date")).alias("days_since_joining"),
    )


# ------------------------------------------------------------------ demand

def demand_features(sales: DataFrame, products: DataFrame, dates: DataFrame, end=DEFAULT_AS_OF) -> DataFrame:
    """Units per product and day on a dense grid, trailing 7/14/30-day units and calendar attributes.

    The grid runs from a product's first sale to ``end``: each day with sales is
    followed by the days without, up to the next one.
    """
    enddate = as_date(end)
    buys = sales.filter(~F.col("is_return"))
    daily = buys.filter(F.col("sale_date") <= enddate).groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("_u"))
    until = F.coalesce(F.date_sub(F.lead("sale_date").over(Window.partitionBy("product_id").orderBy("sale_date")), 1), enddate)
    d = daily.withColumn("_until", until).withColumn("date", F.explode(F.sequence("sale_date", "_until")))
    d = d.withColumn("units", F.coalesce(F.when(F.col("date") == F.col("sale_date"), F.col("_u")), F.lit(0)).cast("long"))
    w = Window.partitionBy("product_id").orderBy("date")
    trailing = [F.coalesce(F.sum("units").over(w.rowsBetween(-n, -1)), F.lit(0)).cast("long").alias(f"units_prev_{n}d") for n in TRAILING_DAYS]
    d = d.select("product_id", "date", "units", *trailing)
    pdim = small_dimension(products.select("product_id", "category", "season"))
    cal = small_dimension(dates.select(F.col("date_value").alias("date"), "day_of_week", "is_holiday"))
    return d.join(pdim, "product_id", "left").join(cal, "date", "left").select(
        "product_id", "date", "units", *[f"units_prev_{n}d" for n in TRAILING_DAYS],
        "category", "season", "day_of_week", "is_holiday",
    )


def seasonal_naive_metrics(features: DataFrame, start, end, lag_days: int = 7) -> DataFrame:
    """MAE, RMSE, MAPE and R squared of forecasting each day's units by the units
    ``lag_days`` earlier (0 before the first sale), over days in ``[start, end]``."""
    w = Window.partitionBy("product_id").orderBy("date")
    f = features.select("product_id", "date", "units", F.coalesce(F.lag("units", lag_days).over(w), F.lit(0)).alias("forecast"))
    f = f.filter(F.col("date").between(as_date(start), as_date(end)))
    err = (F.col("units") - F.col("forecast")).cast("double")
    a = f.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("units") != 0, F.abs(err) / F.col("units") * 100)).alias("mape"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.col("units").cast("double")).alias("_sy"),
        F.sum(F.col("units").cast("double") * F.col("units")).alias("_syy"),
    )
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")
    return a.select("n", "mae", "rmse", "mape", F.when(sst > 1e-12, 1 - F.col("_sse") / sst).alias("r2"))


def _with_targets(features: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("date")
    out = features
    for h in HORIZONS:
        nxt = F.sum("units").over(w.rowsBetween(1, h))
        seen = F.count("units").over(w.rowsBetween(1, h))
        out = out.withColumn(f"target_{h}d", F.when(seen == h, nxt.cast("double")))
    return out.withColumn("_dow", F.coalesce(F.col("day_of_week"), F.lit(0)).cast("double")).withColumn(
        "_hol", F.when(F.col("is_holiday"), 1.0).otherwise(0.0))


FORECAST_INPUTS = ("units", "units_prev_7d", "units_prev_14d", "units_prev_30d", "_dow", "_hol")


def demand_forecast(features: DataFrame, end=DEFAULT_AS_OF, holdout_days: int = 60, seed: int = 42) -> DataFrame:
    """Per product: units forecast for the next 7 and 30 days with an interval and a trend.

    One gradient-boosted regressor per horizon learns the next-h-day units from
    the day's units, trailing sums and calendar. The most recent
    ``holdout_days`` of known targets are held out in time order; their
    residual quantiles give the interval. The forecast is made from each
    product's row on ``end``. Trend compares the last week's daily rate with
    the last month's.
    """
    enddate = as_date(end)
    data = _with_targets(features)
    cutoff = F.date_sub(enddate, holdout_days)
    assembler = VectorAssembler(inputCols=list(FORECAST_INPUTS), outputCol="features")
    latest = data.filter(F.col("date") == enddate)
    out = latest.select(
        "product_id",
        ((F.col("units_prev_7d") / 7.0) - (F.col("units_prev_30d") / 30.0)).alias("trend_units_per_day"),
    )
    for h in HORIZONS:
        known = data.filter(F.col(f"target_{h}d").isNotNull())
        train = known.filter(F.col("date") < F.date_sub(cutoff, h))
        hold = known.filter(F.col("date") >= cutoff)
        gbt = GBTRegressor(featuresCol="features", labelCol=f"target_{h}d", maxIter=30, maxDepth=4, seed=seed)
        model = Pipeline(stages=[assembler, gbt]).fit(train)
        res = model.transform(hold).select((F.col(f"target_{h}d") - F.col("prediction")).alias("r"))
        lo, hi = (1 - INTERVAL) / 2, 1 - (1 - INTERVAL) / 2
        q = res.agg(F.percentile_approx("r", [lo, hi], 10_000).alias("q"))
        pred = model.transform(latest).select("product_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias(f"forecast_{h}d"))
        pred = pred.withColumn("_k", F.lit(1)).join(F.broadcast(q.withColumn("_k", F.lit(1))), "_k")
        pred = pred.select(
            "product_id", f"forecast_{h}d",
            F.greatest(F.col(f"forecast_{h}d") + F.col("q")[0], F.lit(0.0)).alias(f"lower_{h}d"),
            (F.col(f"forecast_{h}d") + F.col("q")[1]).alias(f"upper_{h}d"),
        )
        out = out.join(pred, "product_id", "left")
    trend = F.col("trend_units_per_day")
    return out.withColumn(
        "trend", F.when(trend > 0.05, "rising").when(trend < -0.05, "falling").otherwise("flat"),
    ).select("product_id", "forecast_7d", "lower_7d", "upper_7d", "forecast_30d", "lower_30d", "upper_30d",
             "trend_units_per_day", "trend")


# ------------------------------------------------------------------- drift

def score_drift(baseline: DataFrame, current: DataFrame, score: str = "churn_score",
                bins: int = DRIFT_BINS, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Population stability index between two score distributions over equal-width bins."""
    width = (hi - lo) / bins

    def shares(df, name):
        b = F.least(F.floor((F.col(score) - lo) / width), F.lit(bins - 1)).cast("int")
        g = df.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(f"{name}_n"))
        return g

    spark = baseline.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    j = all_bins.join(shares(baseline, "b"), "bin", "left").join(shares(current, "c"), "bin", "left").fillna(0)
    tot = Window.partitionBy()
    j = j.select(
        "bin", "b_n", "c_n",
        F.greatest(F.col("b_n") / F.sum("b_n").over(tot), F.lit(DRIFT_FLOOR)).alias("b"),
        F.greatest(F.col("c_n") / F.sum("c_n").over(tot), F.lit(DRIFT_FLOOR)).alias("c"),
    )
    a = j.agg(
        F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"),
        F.sum("b_n").cast("long").alias("baseline_rows"), F.sum("c_n").cast("long").alias("current_rows"),
    )
    return a.select("psi", (F.col("psi") > DRIFT_THRESHOLD).alias("drifted"), "baseline_rows", "current_rows")


# ------------------------------------------------------------- reference SQL

def _extended_sql() -> str:
    from tillstar.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_SALES_SQL
    from tillstar.plans.marts import CHURN_FEATURES_SQL

    a = f"DATE '{DEFAULT_AS_OF}'"
    return f"""
WITH s AS (
  SELECT *, {a} - sale_date AS age,
         (year({a}) * 12 + month({a})) - (year(sale_date) * 12 + month(sale_date)) AS mb
  FROM ({CLEAN_SALES_SQL}) WHERE sale_date <= {a}),
g AS (
  SELECT customer_id, count(*) FILTER (WHERE is_return AND age BETWEEN 91 AND 180) AS r,
         count(*) FILTER (WHERE age BETWEEN 91 AND 180) AS m,
         sum(CASE WHEN mb BETWEEN 0 AND 11 AND NOT is_return THEN 12 - mb ELSE 0 END) AS sxy,
         count(*) FILTER (WHERE mb BETWEEN 0 AND 11 AND NOT is_return) AS sy
  FROM s GROUP BY customer_id)
SELECT g.customer_id, r AS returns_91_180, CASE WHEN m > 0 THEN CAST(r AS DOUBLE) / m END AS return_rate_91_180,
       ln(1 + f.avg_days_between_purchases) AS log_cadence,
       (sxy - 6.5 * sy) / 143.0 AS purchase_slope,
       CAST({a} - c.join_date AS INTEGER) AS days_since_joining
FROM g LEFT JOIN ({CHURN_FEATURES_SQL}) f ON g.customer_id = f.customer_id
       LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) c ON g.customer_id = c.customer_id
"""


EXTENDED_CHURN_FEATURES_SQL = _extended_sql()


def _demand_sql() -> str:
    from tillstar.operators.cleaning import CLEAN_DATES_SQL, CLEAN_PRODUCTS_SQL, CLEAN_SALES_SQL

    return f"""
WITH s AS (SELECT * FROM ({CLEAN_SALES_SQL}) WHERE NOT is_return),
d AS (SELECT product_id, sale_date AS date, sum(quantity) AS u FROM s GROUP BY 1, 2),
f AS (SELECT product_id, min(sale_date) AS first FROM s GROUP BY 1),
g AS (SELECT f.product_id, CAST(t.ts AS DATE) AS date
      FROM f, range(CAST(f.first AS TIMESTAMP), TIMESTAMP '{DEFAULT_AS_OF}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(ts)),
x AS (SELECT g.product_id, g.date, CAST(coalesce(d.u, 0) AS BIGINT) AS units FROM g LEFT JOIN d USING (product_id, date))
SELECT x.product_id, x.date, x.units,
  CAST(coalesce(sum(units) OVER (PARTITION BY x.product_id ORDER BY x.date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS units_prev_7d,
  CAST(coalesce(sum(units) OVER (PARTITION BY x.product_id ORDER BY x.date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS units_prev_14d,
  CAST(coalesce(sum(units) OVER (PARTITION BY x.product_id ORDER BY x.date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS units_prev_30d,
  p.category, p.season, c.day_of_week, c.is_holiday
FROM x LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON x.product_id = p.product_id
       LEFT JOIN ({CLEAN_DATES_SQL}) c ON x.date = c.date_value
"""


DEMAND_FEATURES_SQL = _demand_sql()

FORECAST_METRICS_SQL = f"""
WITH f AS (
  SELECT product_id, date, units, coalesce(lag(units, 7) OVER (PARTITION BY product_id ORDER BY date), 0) AS forecast
  FROM ({DEMAND_FEATURES_SQL})),
w AS (SELECT *, CAST(units - forecast AS DOUBLE) AS e FROM f WHERE date BETWEEN DATE '2025-10-02' AND DATE '2025-10-31')
SELECT count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(CASE WHEN units <> 0 THEN abs(e) / units * 100 END) AS mape,
       CASE WHEN sum((units - (SELECT avg(units) FROM w)) ^ 2) > 1e-12
            THEN 1 - sum(e * e) / sum((units - (SELECT avg(units) FROM w)) ^ 2) END AS r2
FROM w
"""


def _drift_sql() -> str:
    from tillstar.plans.views import RULE_CHURN_SCORE_SQL

    early = RULE_CHURN_SCORE_SQL.replace(DEFAULT_AS_OF, "2025-07-31").replace(
        "FROM fact_sales f", "FROM (SELECT * FROM fact_sales WHERE sale_date <= DATE '2025-07-31') f")
    return f"""
WITH b AS (SELECT least(floor(churn_score / 10), 9) AS bin FROM ({early})),
c AS (SELECT least(floor(churn_score / 10), 9) AS bin FROM ({RULE_CHURN_SCORE_SQL})),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
j AS (
  SELECT bins.bin, (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS bn, (SELECT count(*) FROM c WHERE c.bin = bins.bin) AS cn
  FROM bins),
s AS (SELECT greatest(bn / sum(bn) OVER (), 0.0001) AS bs, greatest(cn / sum(cn) OVER (), 0.0001) AS cs, bn, cn FROM j)
SELECT sum((cs - bs) * ln(cs / bs)) AS psi, sum((cs - bs) * ln(cs / bs)) > 0.1 AS drifted,
       CAST(sum(bn) AS BIGINT) AS baseline_rows, CAST(sum(cn) AS BIGINT) AS current_rows
FROM s
"""


PREDICTION_DRIFT_SQL = _drift_sql()
