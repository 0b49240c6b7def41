"""Incremental loads: nightly extract, idempotent append and mart refreshes.

Design points for large tables:

* The extract is a date filter, pushed into the Parquet scan (or the JDBC
  query) so only recent rows are read.
* The append compares ids, of which it reads one column of the stored table. What a
  load adds is saved before the first write, so that a rerun after a stop does not
  decide anew from a half-written table.
* The daily mart is refreshed by recomputing only the days the batch touched
  (a filter on dates, so of a store kept by day only those days are read)
  and then re-running the small window layer over one row per day.
* The product mart is refreshed additively: sums and counts of the batch are
  added to the stored rows of the products it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import as_date
from tillstar.operators.cleaning import dedup_latest
from tillstar.operators.dims import small_dimension
from tillstar.plans.marts import daily_totals, daily_trends_from_totals, product_performance
from tillstar.session import stabilize
from tillstar.sources.stored import is_complete

# Late-arrival buffer of the nightly extract, in days.
DEFAULT_LOOKBACK_DAYS = 2


def incremental_extract(fact: DataFrame, run_date, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows dated on or after ``run_date - lookback_days`` (no upper bound), as stored."""
    return fact.filter(F.col("sale_date") >= F.date_sub(as_date(run_date), lookback_days))


def write_extract(extract: DataFrame, root: str, run_date, table: str = "fact_sales") -> str:
    """Write an extract under ``<root>/<run_date>/<table>``, replacing an earlier run of that date."""
    path = f"{root.rstrip('/')}/{run_date}/{table}"
    extract.write.mode("overwrite").parquet(path)
    return path


def new_sales(target: DataFrame, batch: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """The newest version of each batch sale that the stored table lacks, whatever its date.

    With ``lookback_days``, only sales dated from that many days before the newest stored
    date on.
    """
    if lookback_days is not None:
        mark = target.agg(F.max("sale_date")).first()[0]
        batch = batch.filter(F.col("sale_date") >= F.date_sub(F.lit(mark), lookback_days)) if mark else batch
    return dedup_latest(batch).join(target.select("sale_id"), "sale_id", "left_anti")


def load_record(spark: SparkSession, record_path: str, target: DataFrame, batch: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """The sales that a load adds: as saved by an earlier attempt, else found and saved now."""
    if not is_complete(spark, record_path):
        new_sales(target, batch, lookback_days).select(*target.columns).write.mode("overwrite").parquet(record_path)
    return spark.read.schema(target.schema).parquet(record_path)


def incremental_append(spark: SparkSession, target_path: str, batch: DataFrame, record_path: str,
                       lookback_days: int | None = None, partition_by: str | None = "sale_date") -> DataFrame:
    """Append new sales to the stored table at ``target_path`` and return the load's record.

    The record is saved at ``record_path`` before anything is appended; each load needs a
    path of its own. Stored rows are never rewritten. A rerun, also after a stop part-way,
    appends what is still missing of the record, and nothing twice.
    """
    target = spark.read.parquet(target_path)
    rerun = is_complete(spark, record_path)
    missing = record = load_record(spark, record_path, target, batch, lookback_days)
    if rerun:  # a new record holds only sales that the table lacks
        missing = stabilize(record.join(target.select("sale_id"), "sale_id", "left_anti").select(*target.columns))
    writer = missing.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target_path)
    return record


def refresh_daily_trends(stored_mart: DataFrame, sales: DataFrame, batch: DataFrame, dates: DataFrame) -> DataFrame:
    """The daily mart after a batch: touched days recomputed from ``sales``, others kept.

    ``sales`` is the cleaned sales store that already includes the batch;
    ``batch`` the cleaned new lines. Idempotent: applying the same batch again
    recomputes the same days to the same totals.
    """
    days = batch.filter(~F.col("is_return") & F.col("sale_date").isNotNull()).select("sale_date").distinct().collect()
    touched = F.col("sale_date").isin([r.sale_date for r in days])
    fresh = daily_totals(sales.filter(touched))
    kept = stored_mart.select("sale_date", "daily_revenue", "daily_units", "daily_profit", "transaction_count").filter(
        F.col("sale_date").isNull() | ~touched)
    return daily_trends_from_totals(kept.unionByName(fresh), dates)


_PRODUCT_TOTALS = ("total_revenue", "total_units_sold", "total_profit", "transaction_count")


def refresh_product_performance(stored_mart: DataFrame, batch: DataFrame, products: DataFrame) -> DataFrame:
    """The product mart after adding a batch of cleaned lines.

    Sums and counts are additive, so each touched product's row becomes its
    stored totals plus the batch's; untouched products keep their stored rows.
    Apply each batch once (the nightly run passes exactly the appended rows).
    """
    delta = batch.filter(~F.col("is_return")).groupBy("product_id").agg(
        F.sum("net_amount").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.sum("margin_amount").alias("total_profit"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    ids = delta.select("product_id")
    stored_touched = stored_mart.join(ids, "product_id", "left_semi").select("product_id", *_PRODUCT_TOTALS)
    merged = stored_touched.unionByName(delta).groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in _PRODUCT_TOTALS]
    )
    dim = small_dimension(products.select("product_id", "product_name", "category", "subcategory", "brand"))
    merged = merged.join(dim, "product_id", "left").select(*stored_mart.columns)
    untouched = stored_mart.join(ids, "product_id", "left_anti")
    out = untouched.unionByName(merged)
    return out.select(
        *[F.col(c).cast(t) if c in _PRODUCT_TOTALS else F.col(c) for c, t in stored_mart.dtypes]
    )


# Reference SQL of the nightly extract for run date 2025-10-31.
INCREMENTAL_EXTRACT_SQL = "SELECT * FROM fact_sales WHERE sale_date >= DATE '2025-10-29'"


# Buckets of a stored product mart: a refresh rewrites only the buckets its batch touches.
PRODUCT_MART_BUCKETS = 64


def _product_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("product_id")), F.lit(buckets)).cast("int")


def write_product_mart(mart: DataFrame, path: str, buckets: int = PRODUCT_MART_BUCKETS) -> None:
    """Store the product mart hash-partitioned into ``buckets`` folders by product id."""
    mart.withColumn("product_bucket", _product_bucket(buckets)).repartition("product_bucket").write.mode(
        "overwrite").option("partitionOverwriteMode", "static").partitionBy("product_bucket").parquet(path)


def rebuild_touched_products(spark: SparkSession, path: str, stored_sales: DataFrame, batch: DataFrame, products: DataFrame,
                             buckets: int = PRODUCT_MART_BUCKETS) -> DataFrame:
    """Rewrite the buckets of a stored product mart that hold products of the batch.

    Totals come from the stored sales, not from adding the batch, so repeating it
    after a stop changes nothing. Returns the whole mart as rebuilt from these sales,
    one row per product, to hold the stored one against.
    """
    rebuilt = stabilize(product_performance(stored_sales, products).withColumn("product_bucket", _product_bucket(buckets)))
    touched = batch.select(_product_bucket(buckets).alias("product_bucket")).distinct()
    rebuilt.join(touched, "product_bucket", "left_semi").select(*rebuilt.columns).repartition("product_bucket").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("product_bucket").parquet(path)
    return rebuilt.drop("product_bucket")


def refresh_product_mart_in_place(spark: SparkSession, path: str, batch: DataFrame, products: DataFrame,
                                  buckets: int = PRODUCT_MART_BUCKETS) -> DataFrame:
    """Add a batch to a stored, bucketed product mart, rewriting only the touched buckets.

    Only the buckets holding products of the batch are read (partition pruning
    through the semi join) and written back (dynamic partition overwrite);
    all other stored files stay untouched. Returns the rows written.
    """
    touched = small_dimension(
        batch.filter(~F.col("is_return")).select(_product_bucket(buckets).alias("product_bucket")).distinct())
    stored = spark.read.parquet(path)
    in_touched = stored.join(touched, "product_bucket", "left_semi").drop("product_bucket")
    refreshed = refresh_product_performance(in_touched, batch, products)
    rows = stabilize(refreshed.withColumn("product_bucket", _product_bucket(buckets)))
    rows.repartition("product_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "product_bucket").parquet(path)
    return rows.drop("product_bucket")
