"""Streaming ingest of sales files and streaming daily totals.

``stream_sales_ingest`` picks up new Parquet files, applies the staging clean-up
and keeps the oldest version of each sale, whatever order the versions arrive in.
Every trigger writes the sales that are new or older than the stored version; such a
row names what it replaces. The sink has a folder for each range of sale ids and in it
one for each trigger, ``id_range=<number>/batch=<number>``. Ids are given out in order, so
a trigger looks up its sales in the newest ranges and in those of its late rows, not in
all that is stored. A trigger that is repeated after a stop writes its own folders again.

``stream_daily_sales`` follows the sink. For each changed ``batch`` folder it
stores that folder's share of every day's totals, then replaces the months with
changed days by the sums of all shares. Nothing is added twice when a trigger repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.cleaning import clean_sales
from tillstar.sources.schemas import FACT_SALES

# What daily totals need to know of a replaced sale.
_DAILY = ("sale_date", "quantity", "net_amount", "margin_amount", "is_return")

# Sale ids in one range of the sink; a stored sink keeps the width it began with.
IDS_PER_RANGE = 10_000_000
_PLACE = ("id_range", "batch")

_SHARE_SCHEMA = "sale_date date, revenue decimal(30,2), units long, profit decimal(30,2), transactions long, batch long"


def _sink_schema(spark: SparkSession) -> T.StructType:
    cleaned = clean_sales(spark.createDataFrame([], FACT_SALES), keep=["updated_at"])
    replaced = T.StructType([cleaned.schema[c] for c in ("updated_at", *_DAILY)])
    return T.StructType([*cleaned.schema, T.StructField("replaced", replaced), *[T.StructField(c, T.LongType()) for c in _PLACE]])


def oldest_versions(sales: DataFrame) -> DataFrame:
    """One row per sale: that with the smallest ``updated_at``."""
    row = F.min_by(F.struct(*sales.columns), "updated_at").alias("row")
    return sales.groupBy("sale_id").agg(row).select("row.*")


def _stored_versions(spark: SparkSession, sink: str, arrived: DataFrame, batch: int) -> DataFrame:
    """What earlier triggers stored in the id ranges that the arrived sales fall in."""
    ranges = [r[0] for r in clean_sales(arrived).select(F.floor(F.col("sale_id") / IDS_PER_RANGE)).distinct().collect()]
    stored = spark.read.schema(_sink_schema(spark)).parquet(sink)
    return stored.filter(F.col("id_range").isin(ranges) & (F.col("batch") < batch))


def _keep_oldest(sink: str):
    def write(arrived: DataFrame, batch: int) -> None:
        spark = arrived.sparkSession
        first = oldest_versions(clean_sales(arrived, keep=["updated_at"]))
        if batch:
            stored = _stored_versions(spark, sink, arrived, batch)
            stored = stored.select("sale_id", "updated_at", *_DAILY).join(first.select("sale_id"), "sale_id", "left_semi")
            known = oldest_versions(stored).select("sale_id", F.struct("updated_at", *_DAILY).alias("replaced"))
            first = first.join(known, "sale_id", "left").filter("replaced is null or updated_at < replaced.updated_at")
        else:
            first = first.withColumn("replaced", F.lit(None).cast(_sink_schema(spark)["replaced"].dataType))
        placed = first.withColumn("id_range", F.floor(F.col("sale_id") / IDS_PER_RANGE)).withColumn("batch", F.lit(batch))
        _replace_partitions(placed, _PLACE, sink)

    return write


def _started(writer, run_once: bool):
    query = (writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")).start()
    if run_once:
        query.awaitTermination()
    return query


def stream_sales_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        run_once: bool = True, max_files_per_trigger: int | None = None):
    """Start (and with ``run_once`` finish) the ingest stream from ``landing`` into ``sink``.

    ``landing`` is a folder or a glob pattern. Read the result with ``read_ingested_sales``.
    """
    reader = spark.readStream.schema(FACT_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _started(reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_keep_oldest(sink)), run_once)


def read_ingested_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested sales, one row each, without the versions that an older one replaced."""
    stored = spark.read.schema(_sink_schema(spark)).parquet(sink)
    replaced = stored.filter("replaced is not null").select("sale_id", "replaced.updated_at")
    return stored.join(replaced, ["sale_id", "updated_at"], "left_anti").select(
        *[c for c in stored.columns if c not in ("updated_at", "replaced", *_PLACE)])


def _replace_days(sink: str, target: str):
    shares_path, days_path = f"{target}/shares", f"{target}/days"

    def write(arrived: DataFrame, _: int) -> None:
        spark = arrived.sparkSession
        changed = F.col("batch").isin([r[0] for r in arrived.select("batch").distinct().collect()])
        rows = spark.read.schema(_sink_schema(spark)).parquet(sink).filter(changed)
        signed = rows.select("batch", F.lit(1).alias("sign"), *_DAILY).union(
            rows.filter("replaced is not null").select("batch", F.lit(-1), *[f"replaced.{c}" for c in _DAILY]))
        share = signed.filter(~F.col("is_return")).groupBy("batch", "sale_date").agg(
            F.sum(F.col("sign") * F.col("net_amount")).cast("decimal(30,2)").alias("revenue"),
            F.sum(F.col("sign") * F.col("quantity")).cast("long").alias("units"),
            F.sum(F.col("sign") * F.col("margin_amount")).cast("decimal(30,2)").alias("profit"),
            F.sum("sign").alias("transactions"),
        )
        _replace_partitions(share, ["batch"], shares_path)
        shares = spark.read.schema(_SHARE_SCHEMA).parquet(shares_path)
        shares = shares.withColumn("month", F.date_format("sale_date", "yyyy-MM"))
        months = shares.filter(changed).select("month").distinct()
        totals = shares.join(months, "month", "left_semi").groupBy("month", "sale_date").agg(
            F.sum("revenue").cast("decimal(20,2)").alias("daily_revenue"),
            F.sum("units").alias("daily_units"),
            F.sum("profit").cast("decimal(20,2)").alias("daily_profit"),
            F.sum("transactions").alias("transaction_count"),
        )
        _replace_partitions(totals, ["month"], days_path)

    return write


def _replace_partitions(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Replace the partitions that ``df`` has rows for; adaptive execution splits large ones over tasks."""
    writer = df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def stream_daily_sales(spark: SparkSession, sink: str, target: str, checkpoint: str, run_once: bool = True):
    """Keep the daily totals under ``target`` equal to those of the sales ingested into ``sink``.

    Read the result with ``read_daily_totals``.
    """
    # Files that a repeated ingest trigger replaced are gone; their successors arrive as new ones.
    stream = spark.readStream.schema(_sink_schema(spark)).option("ignoreMissingFiles", True).parquet(sink)
    return _started(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_replace_days(sink, target)), run_once)


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """One row per day that has purchases."""
    schema = "sale_date date, daily_revenue decimal(20,2), daily_units long, daily_profit decimal(20,2), transaction_count long, month string"
    days = spark.read.schema(schema).parquet(f"{target}/days").filter("transaction_count > 0")
    return days.select("sale_date", "daily_revenue", "daily_units", "daily_profit", "transaction_count")


# Reference SQL: the cleaned first version of every sale that cleaning keeps.
STREAM_SALES_INGEST_SQL = """
SELECT * EXCLUDE (_rn, _v) FROM (
 SELECT c.*, row_number() OVER (PARTITION BY sale_id ORDER BY _v) AS _rn FROM (
  SELECT sale_id, store_id, product_id, customer_id, sale_date,
       CASE WHEN quantity > 0 THEN quantity END AS quantity,
       CASE WHEN unit_price > 0 THEN unit_price END AS unit_price,
       CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
       CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN CAST(0 AS DECIMAL(5,2)) ELSE discount_pct END AS discount_pct,
       CASE WHEN discount_amount < 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE discount_amount END AS discount_amount,
       net_amount, CASE WHEN cost_amount >= 0 THEN cost_amount END AS cost_amount, margin_amount,
       coalesce(upper(payment_method), 'UNKNOWN') AS payment_method, coalesce(is_return, false) AS is_return,
       updated_at AS _v
  FROM fact_sales
  WHERE sale_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    AND customer_id IS NOT NULL AND sale_date IS NOT NULL) c
) WHERE _rn = 1
"""

STREAM_DAILY_SALES_SQL = f"""
SELECT sale_date, sum(net_amount) AS daily_revenue, CAST(sum(quantity) AS BIGINT) AS daily_units,
       sum(margin_amount) AS daily_profit, count(*) AS transaction_count
FROM ({STREAM_SALES_INGEST_SQL}) WHERE NOT is_return GROUP BY sale_date
"""
