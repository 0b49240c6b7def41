"""Bringing a stored sales table to its source's state after the nightly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.cleaning import dedup_latest
from tillstar.session import stabilize


# Newest sales of one day that are gathered in one task and stored in one file.
SALES_PER_FILE = 500_000


def write_days(sales: DataFrame, path: str, gathered: bool = False) -> None:
    """Store sales by day, replacing the days that ``sales`` has; large days are split over several files.

    ``gathered`` says that the sales of a day lie together already.
    """
    placed = sales if gathered else sales.hint("rebalance", "sale_date")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").parquet(path)


def read_days(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The sales stored by ``write_days``, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def compare_days(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Per sale date: sales added and corrected, the change in net amount, and the state of the day.

    ``differs`` marks days whose stored sales are not the source's newest ones, ``filled``
    days on which the source has any, ``sales`` of them. Of each table four columns are read
    and shuffled once.

    Rows with ``moved`` are no days: each names a sale whose newest version lies on another
    date than older ones, with that version's time, and a date it has left. A sale without any
    time has one at no date.
    """
    columns = ["sale_id", "updated_at", "sale_date", "net_amount"]
    both = source.select(*columns, F.lit(False).alias("kept")).union(stored.select(*columns, F.lit(True)))
    sales = both.groupBy("sale_id").agg(
        F.expr("bool_or(not kept)").alias("in_source"),
        F.expr("max_by(struct(updated_at, sale_date, net_amount), if(kept, null, updated_at))").alias("now"),
        F.expr("collect_list(if(kept, struct(updated_at, net_amount, sale_date), null))").alias("copies"),
        F.expr("collect_set(if(kept or updated_at is null, null, struct(sale_date)))").alias("dates"),
    ).withColumn("before", F.expr("array_max(filter(copies, c -> sale_id is not null and c.updated_at is not null))"))
    same = "in_source and c.updated_at <=> now.updated_at and c.sale_date <=> now.sale_date"
    mark = "struct(sale_id, now.updated_at as updated_at)"
    none = f"if(true, null, {mark}) as moved"
    own = f"filter(array(struct(now.sale_date, size(filter(copies, c -> {same})) != 1 as differs, true as filled, {none})), d -> in_source)"
    others = f"transform(filter(copies, c -> not ({same})), c -> struct(c.sale_date, true as differs, false as filled, {none}))"
    left = "if(in_source and now is null, array(struct(now.sale_date)), filter(dates, d -> not (d.sale_date <=> now.sale_date)))"
    moved = f"transform({left}, d -> struct(d.sale_date, false as differs, false as filled, {mark} as moved))"
    days = sales.withColumn("day", F.explode(F.expr(f"concat({own}, {others}, {moved})"))).withColumn(
        "changed", F.expr("day.filled and (before is null or now.updated_at > before.updated_at)"))
    return days.groupBy("day.sale_date", "day.moved").agg(
        F.expr("count_if(changed and before is null)").alias("added_sales"),
        F.expr("count_if(changed and before is not null)").alias("corrected_sales"),
        F.expr("cast(sum(if(changed, now.net_amount - coalesce(before.net_amount, 0), null)) as decimal(20,2))").alias("net_amount_change"),
        F.expr("bool_or(day.differs)").alias("differs"),
        F.expr("bool_or(day.filled)").alias("filled"),
        F.expr("count_if(day.filled)").alias("sales"),
    )


def newest_of_days(source: DataFrame, days: DataFrame, moved: DataFrame) -> DataFrame:
    """The source's newest sales on the given days, each day's gathered in as few tasks as its size allows.

    Only versions dated on these days are shuffled, once and by day. That a newer version lies
    on another day shows in ``moved``, which stands in for it.
    """
    marks = moved.select("sale_date", "moved.*", F.expr("moved.updated_at is not null").alias("gone"))
    versions = source.filter("updated_at is not null").withColumn("gone", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    wanted = F.broadcast(days.select(F.col("sale_date").alias("day"), F.expr(f"1 + sales div {SALES_PER_FILE}").alias("files")))
    placed = versions.join(wanted, F.col("sale_date").eqNullSafe(F.col("day"))).withColumn(
        "file", F.expr("pmod(xxhash64(sale_id), files)")).drop("day", "files").repartition("sale_date", "file")
    newest = dedup_latest(placed.withColumn("version", F.struct("updated_at", "gone")), ("sale_date", "file", "sale_id"), "version")
    return newest.filter("not gone").select(*source.columns)


def backfill_sales(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """Add missing sales and correct outdated ones; returns what changed per sale date.

    A sale counts under the date that the source gives it now. Only days with a
    difference are written again, each from the source alone, so a run that
    stopped part-way is finished by running it again. A day whose sales all moved
    elsewhere keeps an empty file.
    """
    compared = stabilize(compare_days(source, read_days(spark, path, source)))
    days = compared.filter("moved is null").drop("moved")
    wrong = days.filter("differs")
    rows = newest_of_days(source, wrong, compared.filter("moved is not null"))
    emptied = wrong.filter("not filled").collect()  # calendar days
    write_days(rows, path, gathered=True)
    for r in emptied:
        day = "__HIVE_DEFAULT_PARTITION__" if r.sale_date is None else r.sale_date
        rows.drop("sale_date").limit(0).write.mode("overwrite").parquet(f"{path}/sale_date={day}")
    return days.filter("added_sales + corrected_sales > 0").drop("differs", "filled", "sales")
