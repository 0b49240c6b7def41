"""Partitioned and clustered Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partitioned_sink(df: DataFrame, path: str, key: str, files_per_partition: int = 1,
                     salt_col: str | None = None, max_records_per_file: int | None = None,
                     table: str | None = None) -> None:
    """Write ``df`` partitioned by ``key``, replacing only the partitions it writes.

    A partition value is written by one task if small and split over several if
    large, by its size at run time; ``files_per_partition`` sets their number instead.
    With ``table`` the data is also registered in the catalog (at ``path``), so
    a date filter is pruned from catalog partitions without listing every folder.
    """
    if files_per_partition > 1:
        # A deterministic salt: a retried task must send each row where it went before.
        basis = [F.col(salt_col)] if salt_col else [F.col(c) for c in df.columns]
        salt = F.pmod(F.xxhash64(*basis), F.lit(files_per_partition))
        shuffled = df.repartition(F.col(key), salt)
    else:
        shuffled = df.hint("rebalance", key)
    w = shuffled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w = w.partitionBy(key)
    if table:
        if df.sparkSession.catalog.tableExists(table):
            w.format("parquet").insertInto(table, overwrite=True)
        else:
            w.format("parquet").option("path", path).saveAsTable(table)
    else:
        w.parquet(path)


def partition_summary(spark, path: str, key: str = "sale_date") -> DataFrame:
    """Rows and net amount per stored partition of a partitioned sales table."""
    return spark.read.parquet(path).groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("net_amount").alias("net_amount_sum"),
    )


def clustered_sink(df: DataFrame, path: str, partition_by: str, cluster_by: list[str], mode: str = "overwrite") -> None:
    """Partition by one column and sort rows within files by ``cluster_by`` so that
    row-group statistics let filtered reads skip most of each file."""
    df.hint("rebalance", partition_by).sortWithinPartitions(*cluster_by).write.mode(mode).partitionBy(partition_by).parquet(path)


# Reference SQL: one stored partition per sale date (NULL included).
PARTITIONED_FACT_LOAD_SQL = """
SELECT sale_date, count(*) AS row_count, sum(net_amount) AS net_amount_sum FROM fact_sales GROUP BY sale_date
"""
