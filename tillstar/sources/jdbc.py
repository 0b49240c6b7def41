"""Operational database connectors over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows per INSERT batch when reloading a table.
RELOAD_BATCH_ROWS = 10_000


def jdbc_extract(spark: SparkSession, url: str, table: str, split_col: str | None = None, partitions: int = 8,
                 properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table in parallel ranges of ``split_col`` (a numeric key).

    The key's bounds are read first with a one-row query, then ``partitions``
    range queries run side by side; without a split column one query reads all.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if not split_col:
        return reader.option("dbtable", table).load()
    bounds = reader.option("query", f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}").load().first()
    if bounds is None or bounds[0] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table).option("partitionColumn", split_col)
        .option("lowerBound", str(bounds[0])).option("upperBound", str(int(bounds[1]) + 1))
        .option("numPartitions", str(partitions)).load()
    )


def jdbc_reload(df: DataFrame, url: str, table: str, batch_rows: int = RELOAD_BATCH_ROWS,
                properties: Mapping[str, str] | None = None) -> int:
    """Empty ``table`` (truncate, keeping its definition) and insert every row in batches.

    Returns the target's row count read back after the load. A rerun leaves
    the same contents.
    """
    (
        df.write.format("jdbc")
        .option("url", url).option("dbtable", table).option("truncate", "true")
        .option("batchsize", str(batch_rows)).options(**(properties or {}))
        .mode("overwrite").save()
    )
    spark = df.sparkSession
    back = spark.read.format("jdbc").option("url", url).options(**(properties or {})).option(
        "query", f"SELECT COUNT(*) AS n FROM {table}").load()
    return int(back.first()[0])


def reload_star_schema(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    """Reload every table, in the given order (dimensions before the fact); one row per table."""
    out = [(name, jdbc_reload(df, url, name, properties=properties)) for name, df in tables.items()]
    return spark.createDataFrame(out, "table_name string, rows_written long")
