"""Reading the raw tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Warehouse:
    """Lazy access to the raw tables of one folder: ``Warehouse(spark, d).fact_sales``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
