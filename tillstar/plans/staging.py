"""The cleaned staging layer of a warehouse folder, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import cleaning
from tillstar.sources.tables import Warehouse


@dataclass
class Staging:
    """Raw tables and their cleaned forms; nothing is computed until used."""

    raw: Warehouse

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Staging:
        return cls(Warehouse(spark, folder))

    @property
    def sales(self) -> DataFrame:
        return cleaning.clean_sales(self.raw.fact_sales)

    @property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.dim_customer)

    @property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.dim_product)

    @property
    def stores(self) -> DataFrame:
        return cleaning.clean_stores(self.raw.dim_store)

    @property
    def dates(self) -> DataFrame:
        return cleaning.clean_dates(self.raw.dim_date)
