"""The nightly full rebuild of the warehouse's three layers.

raw: the five source tables as delivered; staging: the cleaning rules as
views over raw; marts: the six marts as tables replaced on every run, stamped
with the run's load time. The marts are computed from the DataFrame
operators; the staging views are their SQL form, so analysts can query them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF
from tillstar.operators import cleaning
from tillstar.plans import marts
from tillstar.sources.schemas import STAR_TABLES
from tillstar.sources.snapshot import ensure_namespace
from tillstar.sources.tables import read_table

STAGING_VIEWS = {
    "clean_sales": cleaning.CLEAN_SALES_SQL,
    "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
    "clean_products": cleaning.CLEAN_PRODUCTS_SQL,
    "clean_stores": cleaning.CLEAN_STORES_SQL,
    "clean_dates": cleaning.CLEAN_DATES_SQL,
}

MART_NAMES = ("product_performance", "store_performance", "regional_sales", "daily_sales_trends",
              "customer_lifetime_value", "churn_features")


def all_marts(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, dates: DataFrame,
              as_of=DEFAULT_AS_OF, totals: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six marts by name, from the cleaned tables.

    ``totals``, if given, are the sales' ``purchase_totals`` by product, store and date.
    """
    by = totals or {}
    return {
        "product_performance": marts.product_performance(sales, products, by.get("product_id")),
        "store_performance": marts.store_performance(sales, stores, totals=by.get("store_id")),
        "regional_sales": marts.regional_sales(sales, stores, products),
        "daily_sales_trends": marts.daily_sales_trends(sales, dates, by.get("sale_date")),
        "customer_lifetime_value": marts.customer_lifetime_value(sales, customers, as_of),
        "churn_features": marts.churn_features(sales, customers, as_of),
    }


def _qualify(sql: str, namespace: str) -> str:
    for t in STAR_TABLES:
        sql = sql.replace(f"FROM {t}\n", f"FROM `{namespace}`.`{t}`\n").replace(f"FROM {t} ", f"FROM `{namespace}`.`{t}` ")
    return sql


def warehouse_build(spark: SparkSession, folder: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                    namespaces: tuple[str, str, str] = ("raw", "staging", "marts"),
                    loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Publish raw tables, staging views and the six marts; one row per published object.

    ``root`` places the namespaces (folders ``<root>/<namespace>``) when they do
    not exist yet. Marts other than ``product_performance`` carry ``_loaded_at``;
    ``churn_features`` is stored partitioned by ``as_of_date`` and clustered by
    label and membership.
    """
    raw_ns, stg_ns, mart_ns = namespaces
    for ns in namespaces:
        ensure_namespace(spark, ns, f"{root.rstrip('/')}/{ns}" if root else None)
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    out = []

    for t in STAR_TABLES:
        read_table(spark, folder, t).write.mode("overwrite").saveAsTable(f"`{raw_ns}`.`{t}`")
        out.append((t, "raw"))
    for name, sql in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{stg_ns}`.`{name}` AS {_qualify(sql, raw_ns)}")
        out.append((name, "staging"))

    sales = spark.table(f"`{stg_ns}`.`clean_sales`")
    customers = spark.table(f"`{stg_ns}`.`clean_customers`")
    products = spark.table(f"`{stg_ns}`.`clean_products`")
    stores = spark.table(f"`{stg_ns}`.`clean_stores`")
    dates = spark.table(f"`{stg_ns}`.`clean_dates`")
    totals = marts.purchase_totals(sales, ("product_id", "store_id", "sale_date"))
    built = all_marts(sales, customers, products, stores, dates, as_of, totals)
    ts = F.lit(stamp).cast("timestamp")
    for name in MART_NAMES:
        df = built[name]
        if name != "product_performance":
            df = df.withColumn("_loaded_at", ts)
        w = df
        if name == "churn_features":
            w = df.hint("rebalance", "as_of_date").sortWithinPartitions("is_churned", "loyalty_member")
            w.write.mode("overwrite").partitionBy("as_of_date").saveAsTable(f"`{mart_ns}`.`{name}`")
        else:
            w.write.mode("overwrite").saveAsTable(f"`{mart_ns}`.`{name}`")
        out.append((name, "marts"))

    ns_of = {"raw": raw_ns, "staging": stg_ns, "marts": mart_ns}
    counts = [spark.table(f"`{ns_of[layer]}`.`{name}`").agg(F.lit(name), F.lit(layer), F.count(F.lit(1))) for name, layer in out]
    rows = reduce(DataFrame.union, counts).collect()  # one row per object
    return spark.createDataFrame(rows, "object_name string, layer string, row_count long")


def _warehouse_sql() -> str:
    parts = [f"SELECT '{t}' AS object_name, 'raw' AS layer, count(*) AS row_count FROM {t}" for t in STAR_TABLES]
    parts += [f"SELECT '{n}', 'staging', count(*) FROM ({sql})" for n, sql in STAGING_VIEWS.items()]
    parts += [f"SELECT '{n}', 'marts', count(*) FROM ({getattr(marts, n.upper() + '_SQL')})" for n in MART_NAMES]
    return "\nUNION ALL ".join(parts)


WAREHOUSE_BUILD_SQL = _warehouse_sql()
