"""Persons behind the customer ids and phone numbers of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import DEDUP_LATEST_SALES_SQL
from tillstar.operators.components import connected_components
from tillstar.session import stabilize


def identified_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals per customer id and phone used together, the phone reduced to its digits.

    Ids that no customer has identify nobody. Sales with neither are left out.
    ``sales`` holds one row per sale.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    totals = sales.groupBy("customer_id", F.when(digits != "", digits).alias("phone")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("net_amount").alias("net_spend"),
        F.min("sale_date").alias("first_seen"), F.max("sale_date").alias("last_seen"),
    )
    known = customers.select("customer_id", F.col("customer_id").alias("known_id")).dropna().distinct()
    return totals.join(known, "customer_id", "left").drop("customer_id").withColumnRenamed("known_id", "customer_id").filter(
        "customer_id is not null or phone is not null")


def resolve_identities(identified: DataFrame) -> DataFrame:
    """``(identity, person)``: which person each customer id (``c:...``) and phone (``p:...``) belongs to.

    Two identities belong together if a sale carries both, or a chain of sales links them.
    """
    customer, phone = F.concat(F.lit("c:"), "customer_id"), F.concat(F.lit("p:"), "phone")
    linked = connected_components(identified.select(customer.alias("a"), phone.alias("b"))).toDF("identity", "person")
    every = identified.select(F.explode(F.array_compact(F.array(customer, phone))).alias("identity")).distinct()
    return every.join(linked, "identity", "left").select("identity", F.coalesce("person", "identity").alias("person"))


def person_summary(identified: DataFrame, identities: DataFrame) -> DataFrame:
    """One row per person: smallest customer id and phone, how many of each, and all their sales."""
    own = F.coalesce(F.concat(F.lit("c:"), "customer_id"), F.concat(F.lit("p:"), "phone"))
    return identified.withColumn("identity", own).join(identities, "identity").groupBy("person").agg(
        F.min("customer_id").alias("customer_id"), F.min("phone").alias("phone_number"),
        F.count_distinct("customer_id").alias("customer_ids"), F.count_distinct("phone").alias("phones"),
        F.sum("sales").alias("sales"), F.sum("net_spend").cast("decimal(20,2)").alias("net_spend"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    ).drop("person")


def customer_identity_resolution(sales: DataFrame, customers: DataFrame, identities_path: str) -> DataFrame:
    """Resolve the buyers of ``sales``, store who is who at ``identities_path``, and sum up each person."""
    identified = stabilize(identified_sales(sales, customers))
    resolve_identities(identified).write.mode("overwrite").parquet(identities_path)
    return person_summary(identified, sales.sparkSession.read.schema("identity string, person string").parquet(identities_path))


CUSTOMER_IDENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE s AS (
  SELECT c.customer_id, nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone, net_amount, sale_date
  FROM ({DEDUP_LATEST_SALES_SQL}) f LEFT JOIN (SELECT DISTINCT customer_id FROM dim_customer) c USING (customer_id)),
e AS (SELECT DISTINCT 'c' || customer_id AS a, 'p' || phone AS b FROM s WHERE customer_id IS NOT NULL AND phone IS NOT NULL),
both_ways AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach AS (SELECT a AS start, a AS node FROM both_ways UNION SELECT start, b FROM reach JOIN both_ways ON node = a),
person AS (SELECT start, min(node) AS person FROM reach GROUP BY start),
k AS (SELECT *, coalesce('c' || customer_id, 'p' || phone) AS own FROM s WHERE customer_id IS NOT NULL OR phone IS NOT NULL)
SELECT min(customer_id) AS customer_id, min(phone) AS phone_number, count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT phone) AS phones, count(*) AS sales, CAST(sum(net_amount) AS DECIMAL(20,2)) AS net_spend,
       min(sale_date) AS first_seen, max(sale_date) AS last_seen
FROM k LEFT JOIN person ON own = start GROUP BY coalesce(person, own)
"""
