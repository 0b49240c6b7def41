"""What customers put into one basket, from the tills' receipt journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stabilize


def basket_metrics(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, items, products and spend of every receipt that has lines, with its store and day.

    A line sent twice counts once. Goods brought back are subtracted. Store,
    customer and day are NULL if the journal lacks the receipt.
    """
    once = lines.dropDuplicates(["receipt_id", "line_no"])
    baskets = once.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("items"),
        F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.sum("net_amount").cast("decimal(20,2)").alias("spend"),
    )
    head = receipts.dropDuplicates(["receipt_id"]).select("receipt_id", "store_id", "customer_id", F.to_date("sold_at").alias("sale_date"))
    return baskets.join(head, "receipt_id", "left").select(
        "receipt_id", "store_id", "customer_id", "sale_date", "lines", "items", "products", "spend"
    )


BASKET_METRICS_SQL = """
WITH once AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM receipt_lines),
b AS (SELECT receipt_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS items,
             count(DISTINCT product_id) AS products, CAST(sum(net_amount) AS DECIMAL(20,2)) AS spend
      FROM once GROUP BY receipt_id)
SELECT b.receipt_id, r.store_id, r.customer_id, CAST(r.sold_at AS DATE) AS sale_date, lines, items, products, spend
FROM b LEFT JOIN (SELECT DISTINCT ON (receipt_id) * FROM receipts) r USING (receipt_id)
"""


def product_affinity(lines: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, with support, confidence and lift.

    A basket holds the different products bought (quantity above 0) on one receipt.
    One pass counts baskets, products and pairs together: each basket gives every
    pair of its products, each product paired with itself, and one empty pair.
    """
    bought = lines.filter("quantity > 0 and product_id is not null and receipt_id is not null")
    products = bought.groupBy("receipt_id").agg(F.sort_array(F.collect_set("product_id")).alias("p"))
    pairs = F.expr("flatten(transform(p, (x, i) -> transform(slice(p, i + 1, size(p)), y -> struct(x as a, y as b))))")
    empty = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    counts = stabilize(products.select(F.explode(F.concat(empty, pairs)).alias("pair")).groupBy("pair.a", "pair.b").count())
    baskets = counts.filter("a is null").select(F.col("count").alias("n"))
    single = counts.filter("a = b")
    return (
        counts.filter("a < b")
        .join(single.select("a", F.col("count").alias("n_a")), "a")
        .join(single.select("b", F.col("count").alias("n_b")), "b")
        .join(F.broadcast(baskets), F.lit(True))  # one row
        .select(
            F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("count").alias("baskets_together"),
            (F.col("count") / F.col("n")).alias("support"),
            (F.col("count") / F.col("n_a")).alias("confidence_a_to_b"),
            (F.col("count") / F.col("n_b")).alias("confidence_b_to_a"),
            (F.col("count") / F.col("n_a") * (F.col("n") / F.col("n_b"))).alias("lift"),
        )
    )


PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT receipt_id, product_id FROM receipt_lines WHERE quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT receipt_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
      FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.c AS baskets_together, t.c / n.n AS support,
       t.c / pa.c AS confidence_a_to_b, t.c / pb.c AS confidence_b_to_a, t.c * n.n / (pa.c * pb.c) AS lift
FROM t JOIN p pa ON pa.product_id = t.a JOIN p pb ON pb.product_id = t.b CROSS JOIN n
"""
