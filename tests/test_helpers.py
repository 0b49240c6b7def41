"""Shared helpers: running totals, the broadcast guard and exact rounding."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.functions.numeric import margin_pct, round_ratio
from tillstar.operators.dims import estimated_bytes, small_dimension
from tillstar.operators.ranking import running_totals


def test_running_totals_equal_window_sums(spark):
    rng = random.Random(11)
    rows = [(float(i), rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "s double, v long")
    got = {r.s: r.cum_v for r in running_totals(df, [F.col("s").asc()], ["v"], buckets=5).collect()}
    exp = df.withColumn("c", F.sum("v").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)))
    assert all(got[r.s] == r.c for r in exp.collect())


def test_broadcast_guard_marks_small_and_leaves_large(spark):
    small = small_dimension(spark.range(10))
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert estimated_bytes(spark.range(10)) == 80
    big = spark.range(1000).select(F.explode(F.sequence(F.lit(1), F.lit(300))).alias("x"))
    kept = small_dimension(big, max_bytes=1)
    assert "broadcast" not in kept._jdf.queryExecution().analyzed().toString().lower()


def test_rounding_is_half_away_from_zero_and_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), 1), (Decimal("-1.005"), 1), (Decimal("2.675"), 1), (Decimal("1.00"), 3), (Decimal("5.00"), 0)],
        "a decimal(10,2), n long")
    got = [r.x for r in df.select(round_ratio("a", "n", 2).alias("x")).collect()]
    assert got == [1.01, -1.01, 2.68, 0.33, None]
    m = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00"))], "p decimal(10,2), r decimal(10,2)")
    assert [r.x for r in m.select(margin_pct("p", "r").alias("x")).collect()] == [12.5, None]
