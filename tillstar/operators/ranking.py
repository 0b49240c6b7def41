"""Global row numbers and quartiles without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. That is
fine for days or stores but not for customers, whose count grows with the
data. ``global_rank`` instead range-partitions the rows on the sort key,
numbers each bucket locally and adds per-bucket offsets computed from a tiny
count table (one row per bucket), so the work stays spread over the cluster.
Because the sort key ends in a unique column, a value shared by a third of all
rows is still split across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.dims import small_dimension
from tillstar.session import stabilize

_LOCAL_MASK = (1 << 33) - 1


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    partition_cols: Sequence[str] = (),
    rank_col: str = "rank",
    total_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order`` within each ``partition_cols`` group.

    ``order`` must be a total order (end it with a unique key) for the result to
    be deterministic. Meant for few groups (none, or a label); many small groups
    are better served by ``Window.partitionBy``. ``total_col``, if given, receives
    the group's row count, which ``ntile`` needs.
    """
    nb = _buckets(df, buckets)
    group_order = [F.col(c).asc_nulls_first() for c in partition_cols]
    keys = group_order + list(order)
    staged = (
        df.repartitionByRange(nb, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    staged = stabilize(staged)

    # One row per bucket: bounded by the bucket count, so safe to broadcast.
    per_bucket = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy()).alias("_all"),
    )
    out = staged.join(F.broadcast(offsets), "_bucket")
    position = F.col("_offset") + F.col("_local")

    if partition_cols:
        groups = staged.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_gn"))
        gbefore = Window.orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
        groups = groups.withColumn("_gstart", F.coalesce(F.sum("_gn").over(gbefore), F.lit(0)))
        cond = [out[c].eqNullSafe(groups[c]) for c in partition_cols]
        out = out.join(small_dimension(groups), cond).drop(*[groups[c] for c in partition_cols])
        rank = position - F.col("_gstart") + 1
        total = F.col("_gn")
    else:
        rank = position + 1
        total = F.col("_all")

    out = out.withColumn(rank_col, rank.cast("int"))
    if total_col:
        out = out.withColumn(total_col, total.cast("long"))
    return out.drop("_bucket", "_local", "_offset", "_all", "_gn", "_gstart")


def ntile_from_rank(rank, total, tiles: int = 4) -> Column:
    """The ``ntile(tiles)`` group of a 1-based rank among ``total`` rows.

    Groups are as equal as possible, earlier groups one larger, exactly as the
    SQL window function numbers them.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    c = m * (q + 1)
    first = F.floor((r + q) / (q + 1))
    rest = m + F.floor((r - c + q - 1) / F.greatest(q, F.lit(1)))
    return F.when(r <= c, first).otherwise(rest).cast("int")


def running_totals(df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows up to and including this one in ``order``.

    Distributed like ``global_rank``: range buckets summed locally, plus the
    totals of all earlier buckets from a one-row-per-bucket table. ``order``
    should be a total order (for example, distinct scores).
    """
    nb = _buckets(df, buckets)
    staged = stabilize(df.repartitionByRange(nb, *order).withColumn("_bucket", F.spark_partition_id()))
    upto = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select("*", *[F.sum(c).over(upto).alias(f"_run_{c}") for c in sum_cols])
    totals = staged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    out = local.join(F.broadcast(offsets), "_bucket")
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_run_{c}") + F.col(f"_off_{c}"))
    return out.drop("_bucket", *[f"_run_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])
