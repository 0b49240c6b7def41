"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex: ``edges(a, b)`` to ``(id, component)``.

    Alternates two steps until nothing changes: each vertex links its larger
    neighbours, then its smaller ones, to the smallest it knows of. A group
    shrinks to a star in a number of rounds that grows with the logarithm of its
    length. Both steps are a minimum per vertex and a join, so a vertex with very
    many neighbours is pre-aggregated, and its join can be split. Every round is
    written to the checkpoint folder, which keeps plans short. Rows with a null
    end are left out; with no edges the result is empty.
    """
    known = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).dropna().filter("u > v").distinct().checkpoint()
    while True:
        both = known.select("u", "v").union(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .filter("u > v")
            .distinct()
            .checkpoint()
        )
        # Settled when both tables hold the same edges; sums of hashes compare them in one pass each.
        if _digest(small) == _digest(known):
            break
        known = small
    return small.select(F.col("u").alias("id"), F.col("v").alias("component")).union(small.select("v", "v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
