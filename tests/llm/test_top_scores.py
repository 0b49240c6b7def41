"""Highest inner products of whole numbers against brute force, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from tillstar.llm import top_scores
from tillstar.session import ship_package

VECTORS = "vec_id long, embedding array<double>, part string"


def brute_force(rows, k):
    good = {i: [math.floor(256 * v) for v in x] for i, x, _ in rows if i is not None and x and all(v is not None and math.isfinite(v) for v in x)}
    out = []
    for i, q in good.items():
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, x, strict=True)), j) for j, x in good.items() if j != i and len(x) == len(q))
            out += [(i, n + 1, j, max(min(-s, 2**63 - 1), -(2**63))) for n, (s, j) in enumerate(scored[:k])]
    return sorted(out)


def test_scores_match_brute_force(spark):
    ship_package(spark)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(37)], "a") for i in range(300)]
    rows += [(300 + i, rows[i][1], None) for i in range(40)]  # ties
    rows += [(400, None, "a"), (405, [], "a"), (410, [None] * 37, "a"), (415, [math.nan] * 37, "a"), (420, [math.inf] * 37, "a"), (None, rows[0][1], "a")]
    rows += [(425, [0.0] * 37, "a"), (430, [1.0, 2.0], "a"), (431, [-1.0, 0.5], "a"), (435, [3.0], "a")]
    rows += [(500, [1e13, 1.0], "a"), (501, [1e13, 2.0], "a"), (502, [9e12, -7.0], "a")]  # products past every long
    for block in (8192, 64):
        got = top_scores.highest_scores(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, k=7, block=block)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 7)


def test_no_vectors(spark):
    ship_package(spark)
    assert top_scores.highest_scores(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [0.5], "a")], VECTORS)
    assert top_scores.highest_scores(one, F.lit(True)).count() == 0
