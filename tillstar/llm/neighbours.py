"""Exact nearest neighbours of many query vectors, by block products in small integers.

Queries and candidates are packed into blocks, and every pair of blocks is one
tile of work. A tile multiplies the vectors rounded to 8-bit integers, which gives
each inner product with a bound on its error. Only candidates whose upper bound
reaches the k-th best lower bound are computed again in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", block: int = 4096, query_block: int = 1024) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id, and a query is no candidate of its own. Vectors that
    are null, empty or zero, or hold null or non-finite values, take no part; neither
    do null ids. Of rows that repeat an id the smallest vector counts. Vectors of
    different lengths are never compared.
    """
    x = F.col(vector_col)
    fine = F.exists(x, lambda v: v != 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.filter(fine & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), x.cast("array<float>").alias("vector"), is_query.alias("asks"))
    usable = usable.groupBy("id").agg(F.min_by(F.struct("vector", "asks"), "vector").alias("v")).select("id", "v.*").checkpoint()
    blocks = -(-usable.count() // block)
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = usable.filter("asks")
    tiles = (
        _packed(queries, -(-queries.count() // query_block) or 1)
        .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        .join(_packed(usable, blocks), ["block", "size"])
    )
    best = tiles.mapInArrow(_best(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """Blocks of about equal numbers of vectors, each block one row."""

    def pack(table: pa.Table) -> pa.Table:
        flat = np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in table["vector"].chunks])
        first = {c: [table[c][0].as_py()] for c in ("block", "size")}
        return pa.table(first | {"ids": [table["id"].to_numpy().tobytes()], "vectors": [flat.astype(np.float32).tobytes()]}, schema)

    schema = pa.schema([("block", pa.int32()), ("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
    dealt = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.size("vector").alias("size"))
    return dealt.groupBy("block", "size").applyInArrow(pack, "block int, size int, ids binary, vectors binary")


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, the length of what they stand for and of the rounding error."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    meant = whole * scale[:, None]
    return whole, scale, np.linalg.norm(meant, axis=1), np.linalg.norm(x - meant, axis=1)


def _best(k: int):
    def run(batches):
        heaps: dict[int, list[tuple[float, int]]] = {}  # per query the k best so far, the worst on top
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                asked, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                q, x = (np.frombuffer(row[c], np.float32).reshape(-1, size).astype(np.float64) for c in ("queries", "vectors"))
                (qi, qs, ql, qe), (xi, xs, xl, xe) = _rounded(q), _rounded(x)
                # Products of 8-bit numbers stay exact in 32-bit floats up to 1040 terms, in 64-bit ones beyond.
                exact = np.float32 if size <= 1040 else np.float64
                near = (qi.astype(exact) @ xi.astype(exact).T).astype(np.float64) * qs[:, None] * xs
                error = qe[:, None] * (xl + xe) + ql[:, None] * xe + 1e-9 * (ql + qe)[:, None] * (xl + xe)
                for i, query in enumerate(asked.tolist()):
                    other = ids != query
                    low = (near[i] - error[i])[other]
                    heap = heaps.setdefault(query, [])
                    least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
                    if len(heap) == k:
                        least = max(least, heap[0][0])
                    left = np.flatnonzero(other & (near[i] + error[i] >= least))
                    scores = (x[left] * q[i]).sum(axis=1)
                    for j in np.lexsort((ids[left], -scores))[:k].tolist():
                        item = (float(scores[j]), -int(ids[left[j]]))
                        if len(heap) < k:
                            heapq.heappush(heap, item)
                        elif item > heap[0]:
                            heapq.heapreplace(heap, item)
                if len(heaps) > 100_000:
                    yield _rows(heaps)
                    heaps = {}
        yield _rows(heaps)

    return run


def _rows(heaps: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
    rows = [(query, -vec, score) for query, heap in heaps.items() for score, vec in heap]
    columns = list(zip(*rows, strict=True)) if rows else [(), (), ()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])
