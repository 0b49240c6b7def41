"""Exact top-k search by inner product of whole numbers, dimension block by dimension block.

Vectors are stored in blocks by column, one dimension after the other. A search adds
up products a few dimensions at a time. After each step the mass that a candidate and
the query have left bounds what the other dimensions can still add, and candidates
that cannot reach the k-th best score are dropped before the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import written

_EXACT = 2.0**53  # whole numbers up to here have no rounding in double precision
_BLOCKS = "asks boolean, size int, ids binary, columns binary"


def highest_scores(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding", block: int = 8192, step: int = 16
) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components x become floor(``scale`` * x), and the score is the inner product of
    these whole numbers (the nearest long, should it be outside that range). Ties go to
    the smaller id, and a query is no candidate of its own. Vectors that are null or
    empty or hold null or non-finite values take no part; neither do null ids. Of rows
    that repeat an id the smallest vector counts. Vectors of different lengths are
    never compared. ``block`` vectors are searched at a time.
    """
    x = F.col(vector_col)
    fine = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.filter(fine & F.col(id_col).isNotNull())
    row = F.struct(x.cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.select(F.col(id_col).cast("long").alias("id"), row.alias("v")).groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*")
    blocks = written(usable.mapInArrow(_by_column(scale, block), _BLOCKS), "vector-columns")
    candidates, queries = blocks.filter("not asks"), blocks.filter("asks")
    parts = candidates.count()
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    everywhere = queries.select("size", F.col("ids").alias("query_ids"), F.col("columns").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    tiles = everywhere.join(candidates.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).drop("asks"), ["part", "size"])
    best = tiles.mapInArrow(_search(k, step), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_column(scale: float, block: int):
    """Pack vectors of one length into blocks; the queries among them once more in blocks of their own."""

    def packed(asks: bool, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        values = [[asks], [x.shape[1]], [ids.tobytes()], [np.ascontiguousarray(x.T).tobytes()]]
        return pa.record_batch([pa.array(v, t) for v, t in zip(values, (pa.bool_(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["asks", "size", "ids", "columns"])

    def full(ids: list[np.ndarray], asks: list[np.ndarray], x: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, asks, x = np.concatenate(ids), np.concatenate(asks), np.concatenate(x)
        yield packed(False, ids, x)
        if asks.any():
            yield packed(True, ids[asks], x[asks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list, list]] = {}
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                for i in range(0, len(rows), block):
                    part = rows.slice(i, block)
                    kept = waiting.setdefault(size, ([], [], []))
                    if sum(map(len, kept[0])) + len(part) > block:
                        yield from full(*kept)
                        kept = waiting[size] = ([], [], [])
                    values = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    for column, new in zip(kept, (part["id"].to_numpy(), part["asks"].to_numpy(zero_copy_only=False), np.floor(values * scale)), strict=True):
                        column.append(new)
        for kept in waiting.values():
            yield from full(*kept)

    return run


def _left(x: np.ndarray, step: int) -> np.ndarray:
    """Length of each vector's part after 0, ``step``, 2 * ``step`` ... dimensions."""
    mass = np.add.reduceat(x * x, np.arange(0, len(x), step), axis=0)
    return np.sqrt(np.append(np.cumsum(mass[::-1], axis=0)[::-1], np.zeros((1, x.shape[1])), axis=0))


def _scores(query: np.ndarray, x: np.ndarray, added_up: np.ndarray, bound: float) -> np.ndarray:
    """Scores as longs; sums past exact double precision are taken again in Python's whole numbers."""
    if bound < _EXACT:
        return added_up.astype(np.int64)
    q = [int(v) for v in query]
    exact = (sum(a * int(b) for a, b in zip(q, column, strict=True)) for column in x.T)
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in exact], np.int64)


def _search(k: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # per query the highest scores so far and their ids
        for batch in batches:
            for row in batch.to_pylist():
                asked, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                q, x = (np.frombuffer(row[c], np.float64).reshape(row["size"], -1) for c in ("queries", "columns"))
                order = np.argsort(-(x * x).sum(axis=1), kind="stable")  # dimensions with most mass first
                q, x = q[order], x[order]
                q_left, x_left = _left(q, step), _left(x, step)
                start = q[:step].T @ x[:step]
                for i, query in enumerate(asked.tolist()):
                    scores, found = best.get(query, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    reached = float(scores[-1]) if len(scores) == k else -np.inf
                    slack = 1e-9 * q_left[0, i] * x_left[0]  # more than all rounding together
                    alive = np.flatnonzero(ids != query)
                    added_up = start[i, alive]
                    for n in range(1, len(x_left)):
                        open_mass = q_left[n, i] * x_left[n, alive] + slack[alive]
                        least = reached
                        if len(alive) > k:
                            least = max(least, np.partition(added_up - open_mass, len(alive) - k)[len(alive) - k])
                        keep = added_up + open_mass >= least
                        alive, added_up = alive[keep], added_up[keep]
                        if n * step < len(x):
                            added_up = added_up + q[n * step : (n + 1) * step, i] @ x[n * step : (n + 1) * step, alive]
                    new = _scores(q[:, i], x[:, alive], added_up, q_left[0, i] * x_left[0].max())
                    scores, found = np.append(scores, new), np.append(found, ids[alive])
                    top = np.lexsort((found, ~scores))[:k]  # ~ turns the order round and fits every long
                    best[query] = scores[top], found[top]
                if len(best) > 100_000:
                    yield _rows(best)
                    best = {}
        yield _rows(best)

    return run


def _rows(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    scores, found = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best.values())]) for i in (0, 1))
    queries = np.repeat(np.fromiter(best, np.int64, len(best)), [len(b[0]) for b in best.values()])
    return pa.record_batch([pa.array(c) for c in (queries, found, scores)], ["query_id", "vec_id", "score"])
