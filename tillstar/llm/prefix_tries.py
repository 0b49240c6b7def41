"""Statistics of all beginnings that conversations share, from double-array tries.

Conversations are sorted by their turns and cut into shards of neighbours. Each shard
numbers its distinct turns and packs their trie into two arrays: ``base[s] + turn`` is
the slot of the child of slot s, if ``check`` there names s. Only nodes on the paths of a
shard's first and last conversation can go on in another shard. Those are merged between
neighbouring shards, then between groups of them, until one trie is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import written
from tillstar.operators.dims import small_dimension

_FREE = -2
_MERGED = 16  # shards merged at a time, in terms of partitions
_NONE = hashlib.sha256().hexdigest()

_PARTS = (
    "shard long, key binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, length long, first boolean, last boolean, ends_sha256 string, ends string"
)
_TYPES = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in _PARTS.split(", "))])


class DoubleArray(NamedTuple):
    """A trie in two arrays; slot 0 is its root."""

    base: np.ndarray
    check: np.ndarray

    def step(self, state: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The child of each slot under each turn number, or -1."""
        child = self.base[state] + turn
        inside = (child > 0) & (child < len(self.check))
        child = np.where(inside, child, 0)
        return np.where(inside & (self.check[child] == state), child, -1)


def pack(turns: np.ndarray, first: np.ndarray, length: np.ndarray) -> DoubleArray:
    """The trie of sorted sequences; sequence i is ``turns[first[i] : first[i] + length[i]]``."""
    parents, labels, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    at, rows, depth = np.zeros(len(first), np.int64), np.flatnonzero(length), 0
    while len(rows):
        turn, parent = turns[first[rows] + depth], at[rows]
        new = np.append(True, (turn[1:] != turn[:-1]) | (parent[1:] != parent[:-1]))
        at[rows] = nodes + np.cumsum(new) - 1
        parents.append(parent[new])
        labels.append(turn[new])
        nodes += int(new.sum())
        depth += 1
        rows = rows[length[rows] > depth]
    parent, label = np.concatenate(parents), np.concatenate(labels)
    begin = np.flatnonzero(np.append(True, np.diff(parent) != 0)) if len(parent) else np.zeros(0, np.int64)
    children = np.diff(np.append(begin, len(parent)))
    slot, taken = np.zeros(nodes, np.int64), np.zeros(2 * nodes + 64 + int(label.max(initial=0)), bool)
    taken[0], place = True, 1
    for family in np.argsort(-children, kind="stable")[: int((children > 1).sum())].tolist():
        own = np.arange(begin[family], begin[family] + children[family])
        apart = label[own] - label[own].min()
        while True:  # the first place where all children fit
            if place + 64 + apart.max() >= len(taken):
                taken = np.append(taken, np.zeros(len(taken) + int(apart.max()), bool))
            fits = ~taken[np.arange(place, place + 64)[:, None] + apart].any(axis=1) if len(own) < 4096 else ~np.array([taken[place + i + apart].any() for i in range(64)])
            if fits.any():
                break
            place += 64
        place += int(np.argmax(fits))
        slot[own + 1] = place + apart
        taken[place + apart] = True
        place += 1
    single = begin[children == 1]
    free = np.flatnonzero(~taken)[: len(single)]
    slot[single + 1] = np.append(free, len(taken) + np.arange(len(single) - len(free)))
    base, check = np.zeros(slot.max() + 1, np.int64), np.full(slot.max() + 1, _FREE)
    check[0] = -1
    check[slot[1:]] = slot[parent]
    base[slot[parent]] = slot[1:] - label
    return DoubleArray(base, check)


def prefix_nodes(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per distinct beginning (role and text of the first ``depth`` turns) of any conversation.

    ``conv_id`` is its smallest member and names it together with ``depth``;
    ``parent_conv_id`` is that of the beginning one turn shorter (null for the root, which
    has no turns). ``n_convs`` counts members, ``n_children`` the ways to go on,
    ``n_leaves`` the ends without any below or at it. ``saved_tokens`` is what storing
    each turn below or at it once saves, in code points. ``ends_sha256`` is the digest of
    the ids, in order and comma-joined, of those that end here.

    Null roles and texts are empty; null turns come first; rows that repeat a turn are all
    kept, in a fixed order. Rows without an id take no part. Ids that only
    ``conversations`` has stand for conversations without turns. No rows give no root.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("key"), F.length(text).cast("long").alias("length"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    paths = rows.filter("id is not null").groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = paths.select("id", F.col("turns.key").alias("path"), F.col("turns.length").alias("length"))
    paths = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    parts = written(paths.mapInArrow(_shard_nodes, _PARTS), "trie-shards")
    partitions = parts.agg(F.max(F.shiftright("shard", 32))).first()[0]
    done, merged = parts.filter("key is null"), []
    still_open = parts.filter("key is not null").drop("ends")
    while partitions is not None:
        partitions //= _MERGED
        group = F.floor(F.shiftright("shard", 32) / _MERGED).alias("group")
        level = written(still_open.groupBy(group).applyInArrow(_merge(partitions == 0), still_open.schema), "trie-merge")
        merged.append(level.filter("not first and not last"))
        still_open = level.filter("first or last")
        if partitions == 0:
            break
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if not merged:
        return done.select(columns)
    upper = merged[0]
    for level in merged[1:]:
        upper = upper.union(level)
    ends = parts.filter("ends is not null").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    upper = written(upper.drop("ends_sha256").join(ends.mapInArrow(_digests, "key binary, ends_sha256 string"), "key", "left").fillna(_NONE, ["ends_sha256"]), "trie-top")
    names = small_dimension(upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("named")))
    nodes = done.select(*columns, "parent").union(upper.select(*columns, "parent")).join(names, "parent", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named")).select(columns)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each batch of sorted conversations. Those that may go on elsewhere have a ``key``."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        if len(batch):
            yield _nodes(batch, shard)
            shard += 1


def _nodes(batch: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    ids, paths = batch["id"].to_numpy(), batch["path"]
    length = paths.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(length) - length
    keys, sizes = paths.flatten(), batch["length"].flatten().to_numpy(zero_copy_only=False)
    turns = keys.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    trie = pack(turns, first, length)

    n, smallest, size, depth, children, leaves, saved = np.zeros((7, len(trie.check)), np.int64)
    n[0], smallest[0] = len(ids), ids.min()
    state, rows, levels = np.zeros(len(ids), np.int64), np.flatnonzero(length), [np.zeros(1, np.int64)]
    keyed: dict[int, bytes] = {0: b""}  # nodes on the paths of the first and the last conversation
    flags = np.zeros((2, len(trie.check)), bool)
    flags[:, 0] = True
    hashes = [hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16)]
    while len(rows):
        at = first[rows] + len(levels) - 1
        state[rows] = reached = trie.step(state[rows], turns[at])
        begin = np.flatnonzero(np.append(True, np.diff(reached) != 0))
        level = reached[begin]
        n[level], smallest[level] = np.diff(np.append(begin, len(rows))), np.minimum.reduceat(ids[rows], begin)
        size[level], depth[level] = sizes[at[begin]], len(levels)
        for edge, row in enumerate((0, len(ids) - 1)):
            if length[row] >= len(levels):
                hashes[edge].update(keys[int(first[row]) + len(levels) - 1].as_py())
                keyed[int(state[row])] = hashes[edge].digest()
                flags[edge, state[row]] = True
        levels.append(level)
        rows = rows[length[rows] >= len(levels)]
    for level in levels[:0:-1]:
        closed = level[~flags[:, level].any(axis=0)]
        leaves[closed] = np.maximum(leaves[closed], 1)
        saved[closed] += (n[closed] - 1) * size[closed]
        above = trie.check[closed]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[closed])
        np.add.at(saved, above, saved[closed])

    nodes = np.concatenate(levels)
    begin = np.append(np.flatnonzero(np.append(True, np.diff(state) != 0)), len(ids))
    ending = {int(state[a]): ",".join(map(str, ids[a:b].tolist())) for a, b in zip(begin[:-1], begin[1:], strict=True)}
    above = trie.check[nodes].tolist()
    key, parent = [keyed.get(s) for s in nodes.tolist()], [keyed.get(s) for s in above]
    columns = {
        "shard": np.full(len(nodes), shard), "key": key, "parent": parent, "depth": depth[nodes], "conv_id": smallest[nodes],
        "parent_conv_id": pa.array(smallest[above], mask=np.array([p is not None or s < 0 for p, s in zip(parent, above, strict=True)])),
        "n_convs": n[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "length": size[nodes],
        "first": flags[0, nodes], "last": flags[1, nodes],
        "ends_sha256": [None if k is not None else hashlib.sha256(ending.get(s, "").encode()).hexdigest() for s, k in zip(nodes.tolist(), key, strict=True)],
        "ends": [None if k is None else ending.get(s) for s, k in zip(nodes.tolist(), key, strict=True)],
    }
    return pa.RecordBatch.from_pydict(columns, _SCHEMA)


def _merge(all_of_them: bool):
    """Merge the open nodes of neighbouring shards; those inside the merged range are complete."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        low, high = min(r["shard"] for r in rows), max(r["shard"] for r in rows)
        nodes: dict[bytes, dict] = {}
        for r in rows:
            r["first"], r["last"] = (r[edge] and r["shard"] == end and not all_of_them for edge, end in (("first", low), ("last", high)))
            if (node := nodes.setdefault(r["key"], r)) is not r:
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += r[c]
                node["conv_id"] = min(node["conv_id"], r["conv_id"])
                node["first"], node["last"] = node["first"] or r["first"], node["last"] or r["last"]
        for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
            node["shard"] = (low >> 32) // _MERGED << 32
            if not (node["first"] or node["last"]):
                node["n_leaves"] = max(node["n_leaves"], 1)
                node["saved_tokens"] += (node["n_convs"] - 1) * node["length"]
                if above := nodes.get(node["parent"]):
                    above["n_children"] += 1
                    above["n_leaves"] += node["n_leaves"]
                    above["saved_tokens"] += node["saved_tokens"]
        return pa.Table.from_pylist(list(nodes.values()), table.schema)

    return merge


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, whose pieces come in order; no more than a piece is held at a time."""
    key = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for r in batch.to_pylist():
            if r["key"] != key:
                if digest:
                    yield row()
                key, digest = r["key"], hashlib.sha256(r["ends"].encode())
            else:
                digest.update(f",{r['ends']}".encode())
    if digest:
        yield row()
