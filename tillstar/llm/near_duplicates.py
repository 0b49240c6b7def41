"""Groups of near-duplicate texts by one-permutation MinHash.

Every text is hashed once: its word shingles fall into bins, and each bin keeps
its smallest hash. Empty bins borrow from bins that a hash of their own number
picks (optimal densification), so short texts compare fairly. Bins are banded
into buckets; texts that share a bucket become candidates, each linked only to
the bucket's centres, so a bucket of n texts gives about 2n pairs and not n*n/2.
What a bucket's centres leave apart is compared on parity sketches, a few bits per
shingle that never rule out a true link. Candidate links count only if the full
shingle sets confirm them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words
from tillstar.operators.components import connected_components
from tillstar.llm.storage import written

BANDS, BINS_PER_BAND = 24, 4
STAR_ROUNDS = 2
PARITY_WORDS = 32  # 64-bit words of a parity sketch
SLICE = 1 << 20  # bytes of text hashed at a time
BLOCK = 2048  # members of a bucket that one task compares with as many others


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component``, the smallest id of its group.

    Texts are lower-cased (A-Z) and split at blanks. A text's set holds its
    distinct runs of ``shingle_words`` words, or its whole word sequence if it is
    shorter; a text without words is in no group but its own. Two texts are linked
    if their sets' intersection is at least ``similarity`` of their union, and a
    group is what links connect. Equal texts share one set, which is compared
    once. Rows that repeat an id get that id's one group; rows with a null id are
    left out.

    At a similarity of 0.8 a linked pair shares no bucket at a chance of about
    3 in a million. Two rounds link the members of a bucket to its centres. Buckets
    that still hold several groups are then compared in full, in blocks, so no link
    between texts that share a bucket is lost.
    """
    sketches = written(_sketches(docs, id_col, text_col, shingle_words), "sketches")
    worded = sketches.filter("n_shingles > 0")
    # Equal sets are one vertex, whose text is read from the smallest id that has it.
    buckets = worded.groupBy("set").agg(F.first("n_shingles").alias("n"), F.first("bands").alias("bands")).select("set", "n", F.explode("bands").alias("bucket"))
    members = written(buckets.join(buckets.groupBy("bucket").count().filter("count > 1").select("bucket"), "bucket"), "buckets")
    near = worded.join(members.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("id").alias("id"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = written(texts.join(near, "id").mapInArrow(_own_text(shingle_words), "set long, text string, parity array<long>"), "texts")

    # Rows that repeat an id with another text belong together whatever their texts.
    several = worded.groupBy("id").agg(F.min("set").alias("a"), F.max("set").alias("b")).filter("a < b")
    groups = _merged(None, worded.join(several.select("id", "a"), "id").select("a", F.col("set").alias("b")))
    tried = None
    for turn in range(STAR_ROUNDS + 1):
        placed = members.join(groups, "set", "left").select("bucket", "set", "n", F.coalesce("component", "set").alias("component"))
        pairs = _star_pairs(placed, turn, similarity) if turn < STAR_ROUNDS else _remaining_pairs(placed, texts, similarity)
        pairs = (pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs).checkpoint()
        groups = _merged(groups, _confirmed(pairs, texts, shingle_words, similarity).checkpoint())
        tried = pairs.select("a", "b").union(tried) if tried else pairs.select("a", "b")
    # Back from sets to ids; the smallest id names the group.
    placed = sketches.select("id", "n_shingles", "set").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = placed.filter("n_shingles > 0").groupBy("component").agg(F.min("id").alias("name"))
    return placed.join(names, "component", "left").select("id", "n_shingles", F.coalesce("name", "id").alias("component"))


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups(set, component)`` after linking the components ``a`` and ``b``."""
    joined = connected_components(links.toDF("a", "b"))
    if groups is None:
        return joined.toDF("set", "component")
    moved = groups.join(joined.toDF("component", "to"), "component", "left").select("set", F.coalesce("to", "component").alias("component"))
    new = joined.toDF("set", "component").join(groups, "set", "left_anti")  # sets that were alone so far
    return moved.union(new).checkpoint()


def _star_pairs(placed: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Every member of a bucket that holds several groups, with two centres of other groups.

    Pairs whose set sizes alone rule the similarity out are left out.
    """
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), *_centres(turn)).filter("low < high")
    return (
        placed.join(split, "bucket")
        .select("set", "component", "n", F.explode(F.array("centre0", "centre1")).alias("centre"))
        .filter("component != centre.component")
        .filter(F.least("n", "centre.n") >= similarity * F.greatest("n", "centre.n") - 1e-9)
        .select(F.array_sort(F.array(F.struct("set", "component", "n"), F.col("centre"))).alias("pair"))
        .select(F.col("pair")[0]["set"].alias("a"), F.col("pair")[1]["set"].alias("b"), F.col("pair")[0]["component"].alias("of_a"), F.col("pair")[1]["component"].alias("of_b"))
        .distinct()
    )


def _remaining_pairs(placed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of one bucket and different groups that may be similar enough.

    A parity sketch keeps, for each of its bits, whether an odd number of shingles
    falls there. Two sketches differ in at most as many bits as their sets differ
    in shingles, so too many different bits rule a pair out for certain. Large
    buckets are cut into blocks, and each pair of blocks is one unit of work.
    """
    # In a bucket of two, both have met already.
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("set").alias("members")).filter("low < high and members > 2")
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = (
        placed.join(split.select("bucket", blocks.alias("blocks")), "bucket")
        .withColumn("own", F.pmod(F.xxhash64("set"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), F.col("own") == F.col("other"), "own", "set", "n", "component")
        .toDF("cell", "inner", "own", "set", "n", "component")
    )
    sketches = texts.select("set", "parity").dropDuplicates(["set"])
    cells = rows.join(sketches, "set").repartition("cell").sortWithinPartitions("cell")
    share = (1 - similarity) / (1 + similarity)

    def compare(batches):
        for t in _whole_cells(batches):
            cell, own, name, n, group = (t[c].to_numpy() for c in ("cell", "own", "set", "n", "component"))
            inner = t["inner"].to_numpy(zero_copy_only=False)
            parity = t["parity"].flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_WORDS)
            gap = 1
            while len(i := np.flatnonzero(cell[gap:] == cell[:-gap])):
                i = i[(group[i] != group[i + gap]) & (inner[i] | (own[i] != own[i + gap]))]
                i = i[np.bitwise_count(parity[i] ^ parity[i + gap]).sum(1, dtype=np.int64) <= share * (n[i] + n[i + gap]) + 1e-6]
                if len(i):
                    first = name[i] < name[i + gap]
                    a, b = np.where(first, i, i + gap), np.where(first, i + gap, i)
                    yield pa.record_batch([pa.array(x) for x in (name[a], name[b], group[a], group[b])], ["a", "b", "of_a", "of_b"])
                gap += 1

    return cells.mapInArrow(compare, "a long, b long, of_a long, of_b long").distinct()


def _whole_cells(batches):
    """Rows sorted by ``cell``, cut anew so that no cell is split."""
    rest = None
    for batch in batches:
        rest = pa.concat_batches([rest, batch]) if rest else batch
        cell = rest["cell"].to_numpy()
        last = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if len(cell) and cell[0] != cell[-1] else 0
        if last:
            yield rest.slice(0, last)
            rest = rest.slice(last)
    if rest:
        yield rest


def _parity(h: np.ndarray, first: np.ndarray) -> pa.Array:
    """A parity sketch for each set of shingle hashes."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bit = h % np.uint64(64 * PARITY_WORDS)
    table = np.zeros((len(first) - 1) * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(table, owner * PARITY_WORDS + (bit // np.uint64(64)).astype(np.int64), np.uint64(1) << bit % np.uint64(64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(first), dtype=np.int32) * PARITY_WORDS), pa.array(table.view(np.int64)))


def _centres(turn: int) -> list[Column]:
    """Two members of a bucket, smallest by two orders.

    At first the orders are the same in all buckets, so members that share many
    buckets give few pairs. Each round uses four times as many orders, so the few
    members that are still apart meet ever more others.
    """
    own = [F.pmod("bucket", F.lit(4**turn))]
    return [F.min_by(F.struct("set", "component", "n"), F.xxhash64("set", F.lit(2 * turn + k), *own)).alias(f"centre{k}") for k in (0, 1)]


def _shingles(part: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin."""
    w = words.split(part, lower=True)
    at, h = words.windows(w, size)
    owner = np.searchsorted(w.first, at, "right") - 1
    counts = np.diff(w.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):  # the whole sequence of a short text, kept apart from shingles by its length
        whole = np.array([_fold(w.hash[w.first[i] : w.first[i + 1]]) for i in short], np.uint64)
        owner, h = np.append(owner, short), np.append(h, whole)
    order = np.lexsort((h, owner))
    owner, h = owner[order], h[order]
    new = (np.diff(owner, prepend=-1) != 0) | (np.diff(h, prepend=~h[:1]) != 0)
    owner, h = owner[new], h[new]
    return h, np.searchsorted(owner, np.arange(len(part) + 1))


def _set_names(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets; 0 for the empty one."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words.mix(h)))
    return words.mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _fold(h: np.ndarray) -> np.uint64:
    out = np.full(1, len(h), np.uint64)
    for x in h:
        out = words.mix(out * np.uint64(31) + x)
    return out[0]


def _sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    bins = BANDS * BINS_PER_BAND

    def sketch(batches):
        for batch in batches:
            for part in words.slices(batch, "text", SLICE):
                h, first = _shingles(part["text"], size)
                n = np.diff(first)
                owner = np.repeat(np.arange(len(part)), n)
                # The high bits pick the bin; sorted hashes reach a bin's smallest first.
                cell = owner * bins + ((h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
                head = np.diff(cell, prepend=-1) != 0
                table = np.zeros(len(part) * bins, np.uint64)
                table[cell[head]] = h[head]
                table = _densify(table.reshape(-1, bins), n > 0)
                bands = np.zeros((len(part), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(BINS_PER_BAND):
                    bands = words.mix(bands * np.uint64(31) + table[:, k::BINS_PER_BAND])
                yield pa.record_batch(
                    [
                        part["id"],
                        pa.array(n, pa.int64()),
                        pa.array(_set_names(h, first)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    ["id", "n_shingles", "set", "bands"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    return rows.mapInArrow(sketch, "id long, n_shingles long, set long, bands array<long>")


def _densify(table: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first full one in an order fixed by the bin's number."""
    bins = table.shape[1]
    out = table.copy()
    tries = 0
    while (holes := np.argwhere((out == 0) & usable[:, None])).size:
        tries += 1
        step = words.mix(holes[:, 1].astype(np.uint64) * np.uint64(1 << 20) + np.uint64(tries))
        out[holes[:, 0], holes[:, 1]] = table[holes[:, 0], (step % np.uint64(bins)).astype(np.int64)]
    return out


def _own_text(size: int):
    """Keep a text only for the set it has; other texts may carry the same id."""

    def run(batches):
        for batch in batches:
            for part in words.slices(batch, "text", SLICE):
                h, first = _shingles(part["text"], size)
                own = pa.array(_set_names(h, first) == part["set"].to_numpy())
                yield pa.record_batch([part["set"], part["text"], _parity(h, first)], ["set", "text", "parity"]).filter(own)

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Components whose pair of sets, compared in full, is similar enough."""

    def compare(batches):
        for batch in batches:
            for part in words.slices(batch, "text_a", SLICE):
                x, y = _shingles(part["text_a"], size), _shingles(part["text_b"], size)
                keep = []
                for i in range(len(part)):
                    both = np.sort(np.concatenate([h[first[i] : first[i + 1]] for h, first in (x, y)]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(shared >= similarity * (len(both) - shared) - 1e-9)
                yield part.select(["of_a", "of_b"]).filter(pa.array(keep, pa.bool_()))

    texts = texts.select("set", "text").dropDuplicates(["set"])
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("of_a", "of_b", "text_a", "text_b").mapInArrow(compare, "of_a long, of_b long").distinct()
