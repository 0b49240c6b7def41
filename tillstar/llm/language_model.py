"""A bigram language model whose tables are files that every task maps into memory.

The model is a trie of two levels. The first holds the words, sorted by hash, with
their counts; the second holds, for each word, what follows it and how often. Both
keep their sorted keys in Elias-Fano form: low bits as they are, high bits as a bit
string in which a word's successors form one interval. A lookup finds its context's
interval and searches only there. Levels are cut into as many files as there are
shuffle partitions, built by one task each, so their number grows with the data.
"""

from __future__ import annotations

import functools
import json
import tempfile
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words
from tillstar.llm.storage import open_folder
from tillstar.session import scratch_path

END = words.mix(np.array([1], np.uint64))[0]  # stands behind every text, and before it as its context
_HEAD = 1024
_STEPS_PER_DIGIT = 5000  # how finely the log10 of a successor's share is stored
PRIOR_GRID = np.array([1, 3, 10, 30, 100, 300, 1000, 3000, 10_000, 100_000], float)


class SortedKeys:
    """Distinct sorted 64-bit keys in Elias-Fano form."""

    def __init__(self, first: int, shift: int, high: np.ndarray, zeros: np.ndarray, low: np.ndarray):
        self.first, self.shift, self.high, self.zeros, self.low = np.uint64(first), np.uint64(shift), high, zeros, low

    @classmethod
    def encode(cls, keys: np.ndarray) -> SortedKeys:
        first = int(keys[0]) if len(keys) else 0
        rest = keys - np.uint64(first)
        shift = max(0, (int(rest[-1]) if len(keys) else 0).bit_length() - len(keys).bit_length())
        high = (rest >> np.uint64(shift)).astype(np.int64)
        size = len(keys) + (int(high[-1]) + 1 if len(keys) else 0)
        bits = np.zeros(-(-(size + 1) // 64) * 64, bool)
        bits[high + np.arange(len(keys))] = True
        zeros = np.append(0, np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1)))[:-1]
        kind = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if shift <= n)
        low = (rest & np.uint64((1 << shift) - 1)).astype(kind)
        return cls(first, shift, np.packbits(bits, bitorder="little"), zeros.astype(np.uint32), low)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Where the k-th zero of the high bits stands."""
        block = np.searchsorted(self.zeros, k, "right") - 1
        out = np.empty(len(k), np.int64)
        table = self.high.reshape(-1, 8)
        for i in range(0, len(k), 1 << 16):
            part = slice(i, i + (1 << 16))
            seen = np.cumsum(np.unpackbits(table[block[part]], axis=1, bitorder="little") ^ 1, axis=1, dtype=np.uint8)
            out[part] = block[part] * 64 + np.argmax(seen > (k[part] - self.zeros[block[part]])[:, None], axis=1)
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        out = np.full(len(keys), -1, np.int64)
        if not len(self.low):
            return out
        rest = keys - self.first
        bucket = rest >> self.shift
        inside = np.flatnonzero((keys >= self.first) & (bucket < np.uint64(len(self.high) * 8 - len(self.low))))
        bucket, low = bucket[inside].astype(np.int64), (rest[inside] & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(self.low.dtype)
        begin = np.where(bucket > 0, self._zero(np.maximum(bucket - 1, 0)) - (bucket - 1), 0)
        end = limit = self._zero(bucket) - bucket
        while (live := begin < end).any():
            middle = (begin + end) // 2
            less = live & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            begin, end = np.where(less, middle + 1, begin), np.where(live & ~less, middle, end)
        hit = (begin < limit) & (self.low[np.minimum(begin, len(self.low) - 1)] == low)
        out[inside[hit]] = begin[hit]
        return out


def _save(folder: str, keys: SortedKeys, values: np.ndarray) -> str:
    files, root = open_folder(folder)
    path = f"{root}/{uuid.uuid4().hex}"
    arrays = [keys.high, keys.zeros, keys.low, values]
    head = json.dumps([int(keys.first), int(keys.shift), [[a.dtype.str, len(a)] for a in arrays]]).encode()
    with files.open_output_stream(path) as out:
        out.write(head.ljust(_HEAD))
        for a in arrays:
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    return path


@functools.lru_cache(maxsize=None)
def _load(folder: str, path: str) -> tuple[SortedKeys, np.ndarray]:
    """Map a saved table; one that is not on a local path is first copied to an unnamed file."""
    files, _ = open_folder(folder)
    if files.type_name == "local":
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, files.open_input_stream(path) as source:
            while piece := source.read(1 << 24):
                copy.write(piece)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    first, shift, kinds = json.loads(bytes(data[:_HEAD]))
    arrays, at = [], _HEAD
    for kind, n in kinds:
        size = n * np.dtype(kind).itemsize
        arrays.append(data[at : at + size].view(kind))
        at += size + -size % 8
    return SortedKeys(first, shift, *arrays[:3]), arrays[3]


class LanguageModel(NamedTuple):
    """Where the files of both levels lie, and the totals that scores need."""

    folder: str
    words: tuple[str, ...]
    begins: tuple[int, ...]  # number of the first word of each file, and of all words
    tokens: int
    pairs: tuple[str, ...] = ()
    prior: float = 1.0

    @property
    def distinct(self) -> int:
        return self.begins[-1]

    def numbers(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word number (-1: unknown) and count of each hash."""
        found, back = np.unique(h, return_inverse=True)
        number, count = np.full(len(found), -1, np.int64), np.zeros(len(found), np.int64)
        cuts = np.searchsorted(_part(found, len(self.words)), np.arange(len(self.words) + 1))
        for k, path in enumerate(self.words):
            own = slice(cuts[k], cuts[k + 1])
            keys, counts = _load(self.folder, path)
            at = keys.find(found[own])
            number[own] = np.where(at >= 0, at + self.begins[k], -1)
            count[own] = np.where(at >= 0, counts[at] if len(counts) else 0, 0)
        return number[back], count[back]

    def counts_of(self, number: np.ndarray) -> np.ndarray:
        """Counts of words given by number."""
        out = np.empty(len(number), np.int64)
        part = np.searchsorted(self.begins, number, "right") - 1
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(len(self.words) + 1))
        for k, path in enumerate(self.words):
            own = order[cuts[k] : cuts[k + 1]]
            out[own] = _load(self.folder, path)[1][number[own] - self.begins[k]]
        return out

    def shares(self, before: np.ndarray, number: np.ndarray) -> np.ndarray:
        """How often the word follows the one before it, as a share of that one's count."""
        key = _pair_keys(before, number, self.distinct)
        out = np.zeros(len(key))
        known = np.flatnonzero((before >= 0) & (number >= 0))
        part = _part(words.mix(key[known]), len(self.pairs))
        order = np.argsort(part, kind="stable")
        known, cuts = known[order], np.searchsorted(part[order], np.arange(len(self.pairs) + 1))
        for k, path in enumerate(self.pairs):
            own = known[cuts[k] : cuts[k + 1]]
            keys, codes = _load(self.folder, path)
            at = keys.find(key[own])
            out[own[at >= 0]] = 10.0 ** -(codes[at[at >= 0]] / _STEPS_PER_DIGIT)
        return out


def _part(h: np.ndarray, parts: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _pair_keys(before: np.ndarray, number: np.ndarray, distinct: int) -> np.ndarray:
    return before.astype(np.uint64) * np.uint64(distinct) + number.astype(np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts with an end behind each, and where each text begins."""
    w = words.split(texts, lower=True)
    first = w.first + np.arange(len(w.first))
    out = np.full(first[-1], END, np.uint64)
    out[np.arange(len(w.hash)) + w.text_of()] = w.hash
    return out, first[:-1]


def _dealt(keys: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Distinct keys with their counts, one row per part."""
    order = np.lexsort((keys, part))
    keys, part = keys[order], part[order]
    lead = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(part, prepend=-1) != 0))
    counts, keys, part = np.diff(lead, append=len(keys)).astype(np.uint32), keys[lead], part[lead]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cuts[1:], len(part))[: len(cuts)]
    pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())
    return pa.record_batch([pa.array(part[cuts]), pack(keys), pack(counts)], ["part", "keys", "counts"])


def _summed(batches) -> tuple[np.ndarray, np.ndarray]:
    rows = [(np.frombuffer(k, np.uint64), np.frombuffer(n, np.uint32)) for b in batches for k, n in zip(b["keys"].to_pylist(), b["counts"].to_pylist(), strict=True)]
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = (np.concatenate(x) for x in zip(*rows, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    lead = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[lead], np.add.reduceat(counts, lead)


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count words and pairs of neighbours over all texts and write both levels.

    Words are runs of non-blanks, lower-cased (A-Z); a null text is empty. A word's
    probability mixes how often it followed the one before with its overall share;
    how much weight the latter gets is set by how well each pair is predicted by
    the rest of the corpus without it.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_col).alias("text"))
    dealt = "part int, keys binary, counts binary"

    def count_words(batches):
        for batch in batches:
            for some in words.slices(batch, "text", 16 << 20):
                h, _ = _tokens(some["text"])
                yield _dealt(h, _part(h, parts))

    def write_words(batches):
        keys, counts = _summed(batches)
        if len(keys):
            path = _save(folder, SortedKeys.encode(keys), counts)
            yield pa.record_batch([pa.array(_part(keys[:1], parts)), pa.array([path]), pa.array([len(keys)]), pa.array([int(counts.sum())])], ["part", "path", "distinct", "tokens"])

    level = texts.mapInArrow(count_words, dealt).repartitionById(parts, "part").mapInArrow(write_words, "part int, path string, distinct long, tokens long").checkpoint()
    rows = {r.part: r for r in level.collect()}  # one row per file
    empty = _save(folder, SortedKeys.encode(np.zeros(0, np.uint64)), np.zeros(0, np.int64))
    sizes = [rows[k].distinct if k in rows else 0 for k in range(parts)]
    model = LanguageModel(folder, tuple(rows[k].path if k in rows else empty for k in range(parts)), tuple(np.append(0, np.cumsum(sizes)).tolist()), sum(r.tokens for r in rows.values()))

    def count_pairs(batches):
        for batch in batches:
            for some in words.slices(batch, "text", 8 << 20):
                h, _ = _tokens(some["text"])
                number, _ = model.numbers(h)
                before = np.append(model.numbers(np.array([END]))[0], number[:-1])
                key = _pair_keys(before, number, model.distinct)
                yield _dealt(key, _part(words.mix(key), parts))

    def write_pairs(batches):
        keys, counts = _summed(batches)
        if len(keys):
            before, after = (model.counts_of((f(keys, np.uint64(model.distinct))).astype(np.int64)) for f in (np.floor_divide, np.remainder))
            codes = np.minimum(np.rint(-np.log10(counts / before) * _STEPS_PER_DIGIT), 65535).astype(np.uint16)
            overall = after / (model.tokens + model.distinct + 1)
            fit = [float((counts * np.log((counts - 1 + m * overall) / (before - 1 + m))).sum()) for m in PRIOR_GRID]
            path = _save(folder, SortedKeys.encode(keys), codes)
            yield pa.record_batch([pa.array(_part(words.mix(keys[:1]), parts)), pa.array([path]), pa.array([fit])], ["part", "path", "fit"])

    level = texts.mapInArrow(count_pairs, dealt).repartitionById(parts, "part").mapInArrow(write_pairs, "part int, path string, fit array<double>").checkpoint()
    rows = {r.part: r for r in level.collect()}
    prior = PRIOR_GRID[np.argmax(np.sum([r.fit for r in rows.values()], axis=0))] if rows else 1.0
    return model._replace(pairs=tuple(rows[k].path if k in rows else empty for k in range(parts)), prior=float(prior))


def text_scores(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``n_tokens`` with the end, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text: the base by single words with
    one added to every count, the other by the model.
    """

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
        out = [pa.array([], kind)]
        for some in words.slices(pa.record_batch([texts], ["text"]), "text"):
            h, first = _tokens(some["text"])
            number, count = model.numbers(h)
            (end,), (texts_seen,) = model.numbers(np.array([END]))
            before, seen = np.append(end, number[:-1]), np.append(texts_seen, count[:-1])
            overall = (count + 1) / (model.tokens + model.distinct + 1)
            chance = (seen * model.shares(before, number) + model.prior * overall) / (seen + model.prior)
            sums = [np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), np.log10(overall), np.log10(chance))]
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(first, append=len(h))), *map(pa.array, sums)], fields=list(kind)))
        return pa.concat_arrays(out)

    return score(text)
