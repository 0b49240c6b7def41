"""Words and word-window hashes of whole text columns, computed in numpy on Arrow batches.

A text is split on byte classes of its UTF-8 form, so the work per word is a few
vector operations instead of a Python call. Hashes are 64 bits: equal word
sequences always agree, different ones disagree but for a chance of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_UNSTEP = pow(_STEP, -1, 1 << 64)
_SLICE = 1 << 18  # bytes hashed at a time, to stay in cache
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_bytes(kind: str) -> np.ndarray:
    """Which bytes belong to words: all but blanks, or ASCII letters, digits and all non-ASCII."""
    table = np.ones(256, bool)
    if kind == "blanks":
        table[list(_BLANKS)] = False
    elif kind == "alphanumeric":
        table[:128] = False
        for first, last in ("09", "AZ", "az"):
            table[ord(first) : ord(last) + 1] = True
    else:
        raise ValueError(f"unknown kind of words: {kind}")
    return table


_TABLES = {kind: _word_bytes(kind) for kind in ("blanks", "alphanumeric")}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, _SLICE + 1), _powers(_UNSTEP, _SLICE + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each word, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one entry more than texts
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z, all other bytes unchanged."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def split(texts: pa.Array, kind: str = "blanks", lower: bool = False) -> Words:
    """Words of each text of a string column."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    inside = _TABLES[kind][data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(offsets))  # texts next to each other don't share a word
        begins[offsets[full]] = inside[offsets[full]]
        ends[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = start[i]
        j = max(i + 1, int(np.searchsorted(end, at + _SLICE, "right")))
        size = int(end[j - 1] - at)
        up, down = (_UP, _DOWN) if size <= _SLICE else (_powers(_STEP, size), _powers(_UNSTEP, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[at : at + size]] * up[:size], out=sums[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = words.hash[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_STEP)
        h += words.hash[k : k + n]
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return at, mix(h[at])


def without(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone`` and what follows each up to the next word."""
    _, offsets = text_bytes(texts)
    until = np.append(words.start[1:], len(words.data))[: len(words.start)]
    full = np.diff(words.first) > 0
    until[words.first[1:][full] - 1] = offsets[1:][full]
    step = np.bincount(words.start[gone], minlength=len(words.data) + 1) - np.bincount(until[gone], minlength=len(words.data) + 1)
    keep = np.cumsum(step)[:-1] == 0
    ends = np.append(0, np.cumsum(keep))[offsets].astype(np.int64)
    data, _ = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data[keep])).cast(pa.string())


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text each (or one row)."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(lengths)
    i = 0
    while i < len(total):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + max_bytes, "right")))
        yield batch.slice(i, j - i)
        i = j


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    low = {c.lower() for c in taken}
    while name.lower() in low:
        name = "_" + name
    return name
