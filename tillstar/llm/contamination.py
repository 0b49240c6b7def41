"""Finding and removing benchmark passages in training texts.

The benchmark's items form one suffix automaton over word numbers. Training words
stream through it; its state is the longest run of words, ending here, that some
item contains, so one pass finds every shared window whatever item it comes from.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm import words
from tillstar.llm.storage import written

_PIECE = 256  # words that run through the automaton in one go


class Automaton(NamedTuple):
    """Generalised suffix automaton of some items, in flat arrays of about 50 bytes a word.

    An entry is a window length at one state with the items that have that window
    there. ``entry`` leads from a state to its first entry, ``after`` from an entry to
    the next one among the state's and its ancestors'.
    """

    names: list[str | None]
    vocabulary: np.ndarray  # sorted word hashes
    pairs: np.ndarray  # sorted hashes of neighbouring words
    edges: np.ndarray  # sorted: state * 2**32 + word number
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    entry: np.ndarray
    after: np.ndarray
    sizes: np.ndarray  # of each entry: its window length
    first_item: np.ndarray  # of each entry: where its items begin, with one more at the end
    items: np.ndarray
    window: int
    shortest: int

    def step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The state that each word leads to, or -1."""
        wanted = (state.astype(np.int64) << 32) | word
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return np.where(self.edges[at] == wanted, self.targets[at], -1)


class _Builder:
    """Adds words to the automaton; each state's edges form a chain, so that clones can copy them."""

    def __init__(self) -> None:
        self.edge: dict[int, int] = {}
        self.word, self.target, self.chained = array("i"), array("i"), array("i")
        self.last_edge, self.link, self.length = array("i", [-1]), array("i", [-1]), array("i", [0])

    def next(self, state: int, word: int) -> int:
        e = self.edge.get(state << 32 | word, -1)
        return -1 if e < 0 else self.target[e]

    def _state(self, link: int, length: int) -> int:
        self.last_edge.append(-1)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _join(self, state: int, word: int, target: int) -> None:
        self.edge[state << 32 | word] = len(self.word)
        self.word.append(word)
        self.target.append(target)
        self.chained.append(self.last_edge[state])
        self.last_edge[state] = len(self.word) - 1

    def extend(self, last: int, word: int) -> int:
        """The state of the run that ends at ``last`` followed by ``word``."""
        known = self.next(last, word)
        if known >= 0:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(0, self.length[last] + 1)
        while last >= 0 and self.next(last, word) < 0:
            self._join(last, word, new)
            last = self.link[last]
        if last >= 0:
            q = self.next(last, word)
            self.link[new] = q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
        return new

    def _split(self, p: int, word: int, q: int) -> int:
        """Give the shorter strings of ``q`` a state of their own."""
        clone = self._state(self.link[q], self.length[p] + 1)
        e = self.last_edge[q]
        while e >= 0:
            self._join(clone, self.word[e], self.target[e])
            e = self.chained[e]
        while p >= 0 and self.next(p, word) == q:
            self.target[self.edge[p << 32 | word]] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone


def build_automaton(items: list[tuple[str | None, np.ndarray]], window: int) -> Automaton:
    """``items``: name and word hashes of each; an item below ``window`` words is one window."""
    vocabulary = np.unique(np.concatenate([h for _, h in items]))
    runs = [np.searchsorted(vocabulary, h).tolist() for _, h in items]
    b = _Builder()
    for run in runs:
        last = 0
        for word in run:
            last = b.extend(last, word)
    found: set[tuple[int, int, int]] = set()
    for n, run in enumerate(runs):
        size, state = min(window, len(run)), 0
        for i, word in enumerate(run):
            state = b.next(state, word)
            if i + 1 >= size:
                at = state
                while b.length[b.link[at]] >= size:  # the state whose strings include the last ``size`` words
                    at = b.link[at]
                found.add((at, size, n))
    link, length = np.array(b.link), np.array(b.length)
    windows = np.array(sorted(found))
    starts = np.flatnonzero(np.append(True, (np.diff(windows[:, :2], axis=0) != 0).any(axis=1)))
    owner, sizes = windows[starts, 0], windows[starts, 1]
    entry = np.full(len(length), -1)
    own = np.flatnonzero(np.append(True, np.diff(owner) != 0))
    entry[owner[own]] = own
    after = np.append(np.arange(1, len(owner)), -1)
    ends = np.append(own[1:], len(owner)) - 1  # the last entry of each state goes on with an ancestor's
    last_of = dict(zip(owner[own].tolist(), ends.tolist(), strict=True))
    for state in np.argsort(length, kind="stable").tolist()[1:]:
        above = entry[link[state]]
        if state in last_of:
            after[last_of[state]] = above
        else:
            entry[state] = above
    edges = np.fromiter(b.edge.keys(), np.int64, len(b.edge))
    order = np.argsort(edges)
    return Automaton(
        [name for name, _ in items],
        vocabulary,
        np.unique(np.concatenate([_neighbours(h) for _, h in items])),
        edges[order],
        np.array(b.target)[np.fromiter(b.edge.values(), np.int64, len(b.edge))[order]],
        link.astype(np.int32),
        length.astype(np.int32),
        entry.astype(np.int32),
        after.astype(np.int32),
        sizes.astype(np.int32),
        np.append(starts, len(windows)),
        windows[:, 2].astype(np.int32),
        window,
        min(min(window, len(run)) for run in runs),
    )


def _neighbours(h: np.ndarray) -> np.ndarray:
    return words.mix(h[:-1] * np.uint64(31) + h[1:])


def _member(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sorted_values[np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)] == x


def matches(w: words.Words, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Every benchmark window in some texts: the word after it, and its entry in the automaton.

    Only runs whose words and neighbouring pairs all occur in the benchmark enter
    the automaton; no window can lie outside them. Long runs are cut into pieces that
    overlap by a window less a word, and all pieces advance together.
    """
    n = len(w.hash)
    known = _member(automaton.vocabulary, w.hash)
    begins = known.copy()
    if n > 1:
        joined = known[1:] & known[:-1] & _member(automaton.pairs, _neighbours(w.hash))
        joined[w.first[(w.first > 0) & (w.first < n)] - 1] = False
        begins[1:] &= ~joined
    starts = np.flatnonzero(begins)
    gaps = np.append(np.flatnonzero(~known), n)
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], np.append(starts[1:], n)[: len(starts)])
    pieces = -(-(ends - starts) // _PIECE)
    at = np.repeat(starts, pieces) + _PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    until = np.minimum(at + _PIECE + automaton.window - 1, np.repeat(ends, pieces))
    long = until - at >= automaton.shortest
    at, until = at[long], until[long]
    state, size = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    found_at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at):
        word = np.searchsorted(automaton.vocabulary, w.hash[at])
        target = automaton.step(state, word)
        while len(stuck := np.flatnonzero(target < 0)):  # every word is known, so the root has an edge for it
            state[stuck] = automaton.link[state[stuck]]
            size[stuck] = automaton.length[state[stuck]]
            target[stuck] = automaton.step(state[stuck], word[stuck])
        state, size, at = target, size + 1, at + 1
        entry, where, longest = automaton.entry[state], at, size
        while len(more := np.flatnonzero(entry >= 0)):
            entry, where, longest = entry[more], where[more], longest[more]
            hit = longest >= automaton.sizes[entry]
            found_at.append(where[hit])
            found.append(entry[hit])
            entry = automaton.after[entry]
        on = at < until
        state, size, at, until = state[on], size[on], at[on], until[on]
    return np.concatenate(found_at), np.concatenate(found)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    item_text_col: str = "text",
    window: int = 10,
    remove: bool = False,
    max_share: float = 1.0,
    words_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add to every text its ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` hit.

    Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased
    (A-Z). A window is ``window`` consecutive words of an item, or all words of a
    shorter one. With ``remove``, hit words are cut out of the text, and rows with
    more than ``max_share`` of their words hit are dropped. Null texts have no
    words, items without words match nothing, and items without an id count as
    hits but are not listed. Existing columns of the result's names are replaced.

    The automaton goes to every task, so the benchmark is taken in portions of at
    most ``words_per_pass`` words (or one item), each a pass over the texts; what a
    portion found is stored before the next one starts.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    columns = docs.columns
    state = [words.free_name(columns, "spans"), words.free_name(columns, "listed")]
    found = T.StructType([*docs.schema, T.StructField(state[0], T.BinaryType()), T.StructField(state[1], T.ArrayType(T.StringType()))])
    counted = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType()))])
    portions = _portions(benchmark, item_col, item_text_col, window, words_per_pass)
    automaton = next(portions, None)
    for following in portions:
        docs = written(docs.mapInArrow(_finder(automaton, text_col, state), found), "contamination")
        automaton = following
    return docs.mapInArrow(_marker(automaton, text_col, state, remove, max_share), counted).select(*[F.col(f"`{c}`") for c in columns], "n_words", "n_hit", "items")


def _portions(benchmark: DataFrame, id_col: str, text_col: str, window: int, most: int) -> Iterator[Automaton]:
    """Automata of a bounded number of words each, streamed from the benchmark table."""
    items: list[tuple[str | None, np.ndarray]] = []
    total = 0
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).distinct().orderBy("id", "text")
    for row in rows.toLocalIterator():
        h = words.split(pa.array([row.text], pa.string()), "alphanumeric", lower=True).hash
        if not len(h):
            continue
        if items and total + len(h) > most:
            yield build_automaton(items, window)
            items, total = [], 0
        items.append((row.id, h))
        total += len(h)
    if items:
        yield build_automaton(items, window)


def _found(batch: pa.RecordBatch, text_col: str, state: list[str], automaton: Automaton | None) -> Iterator[tuple[pa.RecordBatch, words.Words, list, list]]:
    """Slices of a batch with their words, and per text the spans (pairs of word numbers) and items found so far."""
    for part in words.slices(batch, text_col):
        w = words.split(part[text_col], "alphanumeric", lower=True)
        spans, items = (part[c].to_pylist() if c in part.schema.names else [None] * len(part) for c in state)
        if automaton and len(w.hash):
            end, entry = matches(w, automaton)
            text = np.searchsorted(w.first, end - 1, "right") - 1
            order = np.argsort(text, kind="stable")
            end, entry, text = end[order], entry[order], text[order]
            bounds = np.append(np.flatnonzero(np.append(True, np.diff(text) != 0)), len(text)) if len(text) else [0]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                i = int(text[a])
                ends = end[a:b] - w.first[i]
                spans[i] = (spans[i] or b"") + np.stack([ends - automaton.sizes[entry[a:b]], ends], 1).tobytes()
                hit = {k for e in np.unique(entry[a:b]) for k in automaton.items[automaton.first_item[e] : automaton.first_item[e + 1]].tolist()}
                items[i] = sorted({*(items[i] or []), *(automaton.names[k] for k in hit if automaton.names[k] is not None)})
        yield part, w, spans, items


def _finder(automaton: Automaton, text_col: str, state: list[str]):
    """Add what a portion of the benchmark finds to what earlier ones found."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, spans, items in _found(batch, text_col, state, automaton):
                kept = {c: part[c] for c in part.schema.names if c not in state}
                yield pa.RecordBatch.from_pydict(kept | {state[0]: pa.array(spans, pa.binary()), state[1]: pa.array(items, pa.list_(pa.string()))})

    return find


def _marker(automaton: Automaton | None, text_col: str, state: list[str], remove: bool, max_share: float):
    """Find, count and cut in one go, so that each text is split into words once."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, w, spans, items in _found(batch, text_col, state, automaton):
                step = np.zeros(len(w.hash) + 1, np.int64)
                for i, found in enumerate(spans):
                    if found:
                        x = np.frombuffer(found, np.int64) + w.first[i]
                        np.add.at(step, x[::2], 1)
                        np.add.at(step, x[1::2], -1)
                hit = np.cumsum(step)[:-1] > 0
                n_words, n_hit = np.diff(w.first), np.diff(np.append(0, np.cumsum(hit))[w.first])
                out = {c: part[c] for c in part.schema.names if c not in state}
                if remove and hit.any():
                    out[text_col] = pc.if_else(part[text_col].is_valid(), words.without(part[text_col], w, hit), part[text_col])
                out |= {"n_words": pa.array(n_words), "n_hit": pa.array(n_hit), "items": pa.array([x or [] for x in items], pa.list_(pa.string()))}
                marked = pa.RecordBatch.from_pydict(out)
                yield marked.filter(pa.array(n_hit <= max_share * n_words)) if remove else marked

    return mark
