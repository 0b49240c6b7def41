"""Removing passages that an earlier document already has.

A passage counts from ``window`` words on. Comparing every window of that length
would shuffle a hash per word, so a first pass hashes shorter windows, and only
where they start at cover positions: word numbers whose remainder modulo 7 is 0,
1 or 3. Any difference between two positions also occurs between two of these
remainders, so two documents that share a passage share a window that starts at a
cover position in both. Around such anchors the second pass extends the match to
full windows and finds the first document of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words

PERIOD, COVER = 7, (0, 1, 3)

_BYTES = 1 << 20  # of text split into words at a time; a word takes many times its length in memory


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Cut out every word that a repeated window covers; add ``n_words`` and ``n_removed``.

    Words are runs of non-blanks. A window of ``window`` words is repeated if the
    same words also stand in a document with a smaller id; windows are judged on
    the texts as given, not on what is left of them. A text keeps the blanks
    between the words it keeps, and one without repeats stays as it is. Null
    texts stay null and have no words; rows with a null id are left alone. Rows
    that repeat an id count as one document. Columns called ``n_words`` or
    ``n_removed`` are replaced; others pass through.

    Work is dealt over ``spark.sql.shuffle.partitions`` tasks, each of which holds
    its share of the hashes; keep that setting in proportion to the data.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_words", "n_removed")
    key = words.free_name(docs.columns, "found_in")
    list_col = words.free_name(docs.columns, "found")

    def with_found(rows: DataFrame, found: DataFrame) -> DataFrame:
        # The same join twice, so that Spark shuffles the texts once if there are no further columns.
        return rows.join(found.toDF(key, list_col), F.col(id_col) == F.col(key), "left")

    texts = docs.select(id_col, text_col)
    anchors = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    shared = _matches(anchors.mapInArrow(_anchors(window, parts), _DEALT), parts, first_too=True)
    near = with_found(texts, shared).select(F.col(key).alias("id"), F.col(text_col).alias("text"), F.col(list_col).alias("found"))
    later = _matches(near.mapInArrow(_windows(window, parts), _DEALT), parts, first_too=False)
    out = with_found(docs, later).withColumn(list_col, _cut(window)(F.col(text_col), F.col(list_col)))
    return out.select(
        *[F.col(f"`{list_col}`.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.col(f"`{list_col}`.n_words").alias("n_words"),
        F.col(f"`{list_col}`.n_removed").alias("n_removed"),
    )


# Hashes on their way to the task that compares them. ``settled`` ones were already
# found repeated among neighbours and only travel back to their documents.
_DEALT = "part int, settled boolean, ids binary, hashes binary"


def _anchors(window: int, parts: int):
    size = window - PERIOD + 1

    def run(batches):
        for batch in batches:
            for many in words.slices(batch, "text", 4 * _BYTES):
                # Compared together, so that repeats among them need not travel, but split a few at a time.
                found = []
                for part in words.slices(many, "text", _BYTES):
                    w = words.split(part["text"])
                    at, h = _covered(w, size)
                    found.append((h, part["id"].to_numpy()[np.searchsorted(w.first, at, "right") - 1]))
                yield from _deal(*(np.concatenate(x) for x in zip(*found, strict=True)), parts, first_too=True)

    return run


def _covered(w: words.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows at cover positions of their text."""
    at, h = words.windows(w, size)
    own = np.searchsorted(w.first, at, "right") - 1
    here = np.isin((at - w.first[own]) % PERIOD, COVER)
    return at[here], h[here]


def _windows(window: int, parts: int):
    """Full windows around the anchors that a text shares."""
    size = window - PERIOD + 1

    def run(batches):
        for batch in batches:
            batch = batch.filter(batch["found"].is_valid())
            for part in words.slices(batch, "text", _BYTES):
                w = words.split(part["text"])
                at, h = _covered(w, size)
                shared = np.unique(_joined(part["found"]))
                at = at[np.isin(h, shared)]
                start = np.maximum(at - PERIOD + 1, w.first[np.searchsorted(w.first, at, "right") - 1])
                near = _spans(start, at + 1, len(w.hash))
                at, h = words.windows(w, window)
                h, at = h[near[at]], at[near[at]]
                ids = part["id"].to_numpy()
                yield from _deal(h, ids[np.searchsorted(w.first, at, "right") - 1], parts, first_too=False)

    return run


def _joined(found: pa.Array) -> np.ndarray:
    """All hashes of a column of binaries."""
    return np.frombuffer(b"".join(found.to_pylist()), np.uint64)


def _spans(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """True at the positions that any of the spans covers."""
    return np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _settle(h: np.ndarray, ids: np.ndarray, first_too: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes by document, which lead their hash's group, and which are repeated.

    The first document of a group counts as repeated only if ``first_too``.
    """
    order = np.lexsort((ids, h))
    h, ids = h[order], ids[order]
    lead = np.diff(h, prepend=~h[:1]) != 0
    once = lead | (np.diff(ids, prepend=ids[:1]) != 0)
    h, ids, lead = h[once], ids[once], lead[once]
    repeated = ~lead
    if first_too and len(h):
        repeated[:-1] |= repeated[1:]
    return h, ids, lead, repeated


def _deal(h: np.ndarray, ids: np.ndarray, parts: int, first_too: bool):
    """Send each hash to its task once; what is repeated already here goes back by document."""
    h, ids, lead, repeated = _settle(h, ids, first_too)
    yield _packed(h[lead], ids[lead], _spread(h[lead], parts), settled=False)
    yield _packed(h[repeated], ids[repeated], _spread(words.mix(ids[repeated].view(np.uint64)), parts), settled=True)


def _spread(h: np.ndarray, parts: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _packed(h: np.ndarray, ids: np.ndarray, part: np.ndarray, settled: bool) -> pa.RecordBatch:
    """One row per part, with its hashes and their documents."""
    order = np.lexsort((ids, part))
    h, ids, part = h[order], ids[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cuts[1:], len(part))[: len(cuts)]
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())
    return pa.record_batch([pa.array(part[cuts]), pa.array(np.full(len(cuts), settled)), cut(ids), cut(h)], ["part", "settled", "ids", "hashes"])


def _matches(dealt: DataFrame, parts: int, first_too: bool) -> DataFrame:
    """``id`` and ``found``: the repeated hashes of each document that has any."""

    def compare(batches):
        h, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            yield batch.filter(batch["settled"])
            fresh = batch.filter(pc.invert(batch["settled"]))
            h.append(_joined(fresh["hashes"]))
            ids.append(_joined(fresh["ids"]).view(np.int64))
        h, ids, _, repeated = _settle(np.concatenate(h), np.concatenate(ids), first_too)
        yield _packed(h[repeated], ids[repeated], _spread(words.mix(ids[repeated].view(np.uint64)), parts), settled=True)

    def by_document(batches):
        rows = [(_joined(b["ids"]).view(np.int64), _joined(b["hashes"])) for b in batches]
        if rows:
            ids, h = (np.concatenate(x) for x in zip(*rows, strict=True))
            order = np.argsort(ids, kind="stable")
            ids, h = ids[order], h[order]
            cuts = np.flatnonzero(np.append(True, np.diff(ids) != 0)[: len(ids)])
            for i in range(0, len(cuts), 1000):
                some = np.append(cuts[i : i + 1000], cuts[i + 1000] if i + 1000 < len(cuts) else len(ids))
                found = [h[a:b].tobytes() for a, b in zip(some[:-1], some[1:], strict=True)]
                yield pa.record_batch([pa.array(ids[some[:-1]]), pa.array(found, pa.binary())], ["id", "found"])

    # Settled hashes already lie with their document's part; the second deal brings the others there.
    compared = dealt.repartitionById(parts, "part").mapInArrow(compare, _DEALT)
    return compared.repartitionById(parts, "part").mapInArrow(by_document, "id long, found binary")


def _cut(window: int):
    """Function of a text and its repeated windows that leaves out the words they cover."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for part in words.slices(pa.record_batch([texts, found], ["text", "found"]), "text", _BYTES):
            w = words.split(part["text"])
            at, h = words.windows(w, window)
            ends = np.searchsorted(at, w.first)
            starts = [np.zeros(0, np.int64)]
            for i in np.flatnonzero(part["found"].is_valid().to_numpy(zero_copy_only=False)):
                own = slice(ends[i], ends[i + 1])
                starts.append(at[own][np.isin(h[own], np.frombuffer(part["found"][i].as_py(), np.uint64))])
            starts = np.concatenate(starts)
            gone = _spans(starts, starts + window, len(w.hash))
            removed = np.append(0, np.cumsum(gone))[w.first]
            text = part["text"]
            if gone.any():
                text = pc.if_else(text.is_valid(), words.without(text, w, gone), text)
            out.append(pa.StructArray.from_arrays([text.cast(pa.string()), pa.array(np.diff(w.first)), pa.array(np.diff(removed))], ["text", "n_words", "n_removed"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return cut
