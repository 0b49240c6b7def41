"""Repairing the structure of conversations at least cost.

A repaired conversation is empty or has an optional system turn and then pairs of a user
and an assistant turn. Turns may be kept, given another role, deleted or inserted, and
the cheapest way is found by the Viterbi algorithm, in parallel: all turns of the table
form one long sequence, cut into chunks wherever it may be. A chunk starts from a guess
of what the turns beyond it cost, one cost per state. It is run again from its
neighbour's costs until these differ from the earlier ones by a constant only, as that
changes no decision. The edits are then traced forward, in chunks in the same way.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words
from tillstar.llm.storage import written

# Costs of edits, and of leaving a turn that breaks off.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

# States: 0 nothing so far, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_KEEP = ((1, 2, None, None), (None, 2, None, None), (None, None, 3, None), (None, 2, None, None))  # by state and initial: s, u, a, other
_FITS = (2, 2, 3, 2)  # the state after a turn of the user or the assistant, whichever fits
_DONE = 0 | 6 << 8 | 3 << 16 | 0 << 24  # what each state still costs at the end of a conversation, a byte each
_NEW = 12  # added to the code of a conversation's first turn
_SPACES = " \t\n\x0b\f\r"

_CHUNK = "chunk long, first_id long, last_id long, codes binary, rows array<struct<id:long,role:string,text:string,copies:long,fault:string>>"
_SWEEP = "chunk long, codes binary, next long, previous long, earlier binary, start long, out long, ahead binary"
_TRACE = "chunk long, codes binary, next long, previous long, earlier binary, start long, out long, ahead binary, states binary, edits array<string>"


def _faults(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Different turns with their number of ``copies`` and first ``fault``."""
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-(2**63))).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    rows = rows.filter("id is not null").groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("said", F.xxhash64("role", "text"))
    # Only what was said at several turns can repeat an earlier turn.
    again = rows.groupBy("id", "role", "said").agg(F.min("turn").alias("said_first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(again, ["id", "role", "said"], "left")
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("said_first") < F.col("turn"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.select("id", "turn", "role", "text", "copies", fault.alias("fault"))


def _chunks(rows: DataFrame, size: int) -> DataFrame:
    """All turns in order, cut into chunks; the code of a turn says its initial, its fault and if it is a first one."""
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    fate = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    order = ["id", "turn", "role", "text"]
    rows = rows.withColumn("code", (3 * initial + fate).cast("int")).repartitionByRange(*order).sortWithinPartitions(*order).drop("turn")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 30
        for batch in batches:
            for some in words.slices(batch, "text"):
                for i in range(0, len(some), size):
                    part = some.slice(i, size)
                    ids, codes = part["id"].to_numpy(), part["code"].to_numpy().astype(np.uint8)
                    codes[1:] += np.uint8(_NEW) * (ids[1:] != ids[:-1])
                    kept = pa.StructArray.from_arrays([part[c] for c in ("id", "role", "text", "copies", "fault")], ["id", "role", "text", "copies", "fault"])
                    values = [pa.array([chunk]), pa.array([ids[0]]), pa.array([ids[-1]]), pa.array([codes.tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), kept)]
                    yield pa.record_batch(values, ["chunk", "first_id", "last_id", "codes", "rows"])
                    chunk += 1

    return written(rows.mapInArrow(cut, _CHUNK), "turn-chunks")


def _linked(chunks: DataFrame) -> DataFrame:
    """Codes of each chunk, and its neighbours where a conversation goes on across the cut."""
    outer = chunks.groupBy(F.shiftright("chunk", 30).alias("part")).agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).orderBy("part").collect()  # a row a partition
    jumps = chunks.sparkSession.createDataFrame([(a.high, b.low) for a, b in zip(outer[:-1], outer[1:], strict=True)], "chunk long, jump long")
    ends = chunks.select("chunk", F.col("last_id").alias("first_id"), F.substring("codes", -1, 1).alias("earlier")).join(F.broadcast(jumps), "chunk", "left")
    ends = ends.select(F.col("chunk").alias("previous"), F.coalesce("jump", F.col("chunk") + 1).alias("chunk"), "first_id", "earlier")
    across = ends.join(chunks.select("chunk", "first_id"), ["chunk", "first_id"], "left_semi").drop("first_id")
    onward = across.select(F.col("previous").alias("chunk"), F.col("chunk").alias("next"))
    return chunks.select("chunk", "codes").join(onward, "chunk", "left").join(across, "chunk", "left").select("chunk", "codes", "next", "previous", "earlier")


def _settled(chunks: DataFrame, neighbour: str, run, schema: str) -> DataFrame:
    """Run all chunks from a guess, then again from their neighbours' results until no chunk's start changes."""
    table = written(chunks.withColumn("wanted", F.lit(None).cast("long")).mapInArrow(run, schema), "turn-costs")
    while True:
        reached = table.select(F.col("chunk").alias(neighbour), F.col("out").alias("wanted"))
        again = table.join(reached, neighbour, "left")
        if again.filter("wanted != start").isEmpty():
            return table
        table = written(again.mapInArrow(run, schema), "turn-costs")


@lru_cache(maxsize=None)
def _before(code: int, ahead: int) -> tuple[int, ...]:
    """What each state costs before a turn, given the costs after it."""
    initial, fate = divmod(code % _NEW, 3)
    after = ahead.to_bytes(4, "little")
    costs = [DELETE + c for c in after]
    if fate < 2:
        for state, following in enumerate(_KEEP):
            stay = REROLE + after[_FITS[state]]
            if (kept := following[initial]) is not None:
                stay = min(stay, after[kept])
            costs[state] = min(costs[state], stay + TRUNCATED * fate)
    for _ in range(2):
        costs = [min(c, INSERT + costs[_FITS[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def _step_back(code: int, ahead: int) -> int:
    """The same, a byte a state, less the constant that all states share."""
    costs = _before(code, ahead)
    return int.from_bytes(bytes(c - min(costs) for c in costs), "little")


@lru_cache(maxsize=None)
def _edits(code: int, ahead: int, state: int) -> tuple[str, int]:
    """The cheapest edits up to and including a turn, least in ASCII order, and the state after them."""
    initial, fate = divmod(code % _NEW, 3)
    costs, after = _before(code, ahead), ahead.to_bytes(4, "little")
    done = ""
    while costs[state] != DELETE + after[state]:
        kept = _KEEP[state][initial]
        if costs[state] == INSERT + costs[_FITS[state]]:
            done, state = done + "I", _FITS[state]
        elif kept is not None and costs[state] == after[kept] + TRUNCATED * fate:
            return done + "K", kept
        else:
            return done + "R", _FITS[state]
    return done + "D", state


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs ahead of every turn, from a chunk's end to its start."""
    for batch in batches:
        rows = batch.to_pylist()
        for r in rows:
            codes, old = r["codes"], array("I", r.get("ahead") or b"")
            r["start"] = cost = _DONE if r["next"] is None else r["wanted"] or 0
            ahead = old or array("I", bytes(4 * len(codes)))
            for i in range(len(codes) - 1, -1, -1):
                if r.get("out") is not None and ahead[i] == cost:
                    break  # the same but for a constant, and so is all before
                ahead[i] = cost
                cost = _DONE if codes[i] >= _NEW else _step_back(codes[i], cost)
            else:
                r["out"] = cost
            r["ahead"] = ahead.tobytes()
        yield _batch(rows, batch, _SWEEP)


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every turn, from a chunk's start to its end."""
    for batch in batches:
        rows = batch.to_pylist()
        for r in rows:
            codes, ahead, states, edits = r["codes"], array("I", r["ahead"]), bytearray(r.get("states") or b""), r.get("edits")
            again = edits is not None
            if not again:
                states, edits = bytearray(len(codes)), [""] * len(codes)
            r["start"] = state = 0 if r["previous"] is None else r["wanted"] or 0
            for i, code in enumerate(codes):
                if code >= _NEW:
                    state = 0
                if again and states[i] == state:
                    break
                states[i] = state
                edits[i], state = _edits(code, ahead[i], state)
                if codes[i + 1] >= _NEW if i + 1 < len(codes) else r["next"] is None:
                    edits[i] += "|" + "I" * (_DONE.to_bytes(4, "little")[state] // INSERT)
            else:
                r["out"] = state
            r["states"], r["edits"] = bytes(states), edits
        yield _batch(rows, batch, _TRACE)


def _batch(rows: list[dict], like: pa.RecordBatch, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))]))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", chunk: int = 1024) -> DataFrame:
    """The edits that repair each conversation, in the order of ``place``: one row per edit.

    ``edit`` is K (kept), R (given the ``role`` that fits), D (deleted, ``copies`` times)
    or I (inserted, without text). The edits cost least in all; of equally cheap ones
    those come that read least in ASCII order. ``fault`` is the first that holds of blank
    (no text), duplicate (role and text said earlier) and truncated (no ``.!?`` at the
    end); the first two must be deleted. ``illegal`` counts roles that may not follow the
    one before, over the given turns.

    Turns count in order, null first, then by role and text. Null roles and texts are
    empty. A role counts by its initial, s, u or a; others, and empty ones, can't be kept.
    Turns without an id take no part. No turns give no rows.
    """
    chunks = _chunks(_faults(turns, id_col, turn_col, role_col, text_col), min(chunk, 1024))
    costs = _settled(_linked(chunks), "next", _sweep, _SWEEP)
    edits = _settled(costs, "previous", _trace, _TRACE)
    lines = chunks.select("chunk", "rows").join(edits.select("chunk", "codes", "earlier", "states", "edits"), "chunk")
    return lines.mapInArrow(_lines, "conv_id long, place long, edit string, copies long, fault string, illegal long, role string, text string")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, from the turns of a chunk and the edits of each."""
    for batch in batches:
        for r in batch.to_pylist():
            lines, before = [], r["earlier"][0] % _NEW // 3 if r["earlier"] else None
            for turn, code, state, edits in zip(r["rows"], r["codes"], r["states"], r["edits"], strict=True):
                initial = code % _NEW // 3
                if code >= _NEW:
                    before = None
                illegal = before is not None and (before, initial) not in ((0, 1), (1, 2), (2, 1))
                before = initial
                edits, _, after = edits.partition("|")
                given = [(e, 1, turn["fault"]) for e in edits]
                if turn["copies"] > 1:
                    given.append(("D", turn["copies"] - 1, "blank" if turn["fault"] == "blank" else "duplicate"))
                for n, (edit, copies, fault) in enumerate(given + [("I", 1, None) for _ in after]):
                    if edit != "D":
                        state = _KEEP[state][initial] if edit == "K" else _FITS[state]
                    line = {"conv_id": turn["id"], "edit": edit, "copies": copies, "illegal": 0, "fault": None, "text": ""}
                    line["role"] = turn["role"] if edit in "KD" else ("user", "assistant")[state - 2]
                    if edit != "I":
                        line |= {"fault": fault, "text": turn["text"], "illegal": copies if n >= len(edits) else int(illegal)}
                    lines.append(line | {"place": r["chunk"] << 13 | len(lines)})
            yield pa.RecordBatch.from_pylist(lines, _LINE)


_LINE = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("copies", pa.int64()), ("fault", pa.string()), ("illegal", pa.int64()), ("role", pa.string()), ("text", pa.string())]
)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` and what its repair does; both tables name it ``conv_id``.

    Counts of turns by fault, of ``illegal`` roles and of ``gaps`` (turn numbers missing
    between the first and the last), the edits' ``cost``, their letters in order as
    ``audit``, and ``repaired_sha256``, the digest of the repaired turns, each as role,
    colon and text, joined by line ends. A conversation without turns has zeros, no edits
    and the digest of nothing.
    """
    last, first = F.max("turn"), F.min("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(last - first + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    lines = repair_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    found = lines.mapInArrow(_reports, ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"]))
    report = conversations.select(F.col("conv_id").cast("long")).distinct().join(gaps, "conv_id", "left").join(found, "conv_id", "left")
    report = report.fillna(0, ["gaps", *counts]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return report.select("conv_id", "gaps", *counts, "audit", "repaired_sha256")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each conversation from its edits, which come in order; texts are hashed as they pass."""
    current = None
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if current is None or r["conv_id"] != current["conv_id"]:
                done += [current] if current else []
                current = {"conv_id": r["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": [], "digest": hashlib.sha256(), "joint": b""}
            if r["fault"]:
                current[r["fault"]] += r["copies"]
            current["illegal"] += r["illegal"]
            current["cost"] += r["copies"] * {"K": 0, "R": REROLE, "I": INSERT, "D": DELETE}[r["edit"]]
            current["cost"] += TRUNCATED * (r["fault"] == "truncated" and r["edit"] != "D")
            current["audit"].append(r["edit"] * r["copies"])
            if r["edit"] != "D":
                current["digest"].update(current["joint"] + f"{r['role']}:{r['text']}".encode())
                current["joint"] = b"\n"
        if done:
            yield _report_rows(done)
    if current:
        yield _report_rows([current])


def _report_rows(done: list[dict]) -> pa.RecordBatch:
    rows = [r | {"audit": "".join(r["audit"]), "repaired_sha256": r["digest"].hexdigest()} for r in done]
    kinds = [(c, pa.int64()) for c in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([*kinds, ("audit", pa.string()), ("repaired_sha256", pa.string())]))
