"""Formatting conversations for training, with shared beginnings stored once.

Conversations that start with the same turns form a prefix tree. The tree is
written depth-first as one token sequence: every turn appears once, however many
conversations go through it. Position ids count from the conversation's start,
and each turn lists the intervals of its ancestors, which are all that its tokens
may attend to besides earlier tokens of their own turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

_NODE = "struct<start:int,end:int,position:int,loss_start:int,loss_end:int,ancestors:array<struct<start:int,end:int>>>"
SEQUENCE = f"tokens array<int>, positions array<int>, nodes array<{_NODE}>, leaves array<struct<conversation:string,node:int>>"


def escape(text: str) -> str:
    """Make control strings harmless: one backslash more between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its escaped text begins and ends."""
    role = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    head = f"{START}{role}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(f"{END}\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def code_points(text: str) -> list[int]:
    """The simplest tokens: one per character."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32).tolist()


def conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, its ``turns`` in order and a ``conversation`` key for equal ones.

    Null roles and texts count as empty. Rows that repeat a turn are all kept, in
    the order of role and text. A null id is a conversation of its own.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    turns = rows.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    turns = turns.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    return turns.withColumn("conversation", F.sha2(F.to_json("turns"), 256))


def prefix_trees(convs: DataFrame, encode: Callable[[str], list[int]] = code_points, max_tokens: int = 1 << 17, trained_role: str = "assistant") -> DataFrame:
    """Token sequences of merged conversations, from the result of ``conversations``.

    Equal conversations are stored once. A sequence closes at ``max_tokens``; a
    conversation that shares turns with one before the cut repeats them, and a
    longer conversation has a sequence to itself. Turns are encoded one by one.
    ``loss_start`` to ``loss_end`` is the text of a turn of ``trained_role``, without
    its markers; both are 0 for other turns. Empty input gives no sequences.
    """
    distinct = convs.groupBy("conversation").agg(F.first("turns").alias("turns"))
    path = distinct.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    parts = int(convs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = path.repartitionByRange(parts, "path", "conversation").sortWithinPartitions("path", "conversation")

    def build(batches):
        tree = _Tree()
        for batch in batches:
            for row in batch.select(["conversation", "turns"]).to_pylist():
                if len(tree.tokens) >= max_tokens:
                    yield tree.batch()
                    tree = _Tree()
                tree.add(row["conversation"], [(t["role"], t["text"]) for t in row["turns"]], encode, trained_role)
        if tree.leaves:
            yield tree.batch()

    return ordered.mapInArrow(build, SEQUENCE)


class _Tree:
    def __init__(self):
        self.tokens, self.positions, self.nodes, self.leaves = [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns from the root to the last leaf, with their nodes

    def add(self, name: str, turns: list[tuple[str, str]], encode, trained_role: str) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            text, begin, end = format_turn(*turn)
            pieces = [encode(x) for x in (text[:begin], text[begin:end], text[end:])]
            above = self.nodes[self.path[-1][1]] if self.path else None
            position = above["position"] + above["end"] - above["start"] if above else 0
            start = len(self.tokens)
            for piece in pieces:
                self.tokens.extend(piece)
            size = len(self.tokens) - start
            self.positions.extend(range(position, position + size))
            ancestors = list(above["ancestors"]) if above else []
            if above:  # neighbouring intervals become one
                joins = ancestors and ancestors[-1]["end"] == above["start"]
                begins = ancestors.pop()["start"] if joins else above["start"]
                ancestors.append({"start": begins, "end": above["end"]})
            loss = (start + len(pieces[0]), start + len(pieces[0]) + len(pieces[1])) if turn[0] == trained_role else (0, 0)
            self.path.append((turn, len(self.nodes)))
            self.nodes.append({"start": start, "end": start + size, "position": position, "loss_start": loss[0], "loss_end": loss[1], "ancestors": ancestors})
        self.leaves.append({"conversation": name, "node": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        node = pa.struct([(c, pa.int32()) for c in ("start", "end", "position", "loss_start", "loss_end")] + [("ancestors", pa.list_(interval))])
        leaf = pa.struct([("conversation", pa.string()), ("node", pa.int32())])
        return pa.record_batch(
            [pa.array([self.tokens], pa.list_(pa.int32())), pa.array([self.positions], pa.list_(pa.int32())), pa.array([self.nodes], pa.list_(node)), pa.array([self.leaves], pa.list_(leaf))],
            ["tokens", "positions", "nodes", "leaves"],
        )


def decode_code_points(tokens: np.ndarray) -> str:
    """Undo ``code_points``."""
    return tokens.astype("<i4").tobytes().decode("utf-32-le", "surrogatepass")


def read_trees(sequences: DataFrame, decode: Callable[[np.ndarray], str] = decode_code_points) -> DataFrame:
    """Every conversation read back from the sequences: ``conversation``, ``formatted``, ``turns``, ``loss_text``.

    ``loss_text`` is what the loss mask covers, unescaped, one string per turn.
    """

    def read(batches):
        for batch in batches:
            for i in range(len(batch)):
                tokens = batch["tokens"][i].values.to_numpy()
                nodes = batch["nodes"][i].as_py()
                starts = {n["start"]: n for n in nodes}
                for leaf in batch["leaves"][i].as_py():
                    own = nodes[leaf["node"]]
                    spans = [*own["ancestors"], own]
                    at, losses = [], []
                    for span in spans:
                        start = span["start"]
                        while start < span["end"]:
                            n = starts[start]
                            at.append(tokens[n["start"] : n["end"]])
                            if n["loss_end"]:
                                losses.append(unescape(decode(tokens[n["loss_start"] : n["loss_end"]])))
                            start = n["end"]
                    formatted = decode(np.concatenate(at))
                    turns = [{"role": r, "text": t} for r, t in parse_turns(formatted)]
                    yield pa.RecordBatch.from_pylist([{"conversation": leaf["conversation"], "formatted": formatted, "turns": turns, "loss_text": losses}], schema)

    schema = pa.schema(
        [("conversation", pa.string()), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.list_(pa.string()))]
    )
    return sequences.mapInArrow(read, "conversation string, formatted string, turns array<struct<role:string,text:string>>, loss_text array<string>")
