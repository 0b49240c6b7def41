"""Repairs of damaged conversations against brute force; all conversations are made up."""

import hashlib
import itertools
import random
import re

import pytest

from tillstar.llm import repair
from tillstar.session import ship_package

TURNS = "conv_id long, turn long, role string, text string, fault string"
INSERTS = ["", "u", "a", "ua", "au"]
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """All ways to edit a few turns: the cost, audit and turns of the best."""
    wrong, best = faults(turns), None
    for inserts in itertools.product(INSERTS, repeat=len(turns) + 1):
        for ways in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in wrong]):
            audit, cost, made = "", 0, []
            for i, inserted in enumerate(inserts):
                made += [(NAMES[c], "") for c in inserted]
                audit += "I" * len(inserted)
                if i < len(turns):
                    audit += ways[i][0]
                    cost += 3 * (wrong[i] == "truncated" and ways[i] != "D")
                    if ways[i] != "D":
                        made.append((turns[i][0] if ways[i] == "K" else NAMES[ways[i][1]], turns[i][1]))
            cost += sum(COST[c] for c in audit)
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in made)):
                best = cost, audit, made
    return best


def expected(i, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, numbers = [r[1:] for r in rows], {r[0] for r in rows} - {None}
    wrong = faults(turns)
    cost, audit, made = cheapest(turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
    return (i, gaps, *(wrong.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def report(spark, conversations):
    rows = [(i, *r, "kept out") for i, rows in conversations.items() for r in rows]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return {r.conv_id: tuple(r) for r in repair.repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "Why?", "Well", " ", "No! \n", "𝄞."]))
    some = {i: [(rng.choice([None, *range(7)]), *turn()) for _ in range(rng.randint(0, 3))] for i in range(150)}
    return some | {200: [(3, "user", "Again.")] * 3, 201: [(1, "system", "Be kind.")], 202: [(1, "user", "\x0b"), (9, "user", "")]}


def test_repairs_match_brute_force(spark, conversations):
    ship_package(spark)
    assert report(spark, conversations) == {i: expected(i, rows) for i, rows in conversations.items()}


def test_chunks_change_nothing(spark, conversations):
    """Cuts through conversations, one of which never makes the costs forget where they started."""
    ship_package(spark)
    rng = random.Random(9)
    long = {300: [(n, "user", f"{n}.") for n in range(41)], 301: [(n, rng.choice(["user", "assistant", "system"]), f"{n}{rng.choice('.,')}") for n in range(60)]}
    rows = [(i, *r, "") for i, rows in (conversations | long).items() for r in rows]
    turns = spark.createDataFrame(rows, TURNS)
    columns = ["conv_id", "edit", "copies", "fault", "illegal", "role", "text"]
    whole, cut = ([tuple(r) for r in repair.repair_conversations(turns, chunk=n).orderBy("place").select(columns).collect()] for n in (1024, 7))
    assert whole == cut and len(whole) > 300


def test_no_turns(spark):
    ship_package(spark)
    empty = spark.createDataFrame([], TURNS)
    assert repair.repair_conversations(empty).count() == repair.repair_report(empty, empty).count() == 0
