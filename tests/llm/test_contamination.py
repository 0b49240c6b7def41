"""Benchmark passages against brute force, on made-up texts of few different words."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillstar.llm import contamination
from tillstar.session import ship_package


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text, window):
    w = split(text)
    size = min(window, len(w))
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} - {()}


def brute_force(texts, items, window):
    """Per text: its number of words, those in windows, and the items found."""
    out = {}
    for i, text in texts:
        w, hit, found = split(text), set(), set()
        for name, item in items:
            for x in windows(item, window):
                for k in range(len(w) - len(x) + 1):
                    if tuple(w[k : k + len(x)]) == x:
                        hit.update(range(k, k + len(x)))
                        found.add(name)
        out[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    salad = lambda n, letters="abc": " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, salad(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, "."), (None, salad(12)), (22, "A-b Ü1"), (0, salad(9))]
    items = [x for x in items if len(split(x[1])) not in (1, 2)]
    texts = [(i, salad(rng.randint(0, 80), "abcd")) for i in range(60)] + [(100, None), (101, ""), (102, "x a B, ü1 Ü1"), (103, salad(5000, "abcdef")), (103, items[0][1])]
    return texts[:-1], items


@pytest.mark.parametrize("words_per_pass", [1_000_000, 40])
def test_hits_match_brute_force(spark, tables, words_per_pass):
    ship_package(spark)
    texts, items = tables
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, spans string")
    found = contamination.mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), window=6, words_per_pass=words_per_pass)
    assert found.columns == ["doc_id", "text", "spans", "n_words", "n_hit", "items"] and found.filter("spans != 'kept'").count() == 0
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == brute_force(texts, items, 6)


def test_texts_are_split_once(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    plan = contamination.mark_contamination(docs, items, remove=True, max_share=0.5).filter(F.col("n_hit") > 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def test_long_runs_are_cut_without_losing_windows(monkeypatch, tables):
    import pyarrow as pa

    from tillstar.llm import words

    texts, items = tables
    automaton = contamination.build_automaton([(str(n), words.split(pa.array([t]), "alphanumeric", lower=True).hash) for n, t in items if split(t)], 6)
    w = words.split(pa.array([t for _, t in texts], pa.string()), "alphanumeric", lower=True)
    whole = set(zip(*(x.tolist() for x in contamination.matches(w, automaton)), strict=True))
    monkeypatch.setattr(contamination, "_PIECE", 2)
    assert whole == set(zip(*(x.tolist() for x in contamination.matches(w, automaton)), strict=True)) and whole
