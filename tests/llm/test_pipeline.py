"""Each stage of the corpus pipeline on made-up documents with null, empty, repeated and very long ones."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
_rng = random.Random(11)


def salad(n):
    """Made-up words, so many different ones that texts share none by chance."""
    return " ".join(f"w{_rng.randrange(10**9)}" for _ in range(n))


CLEAN = {i: salad(80) for i in range(100, 140)}
ODD = [(1, None), (2, ""), (3, " \n"), (4, salad(30_000)), (None, salad(20)), (None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels call texts with one made-up word toxic; the benchmark has one usable item."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    labels = [(i, 1, 0) for i in CLEAN] + [(i, 0, 1) for i in range(200, 230)] + [(None, None, None), (1, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("a", ITEM), ("b", None), ("c", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ITEM = salad(15)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 2}" if i != 4 else None, len(t or ""), "own") for i, t in rows], DOCS).repartition(3)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def kept(rows, *gone):
    return sorted((i for i, _ in rows if i not in gone), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, folder):
    rude = [(i, f"{salad(20)} vilestuff {salad(20)} vilestuff") for i in range(200, 231)]
    rows = [*CLEAN.items(), *ODD]
    got = corpus_pipeline.drop_toxic(spark, documents(spark, rows + rude), folder)
    assert got.columns == documents(spark, []).columns and ids(got) == kept(rows)


def test_one_of_each_near_copy_stays(spark, folder):
    rows = [*CLEAN.items(), *ODD]
    copies = [(300, CLEAN[100]), (301, CLEAN[101] + " end"), (102, CLEAN[102])]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows + copies), folder)
    assert got.columns == documents(spark, []).columns and ids(got) == kept(rows)


def test_repeated_passages_are_cut(spark, folder):
    passage = salad(60)
    rows = [*CLEAN.items(), *ODD, (300, f"one {passage} two"), (301, f"three {passage} four"), (302, passage)]
    got = corpus_pipeline.cut_repeats(spark, documents(spark, rows), folder)
    assert got.columns == documents(spark, []).columns and ids(got) == kept(rows, 302)
    texts = {r.doc_id: r for r in got.filter("doc_id is not null").collect()}
    assert texts[300].text == f"one {passage} two" and texts[301].text.split() == ["three", "four"]
    assert texts[301].n_chars == len(texts[301].text) and all(texts[i].text == t for i, t in CLEAN.items())


def test_benchmark_passages_are_cut(spark, folder):
    rows = [*CLEAN.items(), *ODD, (300, f"{CLEAN[100]} {ITEM}"), (301, f"just {ITEM}")]
    got = corpus_pipeline.decontaminate(spark, documents(spark, rows), folder)
    assert got.columns == documents(spark, []).columns and ids(got) == kept(rows, 301)
    texts = {r.doc_id: r.text for r in got.filter("doc_id is not null").collect()}
    assert texts[300].split() == CLEAN[100].split() and all(texts[i] == t for i, t in CLEAN.items())


def test_mix_keeps_its_input_columns(spark, folder):
    rows = [*CLEAN.items(), *ODD]
    docs = documents(spark, rows)
    got = corpus_pipeline.mix(spark, docs, folder)
    assert got.columns[: len(docs.columns)] == docs.columns and got.filter("size != 'own'").count() == 0
    assert 0 < got.count() <= len(rows) and got.filter("copies not between 1 and 3").count() == 0


def test_no_documents(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0
