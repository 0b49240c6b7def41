"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Every stage takes the session, the documents that the stage before it kept, and
the folder with the raw tables, and returns documents again. ``run`` applies all
of them, storing each stage's result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import contamination, mixing, near_duplicates, repeats, toxicity
from tillstar.llm.storage import written
from tillstar.llm.words import free_name
from tillstar.session import ship_package
from tillstar.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones, does not reject."""
    ship_package(spark)
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id.

    Of rows that repeat an id one stays; rows without an id are all kept.
    """
    ship_package(spark)
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=5, similarity=0.8)
    kept = groups.filter("id = component").select(F.col("id").alias("doc_id")).distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.select(docs.columns).union(docs.filter("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has; emptied ones go."""
    ship_package(spark)
    cut = repeats.remove_repeats(docs, window=50)
    return _sized(cut.filter("n_removed = 0 or n_removed < n_words").select(docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those with over half their words in such passages go."""
    ship_package(spark)
    clean = contamination.mark_contamination(docs, read_table(spark, sf_dir, "benchmark"), window=10, remove=True, max_share=0.5)
    return _sized(clean.select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes at all, with their words (``size``, or ``_size`` if that is taken) and the number of ``copies``.

    A null text has no words. Documents without words add nothing to a source and may stay.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    name = free_name(docs.columns, "size")
    return mixing.mix_sources(docs.withColumn(name, size), size_col=name, max_copies=3).filter("copies > 0")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
