"""One ``(spark, folder)`` job per corpus operator, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import archives, contamination, language_model, mixing, near_duplicates, neighbours, repeats, top_scores, toxicity, url_filter
from tillstar.session import scratch_path, ship_package
from tillstar.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _bucket(id_col: str, n: int):
    """A document's fixed share of 0 to n-1, by which rows are held out."""
    return F.crc32(F.col(id_col).cast("string")) % n


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out from the fit."""
    ship_package(spark)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(_bucket("doc_id", 5) != 0))
    return docs.select(
        "doc_id",
        F.coalesce(_bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        toxicity.toxicity_score("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item, and those items."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.mark_contamination(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, its sources weighing 1, 2, 3, 1, ..."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"))
    return mixing.mix_sources(sized, size_col="size", max_copies=3).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing passages of 13 words or more that an earlier one has."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeats.remove_repeats(docs, window=13).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents on four-word shingles and mark the one of each group to keep."""
    ship_package(spark)
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal payloads once, and list the records read back from the archives."""
    ship_package(spark)
    target = scratch_path(spark, "archives")
    stored = archives.write_archives(read_table(spark, folder, "pages"), target, least_revisit=0)
    return archives.read_archives(stored, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the address rules, else by its host's link neighbourhood."""
    ship_package(spark)
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    ship_package(spark)
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh is held out from the model's counts."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_bucket("doc_id", 7) == 2, F.lit(False))
    model = language_model.train(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_model.text_scores("text", model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest whole-number scores of every fiftieth embedding among all others."""
    ship_package(spark)
    return top_scores.highest_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
