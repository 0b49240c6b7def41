"""Filtering pages by their address: explicit rules first, then the link neighbourhood.

Where no rule speaks, a host is judged by the company it keeps. Trust starts at
hosts whose pages rules allow and follows links forward: what good sites link to
tends to be good. Distrust starts at hosts with blocked pages and follows links
backward: what links to bad sites tends to be bad. Both are personalised PageRanks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import free_name

# Under two-letter country endings these are shared by unrelated sites, as in co.uk.
SHARED = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "mil", "ne", "net", "nom", "or", "org")

_ROWS_A_TASK = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and paths from ``path`` on."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an address; empty for null or if it has no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path of an address up to its query or fragment; empty for null or if it has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: list[Rule], url_col: str = "url", html_col: str = "html", threshold: float = 0.0, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (null if none) and the ``verdict``, allow or block.

    The longest rule that fits decides, the first of equals. Else a page is blocked
    if its host's distrust exceeds its trust by more than ``threshold``; a host that
    neither reaches is allowed. Links within a host count for nothing; a host and
    its parent domain count as linked both ways, unless that is an ending such as co.uk.
    Scores spread until they reach no further host and all of them together grow by less
    than a share of ``tolerance``. Existing columns of the four names are replaced. Rules
    become one expression, so keep them to some hundreds.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(reversed(rules), key=lambda r: len(r.name)):  # the last one put around the others is asked first
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, F.lit(r.name)).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    ruled = pages.withColumns({"rule": rule, "verdict": verdict})

    scores = _propagate(_host_links(ruled, html_col), _seeds(ruled), damping, tolerance)
    doubt = scores.groupBy("host").agg(F.sum(F.when(F.col("bad"), F.col("score")).otherwise(-F.col("score"))).alias("doubt"))
    doubted = free_name(ruled.columns, "doubted")
    joined = ruled.join(doubt.filter(F.col("doubt") > threshold).select("host", F.lit("block").alias(doubted)), "host", "left")
    judged = joined.withColumn("verdict", F.coalesce("verdict", doubted, F.lit("allow")))
    return judged.select(*[F.col(f"`{c}`") for c in ruled.columns])


def _seeds(ruled: DataFrame) -> DataFrame:
    """Where trust and distrust start: each host's share of pages under allowing and blocking rules."""
    hosts = ruled.filter("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("verdict") == "allow", 1.0).otherwise(0.0)).alias("good"),
        F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("bad"),
    )
    kinds = F.explode(F.array(F.struct(F.lit(False).alias("bad"), F.col("good").alias("seed")), F.struct(F.lit(True).alias("bad"), F.col("bad").alias("seed"))))
    return hosts.select("host", kinds.alias("k")).select("host", "k.bad", "k.seed").filter("seed > 0").checkpoint()


def _host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """Edges along which each kind of score moves, with the share that takes each edge."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all(html_col, F.lit(_LINK), 1), lambda u: url_host(F.concat(F.lit("http:"), F.regexp_replace(u, "(?i)^https?:", "")))))
    links = pages.select("host", F.explode(targets).alias("to")).groupBy("host", "to").agg(F.count(F.lit(1)).alias("pages"))
    hosts = pages.select("host").distinct()
    parents = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("to"), F.lit(1).cast("long").alias("pages")).filter(F.col("to").contains(".") & ~F.col("to").rlike(rf"^({'|'.join(SHARED)})\.[a-z]{{2}}$"))
    both = links.union(parents).union(parents.select("to", "host", "pages")).filter("host != to and host != '' and to != ''")
    ways = F.explode(F.array(F.struct(F.lit(False).alias("bad"), F.col("host").alias("a"), F.col("to").alias("b")), F.struct(F.lit(True).alias("bad"), F.col("to").alias("a"), F.col("host").alias("b"))))
    edges = both.select(ways.alias("e"), "pages").groupBy("e.bad", "e.a", "e.b").agg(F.sum("pages").alias("pages")).checkpoint()
    out = edges.groupBy("bad", "a").agg(F.sum("pages").alias("all"))
    return edges.join(out, ["bad", "a"]).select("bad", F.col("a").alias("host"), F.col("b").alias("to"), (F.col("pages") / F.col("all")).alias("share")).checkpoint()


def _compact(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in tasks of up to ``_ROWS_A_TASK`` of its ``rows``, if that leaves every core one.

    Each pass over the links shuffles, and every task of a shuffle leaves files of its own.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // _ROWS_A_TASK)))


def _propagate(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of both kinds."""
    most = edges.count() + seeds.count()
    edges, seeds = _compact(edges, most), _compact(seeds, most)
    start = seeds.select("bad", "host", (F.col("seed") * (1 - damping)).alias("score"))
    scores, reached, total = start, 0, 0.0
    while True:
        for _ in range(4):
            moved = edges.join(scores, ["bad", "host"]).select("bad", F.col("to").alias("host"), (F.col("share") * F.col("score") * damping).alias("score"))
            scores = _compact(moved.union(start).groupBy("bad", "host").agg(F.sum("score").alias("score")), most)
        scores = scores.checkpoint()
        now = scores.agg(F.count("host").alias("hosts"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("total")).first()
        if now.hosts == reached and now.total - total <= tolerance * now.total:
            return scores
        reached, total = now.hosts, now.total
