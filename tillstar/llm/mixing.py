"""Drawing sources into a training mix at target weights.

A source's target sets how often each of its documents should occur on average,
say 1.4 times. Every document gets the whole part, and whether it occurs once more
is decided by pivotal rounding: two open documents pass words between them at
random until one is settled at all or nothing, and the other goes on to meet the
next. Nothing is lost on the way, so a source misses its target by less than one
document, and small documents then make up for what that one leaves. Documents meet
in blocks, and what is left open of each block meets in the next, smaller level, so no
task sees more than a block at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64  # documents that meet in one task's array, on average
SPARE = 6  # documents of each source, order of size and number of copies that may make up for a miss


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: tuple[int, ...] = (1, 2, 3),
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to take of each row.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together
    they are to take as many words as there are; a target stops at ``max_copies``
    times the source's size, and what is above is shared again by weight among the
    rest. Sizes must not be negative; null counts as 0. The draw depends only on
    ids, sizes and ``seed``. Rows that agree in id, source and size get one common
    decision. Existing columns of the three names are replaced.
    """
    # Whole rows as one column, so that none of theirs clashes with the names used here.
    docs = docs.drop("source_size", "target", "copies")
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    units = docs.groupBy(F.col(source_col).alias("source"), F.col(id_col).alias("id"), size.alias("one")).agg(F.count(F.lit(1)).alias("rows"))
    units = units.withColumn("size", F.col("one") * F.col("rows")).checkpoint()
    sources = _targets(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("id").alias("n")), weights, max_copies).checkpoint()

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    open_units = units.join(sources.withColumn("source_key", F.col("source")).drop("source"), F.col("source").eqNullSafe(F.col("source_key"))).select(
        "source", "source_size", "target", F.ceil(F.col("n") / BLOCK).alias("blocks"),
        F.struct("size", "one", "id", F.floor(rate).alias("whole"), (F.col("size") * (rate - F.floor(rate))).alias("open")).alias("unit"),
    )
    most = sources.agg(F.max("n")).first()[0] or 0
    settled = []
    for level in range(max(1, math.ceil(math.log(max(most, 2), BLOCK / 2)) + 1)):
        block = F.pmod(F.xxhash64("unit.id", "unit.one", F.lit(seed), F.lit(level)), F.col("blocks"))
        met = (
            open_units.groupBy("source", "source_size", "target", "blocks", block.alias("block"))
            .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
            .withColumn("units", _meet(F.col("units"), seed, level))
            .checkpoint()
        )
        settled.append(met.select("source", "source_size", "target", F.explode("units.settled").alias("unit")))
        last = F.col("blocks") == 1
        # The one document that a whole source leaves open goes to the nearer side.
        left = F.col("units.carry")
        nearer = left.withField("whole", left["whole"] + (2 * left["open"] >= left["size"]).cast("long")).withField("open", F.lit(0.0))
        settled.append(met.filter(last).select("source", "source_size", "target", nearer.alias("unit")))
        open_units = met.filter(~last).select("source", "source_size", "target", F.ceil(F.col("blocks") / BLOCK).alias("blocks"), left.alias("unit"))
        if not level and most <= BLOCK:
            break
    drawn = settled[0]
    for more in settled[1:]:
        drawn = drawn.union(more)
    # Documents without words count as full when they meet others, so only they can pass the limit.
    copies = F.least(F.col("unit.whole"), F.lit(max_copies)).alias("copies")
    drawn = drawn.select("source", "source_size", "target", "unit.id", "unit.one", "unit.size", copies).checkpoint()
    changes = _made_up(drawn, max_copies).select(F.col("source").alias("of"), F.col("id").alias("changed"), F.col("one").alias("words"), "change")
    same = F.col("source").eqNullSafe(F.col("of")) & F.col("id").eqNullSafe(F.col("changed")) & (F.col("one") == F.col("words"))
    drawn = drawn.join(changes, same, "left").select("source", "source_size", "target", "id", "one", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"), F.col(id_col).alias("key"), size.alias("words"))
    same = F.col("of").eqNullSafe(F.col("source")) & F.col("key").eqNullSafe(F.col("id")) & (F.col("words") == F.col("one"))
    return rows.join(drawn, same).select("row.*", "source_size", "target", "copies")


def _made_up(drawn: DataFrame, max_copies: int) -> DataFrame:
    """Documents to take once more or once less (``change``), so that sources come nearer their targets.

    Of each order of size, a few documents offer themselves, taken and left out ones alike. From the largest down, each
    is added or removed if that brings the source nearer.
    """
    missed = drawn.groupBy(F.col("source").alias("of")).agg(F.first("target").alias("wanted"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    missed = missed.select("of", (F.col("wanted") - F.col("taken")).alias("miss"))
    useful = (F.col("size") > 0) & (F.col("size") < 2 * F.abs("miss"))
    offered = drawn.join(missed, F.col("source").eqNullSafe(F.col("of"))).filter(useful).withColumn("order", F.floor(F.log2("size")))
    unit = F.struct("size", "id", "one", "copies")
    some = offered.groupBy("source", "miss", "order", "copies").agg(*[F.min_by(unit, F.xxhash64("id", "one", F.lit(k))).alias(f"unit{k}") for k in range(SPARE)])
    units = F.array_distinct(F.flatten(F.collect_list(F.array(*[f"unit{k}" for k in range(SPARE)]))))
    by_source = some.groupBy("source", "miss").agg(F.sort_array(units, asc=False).alias("units"))
    by_source = by_source.withColumn("used", F.transform(F.slice("units", 1, 0), lambda u: F.struct(u.alias("unit"), F.lit(0).alias("change"))))

    def step(state: Column, new: Column) -> Column:
        more = state["open"] > 0
        fits = (new["size"] < 2 * F.abs(state["open"])) & F.when(more, new["copies"] < max_copies).otherwise(new["copies"] > 0)
        change = F.when(more, 1).otherwise(-1)
        used = F.concat(state["used"], F.array(F.struct(new.alias("unit"), change.alias("change"))))
        return F.struct(F.when(fits, state["open"] - change * new["size"]).otherwise(state["open"]).alias("open"), F.when(fits, used).otherwise(state["used"]).alias("used"))

    used = F.aggregate("units", F.struct(F.col("miss").alias("open"), F.col("used")), step)["used"]
    return by_source.select("source", F.explode(used).alias("u")).select("source", "u.unit.id", "u.unit.one", "u.change")


def _targets(sources: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Add each source's ``target``: one row per source, so ordered windows over all of them stay small."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * max_copies
    )
    # Words per weight if the sources that fill up first have stopped; the highest such level is the final one.
    later = Window.orderBy((F.col("most") / F.col("weight")).asc(), F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    before = F.sum("most").over(everywhere) - F.sum("most").over(later)
    level = (F.sum("source_size").over(everywhere) - before) / F.sum("weight").over(later)
    leveled = weighed.withColumn("level", level)
    return leveled.withColumn("level", F.max("level").over(everywhere)).select(
        "source", "source_size", "n", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")
    )


def _meet(units: Column, seed: int, level: int) -> Column:
    """Let the documents of a block meet, large ones first: ``settled`` ones and the last one open, ``carry``.

    As each meets one of about its own size, what stays open at the end is mostly small.
    """

    def step(state: Column, new: Column) -> Column:
        old = state["carry"]
        total = old["open"] + new["open"]
        # Words pass up (to the old one) or down until one of the two is full or empty.
        up = F.least(old["size"] - old["open"], new["open"])
        down = F.least(old["open"], new["size"] - new["open"])
        luck = F.pmod(F.xxhash64(old["id"], old["one"], new["id"], new["one"], F.lit(seed), F.lit(level)), F.lit(1 << 52)) / float(1 << 52)
        to_old = luck * (up + down) < down
        full = lambda unit: unit.withField("whole", unit["whole"] + 1).withField("open", F.lit(0.0))
        empty = lambda unit: unit.withField("open", F.lit(0.0))
        keeps = lambda unit, words: unit.withField("open", words)
        old_full, new_full = total >= old["size"], total >= new["size"]
        done = F.when(to_old, F.when(old_full, full(old)).otherwise(empty(new))).otherwise(F.when(new_full, full(new)).otherwise(empty(old)))
        left = F.when(to_old, F.when(old_full, keeps(new, total - old["size"])).otherwise(keeps(old, total))).otherwise(
            F.when(new_full, keeps(old, total - new["size"])).otherwise(keeps(new, total))
        )
        return F.struct(left.alias("carry"), F.concat(state["settled"], F.array(done)).alias("settled"))

    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), F.struct(units[0].alias("carry"), F.slice(units, 1, 0).alias("settled")), step)
