"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all ways to repeat or drop its
documents that reach the target, the one closest to the corpus (smallest relative
entropy) takes document i at the rate ``min(2, exp(lambda * size_i))``, where
``lambda`` solves the convex dual problem of the source's word constraint.  Newton
steps find every source's ``lambda`` at once: each step is one aggregate over a
compact table of document sizes.  So long documents give way first when a source
shrinks, and are repeated first when it grows.

Rates become whole copies by systematic rounding inside small blocks of documents
sorted by size, and two repair steps then move single documents to close what is
left of each source's gap.  All of it is hash based: reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_COPIES = 2
BLOCK_ROWS = 5_000
STEPS = 20
TOLERANCE = 1e-6
REPAIRS = 2


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """One row per source: source, docs, source_size, target.

    ``weights`` repeat over the sources in code-point order, null last.  Sources
    share ``budget`` times all words by weight; none gets over ``MAX_COPIES`` times
    its own, and what it can't take is shared among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("docs").alias("docs"), F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    sources = stage(sources.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_COPIES)) * F.col("source_size")), "mix-sources")
    total = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = -1.0
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        higher = (total - taken) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("most"), F.lit(max(level, 0.0)) * F.col("weight")))


def _rate(multiplier: Column, tilt: Column) -> Column:
    return F.least(F.exp(multiplier * tilt), F.lit(float(MAX_COPIES)))


def solve_dual(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``multiplier``, at which the rates give each source its target.

    Newton steps on the logarithm of the words taken, kept inside a bracket that
    each step narrows; they stop once every source is within ``TOLERANCE``.  The first
    bracket holds the solution: below it, ``x * exp(multiplier * x)`` is too small for
    any x, and above it every document with a word is taken ``MAX_COPIES`` times.
    """
    target, words, multiplier = F.col("target"), F.col("source_size"), F.col("multiplier")
    ratio = F.when((target > 0) & (words > 0), F.ln(target / words)).otherwise(0.0)
    state = stage(sources.withColumns({
        "mean_size": words / F.col("docs"),
        "low": F.when((target > 0) & (target < words), -words / (math.e * target)).otherwise(0.0),
        "high": F.when(target > words, math.log(MAX_COPIES) * words / F.col("docs")).otherwise(0.0),
        "multiplier": F.when(target >= F.col("most"), math.log(MAX_COPIES) * words / F.col("docs")).otherwise(ratio)}), "mix-dual")
    mass, rate = F.col("size") * F.col("docs"), _rate(multiplier, _tilt())
    gap = F.col("taken") - target
    for _ in range(STEPS):
        known = state.select(F.col("source").alias("known_source"), "mean_size", "multiplier")
        moved = sizes.join(known, F.col("source").eqNullSafe(F.col("known_source"))).groupBy(F.col("source").alias("moved_source")).agg(
            F.sum(mass * rate).alias("taken"), F.sum(F.when(rate < MAX_COPIES, mass * rate * _tilt()).otherwise(0.0)).alias("slope"))
        low = F.when(gap < 0, multiplier).otherwise(F.col("low"))
        high = F.when(gap > 0, multiplier).otherwise(F.col("high"))
        newton = multiplier - F.ln(F.col("taken") / target) * F.col("taken") / F.col("slope")
        done = (target <= 0) | (words <= 0) | (F.abs(gap) <= TOLERANCE * target)
        better = F.when(done, multiplier).when((F.col("slope") > 0) & newton.between(low, high), newton).otherwise((low + high) / 2)
        state = stage(state.join(moved, F.col("source").eqNullSafe(F.col("moved_source"))).select(
            "source", "docs", "source_size", "most", "target", "mean_size", low.alias("low"), high.alias("high"),
            better.alias("multiplier"), done.alias("done")), "mix-dual")
        if state.filter(~F.col("done")).isEmpty():
            break
    return state


def _tilt() -> Column:
    """The size in units of the source's mean, which keeps the multipliers of all sources alike."""
    return F.coalesce(F.try_divide(F.col("size"), F.col("mean_size")), F.lit(0.0))


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents with their rate and whole copies, rounded inside blocks of a source."""
    scale = 1 << 30
    rate = F.when(F.col("target") >= F.col("most"), float(MAX_COPIES)).otherwise(_rate(F.col("multiplier"), _tilt()))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("docs") / BLOCK_ROWS))
    rated = docs.withColumns({
        "rate": rate, "parts": F.round(rate * scale).cast("bigint"),
        "block": F.pmod(F.xxhash64("doc_id", F.lit("block")), blocks)})
    # the sum grows through the block, and a copy falls wherever it passes a whole number
    order = Window.partitionBy("source", "block").orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.pmod(F.xxhash64("source", "block", F.lit("start")), F.lit(scale))
    after = F.sum("parts").over(order) + start
    copies = F.floor(after / scale) - F.floor((after - F.col("parts")) / scale)
    return rated.withColumn("copies", F.least(copies, F.lit(MAX_COPIES)).cast("int"))


def _repaired(rounded: DataFrame) -> DataFrame:
    """Give or take one copy of the document that best closes each source's gap."""
    gap = F.col("gap")
    gaps = rounded.groupBy("source").agg(F.first("target").alias("goal"), F.sum(F.col("copies") * F.col("size")).alias("taken")).select(
        F.col("source").alias("gap_source"), (F.col("goal") - F.col("taken")).alias("gap"))
    near = F.col("source").eqNullSafe(F.col("gap_source"))
    free = F.when(gap > 0, F.col("copies") < MAX_COPIES).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs(gap) - F.col("size"))
    best = rounded.join(gaps, near).filter(free & (left < F.abs(gap))).groupBy("gap_source").agg(
        F.min(F.struct(left.alias("left"), F.col("doc_id").alias("doc_id"), F.signum(gap).cast("int").alias("change"))).alias("best"))
    chosen = best.select("gap_source", F.col("best.doc_id").alias("best_doc"), "best.change")
    change = F.coalesce(F.col("change"), F.lit(0))
    return rounded.join(chosen, near & F.col("doc_id").eqNullSafe(F.col("best_doc")), "left").withColumn(
        "copies", F.greatest(F.lit(0), F.least(F.lit(MAX_COPIES), F.col("copies") + change))).select(*rounded.columns)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size, source_size, target, rate, copies (0 to 2) and
    taken (copies x size).  A null source is a source; null and empty texts have
    size 0 and take part without counting; an empty table gives an empty table.
    Rows with equal doc_id are rounded one by one.
    """
    narrow = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-docs")
    sizes = stage(narrow.groupBy("source", "size").agg(F.count("*").alias("docs")), "mix-sizes")
    solved = solve_dual(sizes, source_targets(sizes, weights, budget)).withColumnRenamed("source", "solved_source")
    near = narrow["source"].eqNullSafe(solved["solved_source"])
    rounded = stage(_blocks(narrow.join(solved, near)).select("doc_id", "source", "size", "source_size", "target", "rate", "copies"), "mix-copies")
    for _ in range(REPAIRS):
        rounded = _repaired(rounded)
    return rounded.withColumn("taken", (F.col("copies") * F.col("size")).cast("bigint"))


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as the mix takes it."""
    mix = mix_sources(docs, weights, budget).groupBy(F.col("doc_id").alias("mix_doc"), F.col("source").alias("mix_source")).agg(
        F.max("copies").alias("copies")).filter("copies > 0")
    copies = mix.select("mix_doc", "mix_source", F.explode(F.sequence(F.lit(1), "copies")))
    near = docs["doc_id"].eqNullSafe(copies["mix_doc"]) & docs["source"].eqNullSafe(copies["mix_source"])
    return docs.join(copies, near).select(*[docs[f"`{c}`"] for c in docs.columns])
