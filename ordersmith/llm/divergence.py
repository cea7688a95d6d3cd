"""Audit how much the sources of each language differ in the words they use.

For each language a count vectoriser learns the exact vocabulary: every term that
enough documents hold.  It turns documents into sparse vectors, which are summed per
source.  Sources are then compared by the frequencies of their terms, in parts per
thousand million with two occurrences added to each, and integers throughout, so that
every run gives the same figures.

Two sources share few terms compared with the whole vocabulary.  So only shared terms
are compared one by one.  All others have the frequency of an absent term on one side,
so they are counted by their frequency on the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import stage

#: What each byte becomes: a-z and all bytes outside ASCII stay, A-Z turn into a-z, the rest into blanks.
BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Terms of one group of the pairwise comparison, about.
BLOCK_SHARES = 200_000


def _with_terms(docs: DataFrame) -> DataFrame:
    """source and terms of every document; after one empty term, which every document has, come those of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                piece = batch.slice(start, 1_000)
                found = [[b"", *text.translate(BYTES).split()] for text in piece.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)])
                terms = pa.array(chain.from_iterable(found), pa.binary(), size=ends[-1]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms)], ["source", "terms"])

    return docs.select("source", F.col("text").cast("binary")).mapInArrow(run, "source string, terms array<string>")


def _counted(docs: DataFrame, least_docs: int) -> DataFrame:
    """source, term and n, the occurrences in all of ``docs`` (source, text), of terms that ``least_docs`` documents hold."""
    terms = _with_terms(docs)
    # the empty term keeps the vocabulary from being empty, which the vectoriser rejects
    fitted = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_docs), vocabSize=2**31 - 1).fit(terms)
    vectors = fitted.transform(terms).select("source", F.unwrap_udt("vector").alias("vector"))
    entries = vectors.select("source", F.explode(F.arrays_zip("vector.indices", "vector.values")).alias("entry"))
    sums = entries.groupBy("source", F.col("entry.indices").alias("place")).agg(F.sum("entry.values").cast("bigint").alias("n"))
    vocabulary = fitted.vocabulary
    names = docs.sparkSession.createDataFrame(pa.table({"place": pa.array(range(len(vocabulary)), pa.int32()), "term": pa.array(vocabulary, pa.string())}))
    return sums.join(names, "place").filter("term != ''").select("source", "term", "n")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 and the thousand-millionths of all occurrences, ``total`` and two for each term, that ``n`` and two are."""
    parts = (n + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.when(terms > 0, F.call_function("div", parts, (total + 2 * terms).cast("decimal(20,0)")) + 1)


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """How the sources of each language differ, from ``docs`` (text, lang, source), with nulls as ''.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has one row for
    each other source of the language, with the distance between the two; part ``term``
    has the ``most_terms`` terms that set the source apart from its whole language.  The
    largest value ranks first, ties by item.  Repeated rows count each time.  A language
    without any term in ``least_docs`` documents has pairs at distance 0 and no terms.
    An empty table gives an empty result.

    Each language is fitted by its own job, and its vocabulary passes through the driver:
    memory there must hold the terms of one language.
    """
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = stage(named.groupBy("lang", "source").agg(F.count("*").alias("docs")), "sources")
    large = groups.groupBy("lang").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    found = [stage(_counted(named.filter(F.col("lang") == lang), least_docs).withColumn("lang", F.lit(lang)), "terms")
             for lang, in large.select("lang").orderBy("lang").collect()]
    empty = groups.select("source", F.col("source").alias("term"), F.col("docs").alias("n"), "lang").limit(0)
    counts = reduce(DataFrame.unionByName, found, empty)

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    sources = groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "held", "terms", "lang_total"])
    sources = stage(sources.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = stage(counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"))).select(
        "lang", "source", "term", "p", "absent", "terms", "lang_total"), "shares")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = shares.join(whole, ["lang", "term"]).withColumn("q", _share(F.col("n"), F.col("lang_total"), F.col("terms"))).filter("p > q")
    marked = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    marked = marked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most_terms)
    pairs = _distances(sources, shares).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(marked)


def _distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, other and value for each two sources of a language."""
    p, q, no_p, no_q = (F.col(c) for c in ("p", "q", "absent", "other_absent"))
    others = sources.select("lang", F.col("source").alias("other"), F.col("held").alias("other_held"), no_p.alias("other_absent"))
    pairs = sources.join(others, "lang").filter("source != other")
    # every term as if the other source lacked it, counted by frequency
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    lone = alike.join(others, "lang").filter("source != other").groupBy("lang", "source", "other").agg(F.sum(F.col("n") * _gap(p, no_q)).alias("lone"))
    lone = stage(lone, "gaps")
    turned = lone.select("lang", F.col("source").alias("other"), F.col("other").alias("source"), F.col("lone").alias("other_lone"))
    # what that gets wrong for the terms that both hold
    blocks = shares.count() // BLOCK_SHARES + 1
    met = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).groupBy("lang", "block").applyInArrow(
        _shared_gaps, "lang string, source string, other string, shared long")
    met = stage(met.groupBy("lang", "source", "other").agg(F.sum("shared").alias("shared")), "gaps")
    met = met.unionByName(met.select("lang", F.col("source").alias("other"), F.col("other").alias("source"), "shared"))
    key = ["lang", "source", "other"]
    joined = pairs.join(lone, key, "left").join(turned, key, "left").join(met, key, "left").na.fill(0, ["lone", "other_lone", "shared"])
    neither = (F.col("terms") - F.col("held") - F.col("other_held")) * _gap(no_p, no_q)
    value = F.when(F.col("terms") > 0, F.col("lone") + F.col("other_lone") + F.col("shared") + neither).otherwise(0)
    return joined.select(*key, value.alias("value"))


def _shared_gaps(shares: pa.Table) -> pa.Table:
    """For each two sources that share terms: their gaps there, less those they would have if one or both lacked the term."""
    shares = shares.select(["lang", "source", "term", "p", "absent"]).sort_by([("term", "ascending"), ("source", "ascending")]).combine_chunks()
    names, terms = (shares[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    name, term, p, absent = names.indices.to_numpy(), terms.indices.to_numpy(), shares["p"].to_numpy(), shares["absent"].to_numpy()
    gap = lambda a, b: (a - b) ** 2 // (a + b)
    found, ahead = [], 1
    while len(near := np.flatnonzero(term[ahead:] == term[:-ahead])):  # each row with the one so many places on, if it's the same term
        one, two = near, near + ahead
        shared = gap(p[one], p[two]) - gap(p[one], absent[two]) - gap(absent[one], p[two]) + gap(absent[one], absent[two])
        pairs = pa.table({"source": name[one], "other": name[two], "shared": shared})
        found.append(pairs.group_by(["source", "other"]).aggregate([("shared", "sum")]))
        ahead += 1
    sums = pa.concat_tables(found) if found else pa.table({"source": name[:0], "other": name[:0], "shared_sum": p[:0]})
    source, other = (names.dictionary.take(sums[c].combine_chunks()) for c in ("source", "other"))
    return pa.table({"lang": shares["lang"][: 1].combine_chunks().take(pa.array(np.zeros(len(source), np.int32))), "source": source, "other": other, "shared": sums["shared_sum"]})
