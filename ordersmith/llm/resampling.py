"""Draw the documents that look most like a target collection (importance resampling).

Texts become counts of hashed features: runs of neighbouring words.  A feature that is
more frequent in the target than in the documents gains weight, a rarer one loses it.
A document's weight is the sum over its features.  Adding Gumbel noise to the weights
and taking the highest sums draws documents without replacement, each with a chance in
proportion to the exponential of its weight.

Words are split on bytes: one table of 256 entries lower-cases A-Z and blanks ASCII
punctuation, so letters of other scripts stay whole in UTF-8.  The checksum of a run
goes on from the checksum of the run before its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.ordered import numbered
from ordersmith.session import stage

#: What each byte becomes: a-z, digits and all bytes outside ASCII stay, A-Z turn into a-z, the rest into blanks.
BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8; a null text has none."""
    return text.translate(BYTES).split() if text else []


def run_checksums(words: list[bytes], length: int) -> list[int]:
    """Checksums of all runs of 1 to ``length`` neighbouring words, joined by one space."""
    runs = list(map(crc32, words))
    found = runs.copy()
    for skipped in range(1, length):
        runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[skipped:], strict=False)]
        found += runs
    return found


def bucket_counts(docs: DataFrame, length: int, buckets: int) -> list[int]:
    """How many features of all texts fall in each bucket.  Each task reduces its texts to one count per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([c % buckets for c in run_checksums(split_words(text.as_py()), length)])
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    found = dict(counted.groupBy("bucket").agg(F.sum("n")).collect())  # at most ``buckets`` rows
    return [found.get(b, 0) for b in range(buckets)]


def bucket_gains(given: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio between target and given frequency of each bucket, each count raised by one."""
    all_given, all_target = (sum(side) + len(side) for side in (given, target))
    return [math.floor(1000 * math.log((t + 1) * all_given / ((s + 1) * all_target))) for s, t in zip(given, target, strict=True)]


def weigh(docs: DataFrame, gains: list[int], length: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = split_words(text.as_py())
                features = run_checksums(words, length)
                rows.append((len(words), len(features), sum([gains[c % buckets] for c in features])))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, length: int = 2, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words towards the texts of ``target``.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_features, weight,
    score (weight and noise, in thousandths) and rank, from 1 for the highest score;
    undrawn documents have a null rank.  Ties go to the smaller doc_id.  The noise comes
    from ``seed`` and doc_id alone, so reruns agree and repeated rows score alike, each
    with a rank of its own.  A null doc_id counts as an empty one.  Null texts and texts
    without words weigh 0 and aren't drawn.  Without target texts, weights only tell rare
    features from frequent ones.  An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, length, buckets), bucket_counts(target, length, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stage(weigh(docs, gains, length).withColumn("score", F.col("weight") + noise), "scores")
    long_enough = F.col("n_words") >= least_words
    ranked = numbered(scored, [F.when(long_enough, 0).otherwise(1).asc(), F.col("score").desc(), F.col("doc_id").asc()], "rank")
    drawn = scored.filter(long_enough).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
