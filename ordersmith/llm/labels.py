"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import stage


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the checksum of its id; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, parts: int) -> DataFrame:
    """Texts with their label (0 or 1), of at most ``rows`` documents chosen by hash.

    ``labels`` holds doc_id and ``label``.  Unlabelled documents and labels that are
    null or neither 0 nor 1 take no part; of repeated labels for one document the
    larger counts.  The sample is written once, in ``parts`` parts, and read back.
    """
    chosen = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = stage(chosen, "labels")  # at most ``rows`` small rows, so every task can have them
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stage(texts.repartition(parts, "doc_id"), "labelled")
