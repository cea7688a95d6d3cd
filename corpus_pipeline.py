"""From raw documents to token ids: the stages of a training corpus, each on what the last one kept.

``run`` applies the stages to the documents of a folder.  Each result is written as
Parquet and read back, so a failure costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import bpe, mixing, near_copies, pii, quality
from ordersmith.llm.labels import fold
from ordersmith.llm.queries import KEEP_SCORE, pseudonym_key, vocabulary_file
from ordersmith.llm.texts import free_name
from ordersmith.session import stage
from ordersmith.sources.tables import read_table

#: Words in a row that near copies are compared by; fewer would also remove texts that only share phrases.
COPY_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").filter(fold(F.col("doc_id"), 4) != 2)
    model = quality.fit_quality(docs, labels)
    given = free_name(docs, "given_score")
    scored = quality.score_quality(docs.withColumnRenamed("score", given), model)
    kept = scored.filter(F.col("score") >= KEEP_SCORE).drop("score")
    return kept.withColumnRenamed(given, "score").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Of rows with equal doc_id and text one stays.  An id with several texts names none of
    them, so these aren't compared with other documents and each stays once.
    """
    text = F.xxhash64("text")
    repeated = stage(docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n"), (F.min(text) != F.max(text)).alias("differ")).filter("n > 1"), "repeated")
    same = docs["doc_id"].eqNullSafe(repeated["id"])
    named = docs.join(repeated.filter("differ"), same, "left_anti")
    copies = near_copies.near_copies(named, COPY_WORDS).filter("not kept").select("doc_id").distinct()
    once = docs.join(repeated, same, "left_anti").unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with pseudonyms in place of personal data."""
    return pii.pseudonymize(docs, pseudonym_key(spark)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts, and what they decode to."""
    return bpe.encode_and_decode(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
