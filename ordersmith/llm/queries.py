"""The operators of this package applied to the tables of a folder, in full."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import (
    bit_sliced, bpe, divergence, mixing, multi_index, near_copies, pii, quality, repeats, resampling, sharding, token_files, toxicity,
)
from ordersmith.llm.labels import fold
from ordersmith.session import scratch_path
from ordersmith.sources.tables import read_table

KEEP_SCORE = 0.7
TOXIC_SCORE = 0.5
NEIGHBOURS = 20
PSEUDONYM_KEY = "spark.ordersmith.pseudonymKey"
VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
DRAWN_PERCENT = 10
SHARDS = tuple(f"shard-{i:05d}" for i in range(sharding.SHARDS))


def vocabulary_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a BPE vocabulary in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from spark.ordersmith.pseudonymKey; without it, the session draws one and keeps it there.

    Only a key of your own gives equal pseudonyms in later sessions.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(PSEUDONYM_KEY, key)
    return key


def _scored(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 by id checksum is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.fit_quality(docs, labels.filter(~held_out))
    return _scored(quality.score_quality(docs.select("doc_id", "text"), model), held_out, KEEP_SCORE)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the decoded text."""
    coded = bpe.encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary_file())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every 20th one."""
    return multi_index.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def exact_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest scores between quantised embeddings, exactly, for every 20th one."""
    return bit_sliced.quantized_search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 by id checksum is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out, TOXIC_SCORE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document by its word pairs, and the one of each group to keep."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), 2)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pii.pseudonymize(read_table(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, whole, with its slot and shard."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), ["doc_id"], list(SHARDS))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark's words, and the rank of those drawn."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample(docs, benchmark, DRAWN_PERCENT, length=1)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, as read back from newly written token files."""
    path = scratch_path(spark, "token-files")
    with open(vocabulary_file(name=BYTE_VOCABULARY), encoding="utf-8") as file:
        token_files.write_token_files(read_table(spark, folder, "documents"), path, file.read())
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", F.col("size").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
