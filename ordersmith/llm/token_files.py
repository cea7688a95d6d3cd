"""Store the token ids of documents in compressed files, in the order of doc_id, and read them back.

A folder of token files holds two Parquet tables:

* ``frequencies`` (token, frequency): the table that all blocks are coded with.
* ``blocks``: one row per run of whole documents, coded on its own, with the names and
  sizes of its documents, the tokens before it (``part``, ``before``), the coded words,
  and checkpoints with checksums.  Blocks decode in parallel, and a document in a long
  block is read from the checkpoint before it.

Texts are encoded by the tokenizers library, in units whose ids don't depend on their
neighbours, mostly single words.  So the ids of frequent units are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersmith.llm.entropy_coding import Block, BlockCoder, scaled_frequencies
from ordersmith.llm.ordered import totals_before
from ordersmith.llm.texts import text_slices
from ordersmith.session import stage

#: Tokens after which a block ends with the current document.
BLOCK_TOKENS = 1 << 20
#: Remembered units per process, and characters of the longest.
MEMORY_UNITS, UNIT_CHARS = 500_000, 40

_PUNCTUATION = r"!-/:-@\[-`{-~"
#: The vocabulary's own rule always starts a new piece where a unit ends: a word before other ASCII characters, punctuation
#: before white space, a lone line break, or anything up to a single space between other characters.
_UNITS = re.compile(
    rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[\x00-\x7F]|\Z)| ?[{_PUNCTUATION}]++(?=\s|\Z)|\n(?=\S)|.+?(?=(?<=\S) \S|\Z)", re.DOTALL)
#: Units that are a single piece and that the vocabulary spells as they are, but for the space.
_PLAIN = re.compile(rf" ?(?:[A-Za-z]+|[{_PUNCTUATION}]+)")

BLOCK_COLUMNS = "part long, before long, size long, doc_ids array<{kind}>, sizes array<long>, words binary, states binary, left array<long>, checksums array<long>"


class TextEncoder(dict):
    """Token ids of texts as bytes, two or four each, as the library gives them for a byte-level vocabulary."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer is not None or type(splitter).__name__ != "ByteLevel" or splitter.add_prefix_space:
            raise ValueError("expected a byte-level vocabulary that takes texts as they are")
        self.size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = self.tokenizer.model.tokenize

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def __missing__(self, unit: str) -> bytes:
        if _PLAIN.fullmatch(unit):
            ids = self._packed([piece.id for piece in self.pieces(unit.replace(" ", "Ġ"))])
        else:
            ids = self._packed(self.tokenizer.encode(unit, add_special_tokens=False).ids)
        if len(self) < MEMORY_UNITS and len(unit) <= UNIT_CHARS:  # frequent units come early
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, _UNITS.findall(text)))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str, end: int = 0) -> DataFrame:
    """doc_id, size and ids (bytes of two or four) of every document, each with the id ``end`` after its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        last = np.array([end], encoder.type).tobytes()
        for batch in batches:
            for piece, texts in text_slices(batch, 1):
                ids = [encoder.encode(text) + last for text in texts]
                sizes = pa.array([len(i) // encoder.type.itemsize for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([piece.column(0), sizes, pa.array(ids, pa.binary())], ["doc_id", "size", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, size long, ids binary")


def _token_counts(encoded: DataFrame, symbols: int, kind: np.dtype) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(symbols, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=symbols)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["token", "n"])

    counts = np.zeros(symbols, np.int64)
    for token, n in encoded.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n  # one row per token of the vocabulary at most
    return counts


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int = 0) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to a new folder ``path``.

    ``vocabulary`` is the content of a byte-level tokenizers file.  Documents lie in the
    order of doc_id, nulls first; repeated ids follow each other.  A null text counts as
    an empty one, which leaves only the id ``end``.
    """
    encoder = TextEncoder(vocabulary)
    encoded = stage(encode_documents(docs, vocabulary, end), "tokens")
    frequencies = scaled_frequencies(_token_counts(encoded, encoder.size, encoder.type))
    table = pa.table({"token": np.arange(encoder.size), "frequency": frequencies})
    docs.sparkSession.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")
    kind, width = docs.schema["doc_id"].dataType.simpleString(), encoder.type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = BlockCoder(frequencies), 0
        names, ids, size, part = [], [], 0, None

        def block() -> pa.RecordBatch:
            coded = coder.encode(np.concatenate([np.frombuffer(i, width) for i in ids]))
            row = {"part": part, "before": before, "size": size, "doc_ids": names, "sizes": [len(i) // width.itemsize for i in ids],
                   "words": coded.words.astype("<u4").tobytes(), "states": coded.states.astype("<u8").tobytes(), "left": coded.left.tolist(),
                   "checksums": coded.checksums.tolist()}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("size", pa.int64()), ("doc_ids", pa.list_(names_type)),
                            ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("states", pa.binary()), ("left", pa.list_(pa.int64())),
                            ("checksums", pa.list_(pa.int64()))])
        for batch in batches:
            for name, part, n, of_doc in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                names.append(name)
                ids.append(of_doc)
                size += n
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, names, ids, size = before + size, [], [], 0
        if names:
            yield block()

    names_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    order = [F.col("doc_id").asc(), F.xxhash64("ids").asc()]
    ranges = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranges.select("doc_id", F.spark_partition_id().cast("bigint").alias("part"), "size", "ids")
    placed.mapInArrow(run, BLOCK_COLUMNS.format(kind=kind)).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens before the document in all files), size and ids (four bytes each, little-endian) of every document."""
    frequencies = np.array([n for _, n in sorted(spark.read.parquet(f"{path}/frequencies").select("token", "frequency").collect())])
    blocks = spark.read.parquet(f"{path}/blocks")
    before = totals_before(blocks.groupBy("part").agg(F.sum("size").alias("total")))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = coder.decode(stored_block(row.to_pylist()[0]))
                sizes = row.column("sizes").flatten().to_numpy()
                ends = np.cumsum(sizes)
                data = ids.astype("<u4").tobytes()
                start = row.column("start")[0].as_py()
                yield pa.RecordBatch.from_arrays([
                    row.column("doc_ids").flatten(), pa.array(start + ends - sizes), pa.array(sizes),
                    pa.array([data[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "size", "ids"])

    placed = blocks.join(F.broadcast(before.withColumnRenamed("before", "start")), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.mapInArrow(run, f"doc_id {kind}, start long, size long, ids binary")


def stored_block(row: dict) -> Block:
    """The block that one row of the table ``blocks`` holds."""
    states = np.frombuffer(row["states"], "<u8")
    return Block(row["size"], np.frombuffer(row["words"], "<u4"), states.reshape(len(row["left"]), -1), np.array(row["left"]), np.array(row["checksums"]))
