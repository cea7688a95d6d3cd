"""Token files against the tokenizers library, and the coder as an exact round trip."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordersmith.llm import queries, token_files
from ordersmith.llm.entropy_coding import CHECKPOINT, BlockCoder, scaled_frequencies

ODD = [None, "", " ", "  two  spaces  ", "a \n\n b\n  c \t d", "tab\t end \n", "It's <|endoftext|> x", " 日本　語 é  a\x1c \x1cb 🙂", "x" * 5_000,
       "same text", "same text", "word, Word. " * 20_000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(queries.vocabulary_file(name=queries.BYTE_VOCABULARY), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return token_files.TextEncoder(vocabulary)


@settings(max_examples=3_000, deadline=None)
@given(text=st.lists(st.sampled_from("ab'sé9,. \n\t  \x1c日"), max_size=40))
def test_units_encode_like_whole_texts(encoder, text):
    text = "".join(text)
    assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 255, 1_000, 700_001])
def test_blocks_round_trip_from_any_checkpoint(size):
    draw = np.random.default_rng(size)
    symbols = np.minimum(draw.zipf(1.3, size) - 1, 999).astype(np.uint16)
    coder = BlockCoder(scaled_frequencies(np.bincount(symbols, minlength=1_000)))
    block = coder.encode(symbols)
    assert np.array_equal(coder.decode(block), symbols)
    for first in draw.integers(0, size + 1, 5):
        assert np.array_equal(coder.decode(block, first, first + 1_000), symbols[first : first + 1_000])
    if size > 100_000:
        assert len(block.left) == -(-size // (block.states.shape[1] * CHECKPOINT)) > 1 and 4 * len(block.words) < 1.5 * size


def test_damage_is_noticed():
    symbols = np.arange(5_000) % 50
    coder = BlockCoder(scaled_frequencies(np.bincount(symbols)))
    block = coder.encode(symbols)
    block.words = block.words.copy()
    block.words[7] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block)
    block.words = block.words[:3]
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block)


def test_files_hold_what_the_library_encodes(spark, documents, vocabulary, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 10_000)
    library, start = Tokenizer.from_str(vocabulary), 0
    docs = documents(*ODD)
    token_files.write_token_files(docs.repartition(5), f"{scratch}/tokens", vocabulary)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    for row, text in zip(rows, ODD, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.size, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_repeated_and_missing_ids(spark, vocabulary, scratch):
    docs = spark.createDataFrame([(None, "a"), (3, "b c"), (3, "b c"), (3, "d"), (1, None)], "doc_id int, text string")
    token_files.write_token_files(docs, f"{scratch}/tokens", vocabulary)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 3, 3, 3] and [r.start for r in rows] == [sum(r.size for r in rows[:i]) for i in range(5)]


def test_stored_tokens_of_a_folder(spark, tables, vocabulary):
    library, start = Tokenizer.from_str(vocabulary), 0
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    for row, doc in zip(queries.stored_tokens(spark, tables("sf0.001")).orderBy("doc_id").collect(), docs, strict=True):
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
