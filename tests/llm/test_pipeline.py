"""The stages of the corpus pipeline on odd rows, and the whole run."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline
from ordersmith.llm import bpe, mixing, pii, queries
from ordersmith.llm.labels import fold


def test_one_copy_of_repeated_rows_stays(spark):
    text, other = "one two three four five six seven eight", "nothing like the first text at all here"
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, other, "a"), (4, "x", "a"), (4, "y", "a"), (4, "y", "a"), (None, "z", "a"), (None, "z", "a"), (5, None, "a"), (5, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({(1, text, "a"), *rows[3:]}, key=str)
    assert corpus_pipeline.keep_one_copy(spark, docs.limit(0), "").count() == 0


def test_columns_may_have_any_name(spark, tables):
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet").select("*", *[F.lit(7).alias(c) for c in ("_text", "_text_", "given_score", "copies", "mix_copy", "mix_copies", "mix_doc", "n", "score")])
    assert {tuple(r) for r in mixing.apply_mix(docs).collect()} <= {tuple(r) for r in docs.collect()}
    assert corpus_pipeline.keep_good(spark, docs, tables("sf0.001")).columns == docs.columns
    assert corpus_pipeline.keep_one_copy(spark, docs, "").columns == docs.columns
    assert bpe.encode_and_decode(docs, queries.vocabulary_file()).filter("_text = 7 and given_score = 7").count() == docs.count()


def test_addresses_with_many_parts(documents):
    # addresses made up for the test
    long = "me@" + "a-b." * 50_000 + "com"
    rows = pii.pseudonymize(documents(long, "you@mail.example.com-_ and me@x.org..."), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 2] and rows[0].text.endswith(long[2:]) and "you@" not in rows[1].text


def test_pseudonyms_keep_their_key_for_a_session(spark):
    given = spark.conf.get(queries.PSEUDONYM_KEY, None)
    spark.conf.unset(queries.PSEUDONYM_KEY)
    try:
        key = queries.pseudonym_key(spark)
        assert len(key) == 64 and queries.pseudonym_key(spark) == key
        spark.conf.set(queries.PSEUDONYM_KEY, "own")
        assert queries.pseudonym_key(spark) == "own"
    finally:
        spark.conf.set(queries.PSEUDONYM_KEY, given) if given else spark.conf.unset(queries.PSEUDONYM_KEY)


def test_whole_run(spark, tables):
    folder = tables("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).select("doc_id", "source", "decoded").collect()
    times = {r.doc_id: 0 for r in rows}
    for r in rows:
        times[r.doc_id] += 1
    assert set(times.values()) <= {1, 2}
    taken = docs.filter(F.col("doc_id").isin(list(times)))
    assert taken.count() == len(times)
    bad = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 0").filter(fold(F.col("doc_id"), 4) != 2)
    assert taken.join(bad, "doc_id", "left_semi").count() <= 0.05 * bad.count()
    texts = [r.text for r in taken.dropDuplicates(["text"]).collect()]
    assert len(texts) == len(times)  # no exact copies
    boxes = {m for text in texts for m in re.findall(r"[\w.]+(?=@mail\d*\.example\.com)", text.lower())}
    assert boxes and not any(re.search(rf"(?<![\w.]){re.escape(box)} ?@", r.decoded) for r in rows for box in list(boxes)[:20] if len(box) > 4)
