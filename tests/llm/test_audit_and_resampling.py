"""The audit of sources against SQL, and resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import duckdb
import pytest

from ordersmith.llm import divergence, expected_sql, queries, resampling

ODD = [None, "", "  ,.; ", "One ONE one", "Éa éa日本 x9", "word " * 5_000, "same words twice " * 8, "same words twice " * 8]


def sql_rows(path):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{path}')")
    return sorted(con.execute(expected_sql.SOURCE_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_audit_equals_sql(spark, tables, folder):
    assert sorted(map(tuple, queries.source_audit(spark, tables(folder)).collect())) == sql_rows(f"{tables(folder)}/documents.parquet")


def test_source_audit_of_odd_rows(spark, scratch):
    rows = [(text, lang, source, 1) for lang in ("en", None, "", "xx") for source in ("a", "b", None) for text in ODD * (lang != "xx") or ["rare"]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, value int")
    docs.write.parquet(f"{scratch}/docs")
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == sql_rows(f"{scratch}/docs/*.parquet")
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def resampled_by_force(docs, target, percent, length, buckets, least, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, length + 1) for i in range(len(words) - n + 1)]

    bucket = lambda feature: crc32(feature.encode()) % buckets
    given, wanted = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in (docs.values(), target))
    ratio = lambda b: (wanted[b] + 1) * (given.total() + buckets) / ((given[b] + 1) * (wanted.total() + buckets))
    rows = {}
    for name, text in docs.items():
        count, found = features(text)
        chance = (int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(math.floor(1000 * math.log(ratio(bucket(f)))) for f in found)
        rows[name] = [count, name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))]
    long = sorted((r for r in rows.values() if r[0] >= least), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: i for i, r in enumerate(long[: len(long) * percent // 100], 1)}
    return [(*r[1:], ranks.get(name)) for name, r in sorted(rows.items())]


@pytest.mark.parametrize("length", [1, 3])
def test_resampling_equals_brute_force(spark, tables, documents, length):
    folder = tables("sf0.001")
    given, target = ([r.text for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()] for name in ("documents", "benchmark"))
    texts = [*ODD, *given]
    drawn = resampling.resample(documents(*texts), spark.createDataFrame([(t,) for t in target], "text string"), 30, length, 500, 9, 7)
    assert sorted(map(tuple, drawn.collect())) == resampled_by_force(dict(enumerate(texts)), target, 30, length, 500, 9, 7)


def test_resampling_repeated_and_missing_rows(spark, documents):
    docs = documents("one two three " * 9, "four five six " * 9)
    twice = docs.union(docs).union(spark.createDataFrame([(None, "one two " * 20, None, None, None)], docs.schema))
    target = docs.select("text").limit(0)
    rows = resampling.resample(twice, target, 100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
    assert resampling.resample(docs.limit(0), target, 100).count() == 0
