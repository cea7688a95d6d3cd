"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.llm import bit_sliced, multi_index


def table(spark, count=3_000, width=12):
    rows = np.random.default_rng(3).normal(size=(count, width)) / 3
    rows[50:90] = rows[40]  # ties
    odd = [(count, None), (count + 1, []), (count + 20, [float("nan")] * width), (count + 40, [None] * width)]
    return rows, spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)] + odd, "vec_id long, embedding array<double>")


def best(rows, k):
    found = []
    for query in range(0, len(rows), 20):
        scores = rows @ rows[query]
        found += [(query, int(i)) for i in [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:k]]
    return found


def test_exact_search_equals_brute_force(spark):
    rows, vectors = table(spark)
    found = bit_sliced.quantized_search(vectors, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * rows).astype(np.int64)
    assert [(r.query_id, r.vec_id) for r in found] == best(whole, 20)
    assert all(r.score == whole[r.query_id] @ whole[r.vec_id] for r in found)


def test_exact_search_keeps_large_components(spark):
    rows = np.random.default_rng(4).integers(-9, 9, (40, 4)).astype(float)
    rows[[0, 7, 20]] *= 1 << 21  # their scores need up to 61 bits
    rows[21] = [-(1 << 24), 1 << 24, 0, 1]
    table = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = bit_sliced.quantized_search(table(rows), F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * rows).astype(np.int64)
    assert [(r.query_id, r.vec_id) for r in found] == best(whole, 20)
    assert all(r.score == whole[r.query_id] @ whole[r.vec_id] for r in found)
    for large in (1e10, 1e300):
        with pytest.raises(ValueError, match="overflow"):
            bit_sliced.quantized_search(table(rows * large), F.col("vec_id") % 20 == 0, 20)


def test_empty_vectors_score_zero(spark):
    vectors = spark.createDataFrame([(0, []), (1, [0.5]), (2, None), (3, [-0.5])], "vec_id long, embedding array<double>")
    found = bit_sliced.quantized_search(vectors, F.col("vec_id") < 2, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 1, 0), (0, 3, 0), (1, 0, 0), (1, 3, -1024)]


@pytest.mark.parametrize("module", [bit_sliced, multi_index])
def test_many_blocks_and_groups_of_queries(spark, monkeypatch, module):
    rows, vectors = table(spark)
    search = bit_sliced.quantized_search if module is bit_sliced else multi_index.search
    whole = search(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    monkeypatch.setattr(module, "BLOCK_ROWS", 300)
    monkeypatch.setattr(module, "BLOCK_QUERIES", 40)
    assert sorted(search(vectors, F.col("vec_id") % 20 == 0, 20).collect()) == sorted(whole)


def test_approximate_search_recalls_most(spark):
    rows, vectors = table(spark)
    found = multi_index.search(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    wanted = set(best(rows, 20))
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)
    assert all(abs(r.score - rows[r.query_id] @ rows[r.vec_id]) < 1e-12 for r in found)


def test_no_vectors_and_few_vectors(spark):
    _, vectors = table(spark, 100)
    for search in (bit_sliced.quantized_search, multi_index.search):
        assert search(vectors.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0
        assert search(vectors.filter("vec_id < 3"), F.col("vec_id") == 0, 20).count() == 2
