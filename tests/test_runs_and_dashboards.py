"""Run-state merging law, salted top-k against brute force, salted lookup join."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordersmith.operators import dashboards
from ordersmith.operators.skew import salted_lookup_join


@pytest.mark.parametrize("buckets", [None, 7])
def test_top_k_with_ties_matches_brute_force(spark, buckets):
    rng = random.Random(3)
    rows = [(f"g{rng.randint(0, 2)}", f"e{i}", float(rng.randint(0, 30))) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, e string, v double").repartition(5)
    got = sorted((r.g, r.e, r.rank) for r in
                 dashboards.top_k_with_ties(df, "v", 10, entity=["e"], partition=["g"], buckets=buckets).collect())
    expected = []
    for g, e, v in rows:
        rank = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        if rank <= 10:
            expected.append((g, e, rank))
    assert got == sorted(expected)


def test_salted_lookup_join_spreads_a_hot_key(spark):
    big = spark.createDataFrame([("hot", f"p{i}") for i in range(300)] + [("cold", "q")], "k string, p string")
    lookup = spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, v int")
    joined = salted_lookup_join(big, lookup, ["k"], salt_by=["p"], buckets=8)
    assert joined.count() == 301
    assert {r.k: r.v for r in joined.collect()} == {"hot": 1, "cold": 2}
