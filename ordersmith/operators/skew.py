"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_lookup_join(big: DataFrame, lookup: DataFrame, keys: list[str], salt_by: list[str],
                       buckets: int = 64, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key) with every key split over ``buckets``.

    Each ``big`` row gets a salt from a hash of its ``salt_by`` columns; each
    lookup row is copied once per salt.  A key holding a third of ``big`` is
    then spread over ``buckets`` join tasks instead of landing in one, at the
    cost of ``buckets`` copies of the (per-key, hence much smaller) lookup.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(buckets)))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_lookup, keys + ["_salt"], how).drop("_salt")
