"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table whose size is
prime.  Shards take turns claiming the first free slot they prefer, so each owns
an equal share (to one slot), and adding or removing a shard moves few slots.
The table has a fixed size, so it is broadcast, and placing a row is one hash and
one lookup: no shuffle, and no shard depends on how the input is partitioned.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 256
SLOTS = 65_537
MAX_SLOTS = 1_000_003


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The owner (index into ``shards``) of every slot.

    Raises ValueError if ``slots`` is not prime (a preference order would then
    miss slots), above ``MAX_SLOTS`` (the table is broadcast), or fewer than the
    shards, or if shard names repeat.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one is needed")
    if not _is_prime(slots) or not len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must be a prime from {len(shards)} to {MAX_SLOTS}, not {slots}")
    position, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        position.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % max(slots - 1, 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % slots
        owner[position[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The claimed slots as a table (slot int, shard string)."""
    owners = ",".join(map(str, claim_slots(shards, slots)))
    names = F.array(*[F.lit(name) for name in shards])
    claimed = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return claimed.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def assign_shards(df: DataFrame, keys: list[str | Column], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``; columns of those names are replaced.

    Rows with equal keys meet on one shard.  A null key is a value like any other,
    so rows whose keys are all null share a shard; add a second key column where
    many are expected.  An empty table gives an empty table.
    """
    kept = [df[f"`{name}`"] for name in df.columns if name.lower() not in ("slot", "shard")]
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    table = F.broadcast(lookup_table(df.sparkSession, shards, slots))
    return df.select(*kept, slot.alias("slot")).join(table, "slot", "left").select(
        *[f"`{name}`" for name in df.columns if name.lower() not in ("slot", "shard")], "slot", "shard")


def write_shards(placed: DataFrame, path: str, splits: int = 1) -> None:
    """Write placed rows as one folder per shard, each of ``splits`` files.

    Splitting bounds a writer task's rows when shards are large.
    """
    split = F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in placed.columns]), F.lit(splits))
    placed.repartition(F.col("shard"), split).write.partitionBy("shard").parquet(path)
