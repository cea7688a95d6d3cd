"""Exact top-k search by integer inner product over a bit-sliced index.

Rows are dealt into blocks.  A block stores one bitmap for each bit of each attribute,
over all its rows; they are built once, and every group of queries gets a copy.  For a query, the bitmaps are added like numbers written in binary,
64 rows per machine word, which gives the bits of every row's score.  The best rows are
then picked from the most significant bit downward, and rows that tie at the boundary
are resolved by their exact score and id.

Every query meets every block, in pairs of blocks of fixed size: exact search has to
look at all rows.  No task holds more than one such pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.vectors import finite, matrix, nearest

SCALE = 64
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1_024
#: Scores are longs; components that are cut to a long's range reach this, too.
MOST_SCORE = (1 << 63) - 1


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


class BitSlices:
    """The bitmaps of one block of ``count`` rows, by attribute and bit, and what was taken from each attribute."""

    def __init__(self, count: int, low: np.ndarray, slices: np.ndarray):
        self.low, self.slices, self.bits = low, slices, slices.shape[1]
        valid = np.zeros(slices.shape[2] * 64, np.uint8)
        valid[:count] = 1
        self.valid = np.packbits(valid, bitorder="little").view(np.uint64)

    @classmethod
    def of(cls, rows: np.ndarray) -> BitSlices:
        """The bitmaps of ``rows``, which come in the order in which ties are broken."""
        low = rows.min(axis=0)
        shifted = (rows - low).astype(np.uint64)
        padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.uint64)
        padded[: len(rows)] = shifted
        places = np.arange(max(1, int(shifted.max()).bit_length()), dtype=np.uint64)
        planes = (padded.T[:, None, :] >> places[None, :, None]) & np.uint64(1)
        return cls(len(rows), low, np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").view(np.uint64))

    def add(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of every row's score, least significant first, and the constant to add to it."""
        size = np.abs(query)
        flipped = np.where(query < 0, ~np.uint64(0), np.uint64(0))  # -q * x is q * (most - x), but for a constant
        terms = self.slices ^ flipped[:, None, None]
        constant = int(query @ self.low) - int(size[query < 0].sum()) * ((1 << self.bits) - 1)
        columns: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max()).bit_length()):
            chosen = terms[(size >> shift) & 1 == 1]
            for bit in range(self.bits):
                columns.setdefault(shift + bit, []).append(chosen[:, bit])
        total, place = [], 0
        while place in columns or any(p > place for p in columns):
            column = np.concatenate(columns.pop(place, [np.zeros((0, len(self.valid)), np.uint64)]))
            while len(column) > 1:  # three bitmaps of one weight make one of it and one of the next
                third = max(1, len(column) // 3)
                a, b = column[:third], column[third : 2 * third]
                c = column[2 * third : 3 * third] if len(column) > 2 else np.zeros_like(a)
                either = a ^ b
                columns.setdefault(place + 1, []).append((a & b) | (c & either))
                column = np.concatenate([either ^ c, column[3 * third :]])
            total.append(column[0] if len(column) else np.zeros_like(self.valid))
            place += 1
        return total, constant

    def top(self, query: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows and their scores; row ``without`` takes no part."""
        if not query.any():
            score, constant = [np.zeros_like(self.valid)], 0
        else:
            score, constant = self.add(query)
        sure, open_rows = np.zeros_like(self.valid), self.valid.copy()
        if without >= 0:
            open_rows[without // 64] &= ~np.uint64(1 << (without % 64))
        for plane in reversed(score):
            better = open_rows & plane
            count = int(np.bitwise_count(sure | better).sum())
            if count > k:
                open_rows = better
            else:
                sure, open_rows = sure | better, open_rows & ~plane
        rows = _places(sure)
        rows = np.concatenate([rows, _places(open_rows)[: k - len(rows)]])  # these are equal in every bit
        word, bit = rows // 64, (rows % 64).astype(np.uint64)
        values = np.full(len(rows), constant % (1 << 64), np.uint64)  # parts of a score may pass 64 bits, their sum doesn't
        for place, plane in enumerate(score[:64]):
            values += ((plane[word] >> bit) & np.uint64(1)) << np.uint64(place)
        return rows, values.view(np.int64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _measured(vectors: DataFrame) -> tuple[int, int, int]:
    """Number of vectors, their greatest width, and their largest component without its sign."""
    low, high = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    count, width, low, high = vectors.agg(F.count("*"), F.max(F.size("vector")), low, high).first()
    return count, width or 0, max(-(low or 0), high or 0)


def top_scores(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    Both tables hold vec_id (bigint) and vector (array of bigint); a query's own
    vec_id is no candidate for it.  Returns query_id, rank, vec_id and score; ties go
    to the smaller vec_id, and with fewer than ``k`` candidates all are returned.
    Rows without an id, with a null vector or with a null component take no part; a
    shorter vector counts as filled up with zeros, so an empty one scores 0.  Repeated rows are candidates
    each.  Raises ValueError if components are so large that a score could overflow.
    """
    fits = lambda df: df.select("vec_id", "vector").filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows, queries = fits(rows), fits(queries)
    count, width, largest = _measured(rows)
    asked, asked_width, asked_largest = _measured(queries)
    if min(width, asked_width) * largest * asked_largest >= MOST_SCORE:
        raise ValueError(f"components of up to {largest} and {asked_largest} could overflow a score; use a smaller scale")
    width = max(width, asked_width, 1)
    blocks, parts = max(1, math.ceil(count / BLOCK_ROWS)), max(1, math.ceil(asked / BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        index = BitSlices.of(matrix(rows["vector"], np.int64, width))
        return pa.table({"block": rows["block"][:1], "ids": [rows["vec_id"].to_numpy()], "low": [index.low], "slices": [index.slices.tobytes()]})

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        for row in range(index.num_rows):  # one, or none
            ids, low = (index[name][row].values.to_numpy() for name in ("ids", "low"))
            slices = np.frombuffer(index["slices"][row].as_buffer(), np.uint64).reshape(width, -1, -(-len(ids) // 64))
            block = BitSlices(len(ids), low, slices)
            for query, vector in zip(queries["vec_id"].to_numpy(), matrix(queries["vector"], np.int64, width), strict=True):
                own, after = np.searchsorted(ids, query), np.searchsorted(ids, query, "right")
                best, scores = block.top(vector, k + max(0, after - own - 1), own if own < after else -1)
                keep = np.flatnonzero(ids[best] != query)
                found.append([np.full(len(keep), query), ids[best][keep], scores[keep]])
        return pa.table({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    index = rows.withColumn("block", deal(blocks)).groupBy("block").applyInArrow(build, "block int, ids array<long>, low array<long>, slices binary")
    left = index.withColumn("part", every(parts))
    right = queries.withColumn("part", deal(parts)).withColumn("block", every(blocks))
    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    return nearest(pairs.applyInArrow(search, "query_id long, vec_id long, score long"), k)


def quantized_search(vectors: DataFrame, queries: Column, k: int, scale: int = SCALE) -> DataFrame:
    """``top_scores`` over the quantised embeddings of a table (vec_id, embedding).

    ``queries`` tells which rows ask.  Vectors that are null or hold null or non-finite
    components take no part.
    """
    valid = vectors.select("vec_id", "embedding").filter(finite(F.col("embedding")))
    rows = valid.select("vec_id", quantized(F.col("embedding"), scale).alias("vector"))
    return top_scores(rows, rows.filter(queries), k)
