"""Approximate nearest neighbours by an inverted multi-index.

Each half of the vectors has its own codebook, fitted on a bounded sample.  A vector
lies in the cell of its two nearest centroids, so two small codebooks give a fine grid.
A query walks the pairs of centroids by the sum of their two distances, kept in a heap,
until it has seen enough of the index, and the entries of the cells on its way are
ranked by their exact inner product.

Cells are packed into blocks of bounded size, a large cell into several.  A query only
goes to the blocks on its way, and a block is only copied as often as its queries need.
The codebooks grow with the table, so that a cell stays about as small as a block.  How
far to walk is measured on the sample: far enough to meet ``RECALL`` of the true
neighbours there.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.vectors import finite, matrix, nearest
from ordersmith.session import stage

#: The codebooks are fitted on this many rows, or on ``ROWS_PER_CENTROID`` for each centroid if that is more.
SAMPLE_ROWS = 10_000
ROWS_PER_CENTROID = 64
SAMPLE_QUERIES = 300
#: Fewest and most centroids of a codebook.
CENTROIDS = (32, 256)
RECALL = 0.96
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids by k-means, started on random points."""
    centroids = np.random.default_rng(7).permutation(points)[:size].copy()
    for _ in range(15):
        owner = _distances(points, centroids).argmin(axis=1)
        for i in np.unique(owner):
            centroids[i] = points[owner == i].mean(axis=0)
    return centroids


@dataclass
class MultiIndex:
    """Two codebooks, and what each pair of centroids holds."""

    first: np.ndarray
    second: np.ndarray
    share: float = 1.0
    weight: np.ndarray | None = None  # distinct vectors of each cell
    blocks: np.ndarray | None = None  # first block of each cell, and how many it fills

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        near = [_distances(part, book).argmin(axis=1) for part, book in ((vectors[:, : self.half], self.first), (vectors[:, self.half :], self.second))]
        return near[0] * len(self.second) + near[1]

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells by the summed distance of their centroids from ``query``."""
        one, two = _distances(query[None, : self.half], self.first)[0], _distances(query[None, self.half :], self.second)[0]
        order_one, order_two = one.argsort(), two.argsort()
        one, two = one[order_one].tolist(), two[order_two].tolist()
        heap, waiting = [(one[0] + two[0], 0, 0)], {(0, 0)}
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(order_one[i]) * len(two) + int(order_two[j])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(one) and b < len(two) and (a, b) not in waiting:
                    waiting.add((a, b))
                    heapq.heappush(heap, (one[a] + two[b], a, b))

    def visited(self, query: np.ndarray) -> list[int]:
        """The cells that a query looks into."""
        seen, cells, enough = 0, [], self.share * self.weight.sum()
        for cell in self.walk(query):
            if self.weight[cell]:
                cells.append(cell)
                seen += self.weight[cell]
                if seen >= enough:
                    break
        return cells


def _walk_share(index: MultiIndex, sample: np.ndarray, k: int) -> float:
    """The share of the sample a query must see to meet ``RECALL`` of its true neighbours."""
    cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for row in range(min(SAMPLE_QUERIES, len(sample))):
        scores = sample @ sample[row]
        scores[row] = -np.inf
        wanted = cells[np.argpartition(-scores, min(k, len(scores) - 1))[:k]]
        order = np.fromiter(index.walk(sample[row]), np.int64, len(sizes))
        seen = np.empty(len(sizes))
        seen[order] = np.cumsum(sizes[order])
        needed.append(seen[wanted] / len(sample))
    return float(min(1.0, np.quantile(np.concatenate(needed), RECALL)))


def fit_index(vectors: DataFrame, count: int, width: int, k: int) -> MultiIndex:
    """Codebooks for the ``count`` rows of ``vectors`` (vec_id, vector), from a sample of 10,000 to 16,384 of them."""
    least, most = CENTROIDS
    centroids = min(most, max(least, math.isqrt(count // BLOCK_ROWS)))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE_ROWS, ROWS_PER_CENTROID * centroids)).select("vector").toArrow()
    sample = np.unique(matrix(rows["vector"], np.float64, width), axis=0)
    sample = np.random.default_rng(7).permutation(sample)
    half = width // 2
    index = MultiIndex(_codebook(sample[:, :half], centroids), _codebook(sample[:, half:], centroids))
    index.share = _walk_share(index, sample, k)
    return index


def search(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows found for each query, by inner product.

    ``vectors`` holds vec_id (bigint) and embedding; ``queries`` tells which rows ask.
    A query's own vec_id is no candidate.  Returns query_id, rank, vec_id and score,
    the exact inner product in double precision; ties go to the smaller vec_id.
    Vectors that are null, empty, all zero or hold null or non-finite components, and
    rows without an id, take no part; a shorter vector counts as filled up with zeros.
    Repeated rows are candidates each, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).filter(
        F.col("vec_id").isNotNull() & finite(F.col("embedding"))).filter(some)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(rows, count, width, k)
    fitted = spark.sparkContext.broadcast(index)
    given = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = fitted.value.cells(matrix(pa.chunked_array([batch.column(1)]), np.float64, width)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], ["vec_id", "vector", "cell"])

    placed = rows.mapInArrow(locate, f"{given}, cell int")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.countDistinct(F.xxhash64("vector")).alias("different")).collect()
    index.weight = np.zeros(len(index.first) * len(index.second), np.int64)
    index.blocks = np.zeros((len(index.weight), 2), np.int64)
    last, room = -1, 0
    for cell, n, different in sorted(sizes):  # one for each pair of centroids at most
        index.weight[cell] = different
        if n > room:
            last, room = last + 1, BLOCK_ROWS
        index.blocks[cell] = last, max(1, math.ceil(n / BLOCK_ROWS))
        last += index.blocks[cell, 1] - 1
        room -= min(room, math.ceil(n / index.blocks[cell, 1]))
    known = spark.sparkContext.broadcast(index)
    asking = rows.filter(queries)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways: list[list[tuple[int, list[int]]]] = []
            for query in matrix(pa.chunked_array([batch.column(1)]), np.float64, width) if batch.num_rows else []:
                by_block: dict[int, list[int]] = {}
                for cell in known.value.visited(query):
                    first, filled = known.value.blocks[cell].tolist()
                    for block in range(first, first + filled):
                        by_block.setdefault(block, []).append(cell)
                ways.append(list(by_block.items()))
            kind = pa.map_(pa.int32(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], ["vec_id", "vector", "ways"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors_in = matrix(pa.chunked_array([batch.column(1)]), np.float64, width) if batch.num_rows else np.zeros((0, width))
            cells = known.value.cells(vectors_in)
            first, filled = known.value.blocks[cells].T
            spread = np.abs(batch.column(0).to_numpy() * 2_654_435_761 % (1 << 32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32()), pa.array(first + spread % filled, pa.int32())], ["vec_id", "vector", "cell", "block"])

    routed = stage(asking.mapInArrow(route, f"{given}, ways map<int, array<int>>"), "queries")
    needed = routed.select(F.explode(F.map_keys("ways")).alias("block")).groupBy("block").agg(
        F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("parts"))
    left = rows.mapInArrow(settle, f"{given}, cell int, block int").join(needed, "block").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    right = routed.select("vec_id", "vector", F.explode("ways").alias("block", "cells")).join(needed, "block").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")

    def rank(entries: pa.Table, queries_in: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not entries.num_rows or not queries_in.num_rows:
            return empty
        entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        points, asked = matrix(entries["vector"], np.float64, width), matrix(queries_in["vector"], np.float64, width)
        query_ids, ways = queries_in["vec_id"].to_numpy(), queries_in["cells"].to_pylist()
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        for start in range(0, len(asked), 256):
            scores = asked[start : start + 256] @ points.T
            for row, own in enumerate(scores, start):
                own[~np.isin(cells, ways[row]) | (ids == query_ids[row])] = -np.inf
                bound = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                best = np.flatnonzero((own >= bound - 1e-9 * (1 + abs(bound))) & (own > -np.inf)) if bound > -np.inf else np.flatnonzero(own > -np.inf)
                pairs.append((np.full(len(best), row), best))
        row, best = (np.concatenate(side) for side in zip(*pairs, strict=True))
        exact = np.zeros(len(row))
        for i in range(width):  # in one fixed order, so that equal vectors get equal scores
            exact += asked[row, i] * points[best, i]
        order = np.lexsort((ids[best], -exact, row))
        row, best, exact = row[order], best[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        return pa.table({"query_id": query_ids[row[kept]], "vec_id": ids[best[kept]], "score": exact[kept]})

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(rank, "query_id long, vec_id long, score double")
    return nearest(found, k)
