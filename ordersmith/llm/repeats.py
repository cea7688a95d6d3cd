"""Remove passages that occur earlier in the corpus, to the byte.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts earlier.
Strings are named by prefix doubling: the names of two halves, at an offset that
doubles each time, make the name of the whole, from single bytes up to ``LENGTH``.

Sorting every position of a corpus between the steps would move many times its size.
So positions leave early, as they do when their rank is unique.  All strings that share
their smallest 32-byte name form a run of neighbouring positions, and only the runs
travel.  Those whose smallest name occurs once in the corpus are done.  Of runs that
are equal as a whole, all but the first are repeats.  What is left are runs at the edges
of a repeated passage, which are compared string by string.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.texts import text_slices
from ordersmith.session import stage

LENGTH = 100
SHORT = 32
#: Edges with one smallest name that a task compares at once; more are dealt out string by string.
GROUP = 1_000
_BYTES = np.random.default_rng(100).integers(1, 1 << 63, 256, np.uint64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The name of two neighbouring strings."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start, the smallest 32-byte name inside the string, and the string's own name."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    name, size, short = _BYTES[data], 1, None
    while size * 2 <= LENGTH:
        name, size = _pair(name[:-size], name[size:]), size * 2
        if size == SHORT:
            short = name
    rest = LENGTH - size
    whole = _pair(name[: len(name) - rest], name[rest:]) if rest else name
    smallest, width, places = short, 1, LENGTH - SHORT + 1
    while width * 2 <= places:
        smallest, width = np.minimum(smallest[:-width], smallest[width:]), width * 2
    rest = places - width
    return (np.minimum(smallest[: len(smallest) - rest], smallest[rest:]) if rest else smallest), whole


def runs(smallest: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each run, and the name of all its strings together."""
    change = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    starts = np.concatenate([[0], change]) if len(smallest) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(smallest)))
    if len(sizes) and sizes.max() > LENGTH:  # a run must not leave bytes that neither its first nor its last string covers
        cuts = [np.arange(start, start + size, LENGTH) for start, size in zip(starts, sizes, strict=True)]
        starts = np.concatenate(cuts)
        sizes = np.diff(np.append(starts, len(smallest)))
    return starts, sizes, _pair(_pair(whole[starts], whole[starts + sizes - 1]), sizes.astype(np.uint64))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8"), np.uint8)


def _all_runs(docs: DataFrame, kind: str) -> DataFrame:
    """The different runs of every document: smallest, whole, doc, start, size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, 1):
                out: list[tuple[np.ndarray, ...]] = []
                for row, text in enumerate(texts):
                    smallest, whole = names(_bytes(text))
                    starts, sizes, together = runs(smallest, whole)
                    first = np.sort(np.unique(together, return_index=True)[1])
                    starts = starts[first]
                    out.append((smallest[starts].view(np.int64), together[first].view(np.int64), np.full(len(first), row), starts * 128 + sizes[first]))
                columns = [np.concatenate(column) for column in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), piece.column(0).take(pa.array(columns[2])), pa.array(columns[3], pa.int64())],
                                                 ["smallest", "whole", "doc", "place"])

    return docs.mapInArrow(run, f"smallest long, whole long, doc {kind}, place long")


def _packed(docs: DataFrame, kind: str) -> DataFrame:
    """Documents with compressed texts, for joins that have to move them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, 1):
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array([zlib.compress(t.encode("utf-8"), 1) for t in texts], pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(run, f"doc_id {kind}, packed binary")


def _later(found: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows (doc, place, keys) that are the first with their keys, and all others."""
    first = found.groupBy(*keys).agg(F.min(F.struct("doc", "place")).alias("first"))
    marked = stage(found.join(first, keys).withColumn("is_first", (F.col("doc") == F.col("first.doc")) & (F.col("place") == F.col("first.place"))).drop("first"), "repeats")
    return marked.filter("is_first").drop("is_first"), marked.filter("not is_first").drop("is_first")


def _edge_bodies(docs: DataFrame, edges: DataFrame, kind: str) -> DataFrame:
    """The bytes (body) that the strings of each run in ``edges`` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, runs_in = zlib.decompress(batch.column(1)[row].as_py()), batch.column(2)[row].as_py()
                spots = [(r["place"] // 128, r["place"] % 128) for r in runs_in]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["smallest"] for r in runs_in], pa.int64()), pa.array([r["n"] > GROUP for r in runs_in], pa.bool_()),
                    pa.array([batch.column(0)[row].as_py()] * len(runs_in), batch.column(0).type), pa.array([r["place"] for r in runs_in], pa.int64()),
                    pa.array([data[start : start + size - 1 + LENGTH] for start, size in spots], pa.binary())], ["smallest", "many", "doc", "place", "body"])

    by_doc = edges.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("smallest", "place", "n")).alias("runs"))
    return _packed(docs, kind).join(by_doc, "doc_id").select("doc_id", "packed", "runs").mapInArrow(run, f"smallest long, many boolean, doc {kind}, place long, body binary")


def _strings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all strings in the runs of ``batch``: their run, place, smallest name and name."""
    bodies, places = batch.column("body"), batch.column("place").to_numpy()
    starts, sizes = places // 128, places % 128
    smallest, whole = names(np.frombuffer(b"".join(bodies.to_pylist()), np.uint8))
    first = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return row, (starts[row] + inside) * 128 + 1, smallest[first[row] + inside], whole[first[row] + inside]


def _grouped(bodies: DataFrame, kind: str) -> DataFrame:
    """Strings (doc, place) that occur before, of runs whose group fits a task."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        row, place, smallest, whole = _strings(batch)
        again = np.ones(len(row), bool)
        again[np.unique(_pair(smallest, whole), return_index=True)[1]] = False  # rows come in the order of the corpus
        return pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(row[again])), pa.array(place[again])], ["doc", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch.column(0).to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if cut and (waiting or cut):  # the last group may go on in the next batch
                yield settle(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif waiting and len(group) and waiting[-1].column(0)[-1].as_py() != group[0]:
                yield settle(pa.Table.from_batches(waiting))
                waiting = []
            if len(group):
                waiting.append(batch.slice(cut))
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    ordered = bodies.select("smallest", "doc", "place", "body").repartition("smallest").sortWithinPartitions("smallest", "doc", "place")
    return ordered.mapInArrow(run, f"doc {kind}, place long")


def _dealt_out(bodies: DataFrame, kind: str) -> DataFrame:
    """Every string of the runs on its own: smallest, whole, doc, place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4_096):
                piece = batch.slice(start, 4_096)
                row, place, smallest, whole = _strings(piece)
                yield pa.RecordBatch.from_arrays([pa.array(smallest.view(np.int64)), pa.array(whole.view(np.int64)), piece.column(0).take(pa.array(row)), pa.array(place)],
                                                 ["smallest", "whole", "doc", "place"])

    return bodies.select("doc", "place", "body").mapInArrow(run, f"smallest long, whole long, doc {kind}, place long")


def _cut(data: np.ndarray, places: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many spans."""
    smallest, whole = names(data)
    again = np.zeros(len(whole), bool)
    ordered = np.sort(whole)
    if (ordered[1:] == ordered[:-1]).any():
        again[:] = True
        again[np.unique(whole, return_index=True)[1]] = False
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, places // 128, 1)
    np.add.at(edges, places // 128 + places % 128 - 1 + LENGTH, -1)
    own = np.flatnonzero(again)
    np.add.at(edges, own, 1)
    np.add.at(edges, own + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return data[~gone].tobytes(), int(gone.sum()), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of passages that occur earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    Returns doc_id, n_bytes (of the UTF-8 text), n_removed, n_spans and kept (the
    remaining bytes, which may cut a character).  Null texts count as empty.  A doc_id
    names one text: rows that repeat both get equal results.  A text without doc_id is
    only searched for its own repeats.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _all_runs(docs.filter(F.col("doc_id").isNotNull()), kind)
    often = found.groupBy("smallest").agg(F.count("*").alias("n")).filter("n > 1").select("smallest")
    first, later = _later(stage(found.join(often, "smallest"), "runs"), ["smallest", "whole"])
    # a run's strings can occur elsewhere only in a run with the same smallest name
    mixed = first.groupBy("smallest").agg(F.count("*").alias("n")).filter("n > 1")
    bodies = stage(_edge_bodies(docs, first.join(mixed, "smallest"), kind), "edges")
    _, single = _later(_dealt_out(bodies.filter("many"), kind), ["smallest", "whole"])
    single = single.select("doc", "place").union(_grouped(bodies.filter("not many"), kind))
    by_doc = later.select("doc", "place").union(single).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                sizes, left = [], []
                for packed, places in zip(piece.column(1), piece.column(2), strict=True):
                    data = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
                    sizes.append(len(data))
                    left.append(_cut(data, np.array(places.as_py() or [], np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sizes, pa.int64()), pa.array([x[1] for x in left], pa.int64()),
                                                  pa.array([x[2] for x in left], pa.int64()), pa.array([x[0] for x in left], pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _packed(docs, kind).join(by_doc, "doc_id", "left").select("doc_id", "packed", "places").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
