"""Find near-duplicate documents with bottom-k sketches.

A document is its set of shingles (runs of so many words), hashed by one function.  Its
sketch is the ``SKETCH`` smallest hashes.  Documents with equal sets form a class at once.  Two other
classes that are similar enough share most of their sketches.  So somewhere they share
``RUN`` neighbouring values, and they meet in the inverted list of that run: where at
most a fifth of the values differs, those that differ can't break up all longer runs.
Documents that only share common phrases hardly ever share such a run.

A list of n classes isn't turned into n * n pairs.  Each class is compared with a single
hub first, the one that meets the most other classes, and similar ones join into
components.  What lists still hold apart is compared with a few hubs of other components.
A comparison estimates the similarity from the union of the two sketches.  Only where
that comes close are the full sets fetched to settle it.  Lists that still hold several components are joined into families.  In
each family, whatever is outside its largest component is compared with all of it, in
blocks of fixed size, so that no link between two components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.graph import components
from ordersmith.llm.texts import text_slices
from ordersmith.session import stage

SIMILAR_PERCENT = 80
SKETCH = 64
#: In full sets a shared run this long is certain; in sketches one link in a million at the threshold lacks it.
RUN = 4
#: Similar sets of up to ``SMALL`` shingles are only sure to share a run of two.
SMALL = 16
#: Estimates this far below the threshold are still settled on the full sets.
MARGIN = 0.25
#: Hubs of each list in the rounds after the first.
HUBS = (2, 10)
BLOCK = 512
NODE_BITS = 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_DRAW = np.random.default_rng(20_240_229)
_LETTERS = _DRAW.integers(1, 1 << 63, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(4096, _BASE, np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``length`` words; of the whole text if it has fewer."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = np.concatenate([[True], _SPACE[data], [True]])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    letters = _mix(_LETTERS[data] + _POWERS[place & 4095] + (place >> 12).astype(np.uint64))
    letters[_SPACE[data]] = 0
    words = _mix(np.add.reduceat(letters, starts) + (ends - starts).astype(np.uint64))
    count = max(1, len(words) - length + 1)
    found = words[:count]
    for i in range(1, min(length, len(words))):
        found = _mix(found * np.uint64(3) + (words[i : i + count] ^ np.uint64(_BASE)))
    return np.unique(found)


def _runs(sketch: np.ndarray) -> np.ndarray:
    """A value for each run of neighbouring values in the sketch."""
    found = []
    for size in (RUN, 2)[: 1 + (len(sketch) <= SMALL)]:
        value = np.full(max(0, len(sketch) - size + 1), size, np.uint64)
        for i in range(size if len(value) else 0):
            value = _mix(value * np.uint64(3) + sketch[i : i + len(value)])
        found.append(value)
    return np.unique(np.concatenate(found)).view(np.int64)


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, and its sketch."""
    signed = lambda hashes: (hashes[:SKETCH] ^ np.uint64(1 << 63)).view(np.int64)  # in the same order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, 1):
                sets = [shingles(text, length) for text in texts]
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([signed(s) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, digest binary, sketch array<long>")


def _lists(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, class, alone) of the runs that several classes hold.

    ``alone`` is lowest for the class that meets the most others, counted over all its
    lists.  Where many texts vary one original, that is the original, and it is similar
    to all of them even if they aren't to each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_runs(np.array(s, np.int64).view(np.uint64) ^ np.uint64(1 << 63)) for s in batch.column(1).to_pylist()]
            name = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            yield pa.RecordBatch.from_arrays([name, pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["class", "value"])

    kind = classes.schema["class"].dataType.simpleString()
    values = classes.select("class", "sketch").mapInArrow(run, f"class {kind}, value long")
    lists = stage(values.withColumn("n", F.count("*").over(Window.partitionBy("value"))).filter("n > 1"), "lists")
    return lists.drop("n").join(lists.groupBy("class").agg((-F.sum("n")).alias("alone")), "class")


def _promising(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be similar by their sizes and the union of their sketches."""
    one, two = (classes.select(F.col("class").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"of_{name}")) for name in "ab")
    joined = pairs.join(one, "a").join(two, "b")
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("of_a", "of_b")))
    sizes = 100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b")
    return joined.filter(sizes).filter(both >= (SIMILAR_PERCENT / 100 - MARGIN) * F.size(union)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Texts travel and not their sets, which take several times the room.
    """

    def similar(left: np.ndarray, right: np.ndarray) -> bool:
        common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * common >= SIMILAR_PERCENT * (len(left) + len(right) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = [similar(shingles(left[i].as_py(), length), shingles(right[i].as_py(), length)) for i in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one, two = (texts.select(F.col("class").alias(name), F.col("text").alias(f"of_{name}")) for name in "ab")
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "of_a", "of_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def near_copies(docs: DataFrame, length: int) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its component of near copies.

    Two documents are linked if they share ``SIMILAR_PERCENT`` of their shingles of
    ``length`` words.  Short shingles also link texts that reuse each other's phrases in
    another order; long ones only link texts that run alike.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    itself included) and kept (whether that is its own).  Texts that are null or have
    no words have no shingles and link with nothing.  A row without doc_id can't be
    named and stays on its own, with a null component, kept.  An empty table gives an
    empty result.
    """
    known = stage(_sketches(docs, length), "sketches")
    worded = known.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    heads = stage(worded.groupBy("digest").agg(F.min("doc_id").alias("class")), "classes")
    sketches = worded.select(F.col("doc_id").alias("class"), "n_shingles", "sketch")
    lists = stage(_lists(sketches.join(heads, "class", "left_semi")), "lists")
    names = _linked(docs, sketches, lists, length)
    named = heads.join(names, heads["class"] == names["node"], "left").select("digest", F.coalesce("component", "class").alias("component_id"))
    result = known.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _linked(docs: DataFrame, sketches: DataFrame, lists: DataFrame, length: int) -> DataFrame:
    """Components (node, component) of the classes that have a similar one in a list."""
    names = stage(lists.select(F.col("class").alias("node"), F.col("class").alias("component")).distinct(), "components")
    classes = stage(_listed(sketches, names), "classes")
    texts = docs.select(F.col("doc_id").alias("class"), F.coalesce("text", F.lit("")).alias("text"))
    texts = stage(_listed(texts, names).dropDuplicates(["class"]), "texts")

    def joined(pairs: DataFrame) -> DataFrame:
        """``names`` after joining the components of the similar ones among ``pairs`` (a, b)."""
        links = _verified(stage(_promising(pairs.distinct(), classes), "pairs"), texts, length)
        one, two = (names.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}")) for name in "ab")
        return _merged(names, links.join(one, "a").join(two, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))

    names = joined(_nearest(lists))
    done = 0
    for hubs in HUBS:
        named = stage(_open(lists, names), "lists")
        order = Window.partitionBy("value").orderBy("alone", "class")
        hub = named.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= hubs).filter(F.col("place") > done).select(
            "value", F.col("class").alias("hub"), F.col("alone").alias("hub_alone"), F.col("component").alias("hub_component"))
        others = named.join(hub, "value").filter("component != hub_component")
        nearest = others.groupBy("class", "hub_component").agg(F.min_by("hub", F.struct("hub_alone", "hub")).alias("hub"))  # one stands for its component
        names, done = joined(nearest.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b"))), hubs
    return _merged(names, _family_links(_open(lists, names), texts, length))


def _listed(rows: DataFrame, names: DataFrame) -> DataFrame:
    """The ``rows`` whose class is a node of ``names``.

    Most documents resemble no other.  A bitmap of the hashed nodes, about ``NODE_BITS``
    bits each, drops nearly all of those before the join shuffles whole texts.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(NODE_BITS * names.count() + 1))
    bit = F.bitmap_bit_position("place").cast("int")
    bitmap = names.select(place("node").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = rows.withColumn("place", place("class")).join(F.broadcast(bitmap), F.bitmap_bucket_number("place") == F.col("bucket")).filter(
        F.getbit(byte, bit % 8) == 1)
    # nodes are unique; a semi-join would be moved below the bitmap's
    return likely.join(names.select("node"), F.col("class") == F.col("node")).select(*rows.columns)


def _nearest(lists: DataFrame) -> DataFrame:
    """Each class with one hub (a, b): of all that share a list with it, the one that meets the most others."""
    first = lists.groupBy("value").agg(F.min(F.struct("alone", "class")).alias("hub"))
    hubs = lists.join(first, "value").groupBy("class").agg(F.min("hub")["class"].alias("hub")).filter("class != hub")
    return hubs.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b"))


def _open(lists: DataFrame, names: DataFrame) -> DataFrame:
    """The lists (value, class, component) that still hold several components."""
    named = lists.join(names, lists["class"] == names["node"]).select("value", "class", "alone", "component")
    several = named.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return named.join(several.select("value"), "value", "left_semi")


def _merged(names: DataFrame, links: DataFrame) -> DataFrame:
    """``names`` after joining the components that ``links`` (a, b) connect."""
    links = stage(links.distinct(), "links")
    if links.isEmpty():
        return names
    merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return stage(names.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component")), "components")


def _family_links(named: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links between components (a, b) whose members meet in a list."""
    named = stage(named, "lists")
    first = named.groupBy("value").agg(F.min("class").alias("b"))
    kind = named.schema["class"].dataType.simpleString()
    spokes = named.join(first, "value").select(F.col("class").alias("a"), "b").distinct()
    if spokes.isEmpty():
        return spokes
    families = components(spokes).withColumnRenamed("component", "family")
    member = named.select("class", "component").distinct().join(families, F.col("class") == F.col("node")).select("class", "component", "family")
    member = stage(member.join(texts, "class"), "families")
    sizes = member.groupBy("family", "component").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
    # families of a single component have nothing to compare
    member = member.join(sizes.filter("n > largest.n"), "family")
    lefts, rights = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n") - F.col("largest.n"), F.col("n")))
    deal, every = lambda n: F.pmod(F.xxhash64("class"), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    small = member.filter("component != largest.component").withColumn("left", deal(lefts)).withColumn("right", every(rights))
    whole = member.withColumn("right", deal(rights)).withColumn("left", every(lefts))

    def sets(column: pa.ChunkedArray) -> list[np.ndarray]:
        return [shingles(text.as_py(), length) for text in column]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: set[tuple[object, object]] = set()
        if left.num_rows and right.num_rows:
            one, two = left["component"].to_pylist(), right["all_component"].to_pylist()
            for i, j in zip(*np.nonzero(_similar_rows(sets(left["text"]), sets(right["all_text"]))), strict=True):
                if one[i] != two[j]:
                    found.add((one[i], two[j]))
        both = list(zip(*found, strict=True)) or [(), ()]
        return pa.table({name: pa.array(side, left["component"].type) for name, side in zip("ab", both, strict=True)})

    keys, columns = ("family", "left", "right"), ("family", "left", "right", "component", "text")
    blocks_of_all = whole.select(*columns).toDF(*(f"all_{c}" for c in columns)).groupBy(*(f"all_{c}" for c in keys))
    return small.select(*columns).groupBy(*keys).cogroup(blocks_of_all).applyInArrow(compare, f"a {kind}, b {kind}")


def _similar_rows(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which rows of two blocks of sets are similar, from the exact sizes of all intersections."""
    sizes = [np.array([len(row) for row in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(size)), size) for size in sizes]
    common = np.intersect1d(*values)
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 8_192):
        part = common[start : start + 8_192]
        held = []
        for value, row, size in zip(values, rows, sizes, strict=True):
            place = np.searchsorted(part, value).clip(max=len(part) - 1)
            inside = part[place] == value
            holds = np.zeros((len(size), len(part)), np.float32)
            holds[row[inside], place[inside]] = 1
            held.append(holds)
        shared += held[0] @ held[1].T
    return 100 * shared >= SIMILAR_PERCENT * (sizes[0][:, None] + sizes[1][None, :] - shared)
