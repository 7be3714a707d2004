"""Exact set-similarity join of documents on their word shingles, by rare prefixes.

A document is the set of its shingles, and equal sets are one node. All sets are sorted in one
order, rare shingles first. Two sets can only be similar enough if their first few shingles, the
prefix, have one in common, and nodes meet on these. Three filters then rule pairs out before
any text is fetched: their lengths, the positions of the shared shingle (what comes before it
differs, what follows bounds the overlap) and the parity maps of both sets (each shingle flips one
bit, so every bit that differs stands for a shingle they don't share). A map grows with its set, so
long texts are told apart as well as short ones; small maps of one size go before them where many
nodes meet. Each pair that is left is verified once on the full sets.

The order comes from a table of counts of fixed size, in which rare shingles may share a
counter. Any order gives the same links; a good one gives fewer pairs to look at.

Where thousands of texts are alike, their pairs are never listed: each node of a prefix first
meets one leader, and then only what is still in another component than most others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.graph import relabelled
from curbside.llm.neardup import WHOLE, parity, shingle_sets
from curbside.llm.words import Texts, mix, slices, spread, stored

#: Bits of a counter's number; the table that every task gets has one byte for each counter.
COUNTER_BITS = 20
#: A parity map has at least this many bits, and at least one for every two shingles.
LEAST_BITS = 64

#: Texts are taken together up to this many bytes; a worker's arrays are about thirty times as large.
TEXT_BYTES = 256 << 10

#: Bits of the map that keeps most texts out of the last join.
FILTER_BITS = 1 << 23

_NODE = "struct<a: bigint, b: bigint>"
#: The 64-bit words of a small parity map.
_SMALL = ["w0", "w1", "w2", "w3"]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_ranks(docs: DataFrame, size: int, lower: bool) -> np.ndarray:
    """How frequent the shingles of each counter are in all documents, as a byte on a logarithmic scale."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                hashes, _ = shingle_sets(Texts(part.column("text"), lower), size)
                times += np.bincount(_counter(hashes), minlength=len(times))
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used])], ["counter", "times"])

    counts = docs.select("text").mapInArrow(work, "counter long, times long").groupBy("counter").agg(
        F.least(F.round(6 * F.log2(F.sum("times") + 1)), F.lit(255)).cast("short").alias("rank")).toArrow()
    ranks = np.zeros(1 << COUNTER_BITS, dtype=np.uint8)
    ranks[counts["counter"].to_numpy()] = counts["rank"].to_numpy()
    return ranks


def prefixes(hashes: np.ndarray, begin: np.ndarray, ranks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every set's prefix in their order, and where each set's begin."""
    sizes = np.diff(begin)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    hashes = hashes[np.lexsort((hashes, ranks[_counter(hashes)], owner))]
    lengths = np.where(sizes, sizes - -(-percent * sizes // 100) + 1, 0)
    return hashes[spread(begin[:-1], lengths)], np.concatenate([[0], np.cumsum(lengths)])


def parity_maps(hashes: np.ndarray, begin: np.ndarray) -> pa.Array:
    """A bitmap of every set in which each shingle flips one bit. Sizes are powers of two, so a map can be folded to a smaller one."""
    sizes = np.diff(begin)
    bits = np.maximum(LEAST_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 2) / 2)).astype(np.int64))
    ends = np.cumsum(bits)
    spots = (mix(hashes ^ np.uint64(0x9E6C63D0876A9A47)) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(np.repeat(ends - bits, sizes) + spots, minlength=bits.sum()) & 1
    data = np.packbits(flips.astype(np.uint8), bitorder="little")
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def least_differing(maps_a: pa.Array, maps_b: pa.Array) -> np.ndarray:
    """Row by row, how many shingles two sets differ in at least, by their parity maps."""
    sizes = [pc.binary_length(maps).to_numpy(zero_copy_only=False) for maps in (maps_a, maps_b)]
    found = np.zeros(len(maps_a), dtype=np.int64)
    for size_a, size_b in set(zip(*(s.tolist() for s in sizes))):
        rows = np.flatnonzero((sizes[0] == size_a) & (sizes[1] == size_b))
        least = min(size_a, size_b)
        a, b = (np.bitwise_xor.reduce(np.frombuffer(b"".join(maps.take(pa.array(rows)).to_pylist()), dtype=np.uint8).reshape(
            len(rows), -1, least), axis=1) for maps in (maps_a, maps_b))
        found[rows] = np.bitwise_count(a ^ b).sum(axis=1)
    return found


def _described(docs: DataFrame, size: int, percent: int, lower: bool) -> DataFrame:
    """key, doc, n, node (a hash of the set), a small and a full parity map, and the prefix of every document."""
    ranks = shingle_ranks(docs, size, lower)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                hashes, begin = shingle_sets(Texts(part.column("text"), lower), size)
                n = np.diff(begin)
                full = np.flatnonzero(n)
                whole = np.zeros((2, len(n)), dtype=np.uint64)
                for i, seed in enumerate((0, 0x5DEECE66D)):
                    if len(full):
                        whole[i, full] = np.add.reduceat(mix(hashes ^ np.uint64(seed)), begin[full])
                small = np.zeros((len(n), len(_SMALL)), dtype=np.uint64)
                if len(full):
                    small[full] = np.bitwise_xor.reduce(parity(hashes, begin[full]).reshape(len(full), WHOLE // len(_SMALL), -1), axis=1)
                shingles, at = prefixes(hashes, begin, ranks, percent)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("doc"), pa.array(n), pa.StructArray.from_arrays([pa.array(w.view(np.int64)) for w in whole], names=["a", "b"]),
                     pa.StructArray.from_arrays([pa.array(w.view(np.int64)) for w in small.T.copy()], names=_SMALL), parity_maps(hashes, begin),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                    names=["key", "doc", "n", "node", "small", "parity", "prefix"])

    small_map = f"struct<{', '.join(f'{w}: bigint' for w in _SMALL)}>"
    return docs.mapInArrow(work, f"key {docs.schema['key'].dataType.simpleString()}, doc {_NODE}, n long, node {_NODE}, small {small_map}, "
                                 "parity binary, prefix array<long>")


def _possible(percent: int) -> Column:
    """Whether x and y, which share the shingle at these positions, are similar enough by their lengths and what surrounds it."""
    n_x, n_y, at_x, at_y = F.col("x.n"), F.col("y.n"), F.col("x.position"), F.col("y.position")
    lengths = (100 * n_x >= percent * n_y) & (100 * n_y >= percent * n_x)
    both = n_x + n_y
    positions = (100 + percent) * (F.least(n_x - at_x, n_y - at_y)) >= percent * both
    # similar sets differ in at most this share of their sizes' sum; at their first common shingle all before differ
    return lengths & positions & ((100 + percent) * (at_x + at_y) <= (100 - percent) * both)


def _maps_close(percent: int) -> Column:
    """Whether x and y may be similar enough by their small parity maps."""
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"x.small.{w}").bitwiseXOR(F.col(f"y.small.{w}"))) for w in _SMALL])
    return (100 + percent) * differing <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs a < b of the nodes x and y."""
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b of nodes that may be similar enough by their parity maps, with a document of each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "parity_a"):
                differing = least_differing(part.column("parity_a"), part.column("parity_b"))
                near = (100 + percent) * differing <= (100 - percent) * part.column("both").to_numpy()
                yield part.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(near))

    a, b = (nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("doc", "n", "parity")]) for end in ("a", "b"))
    both = (F.col("n_a") + F.col("n_b")).alias("both")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "doc_a", "doc_b", both, "parity_a", "parity_b").mapInArrow(
        work, ", ".join(f"{c} {_NODE}" for c in ("a", "b", "doc_a", "doc_b")))


def alike(texts_a: pa.Array, texts_b: pa.Array, size: int, percent: int, lower: bool) -> np.ndarray:
    """Row by row, whether the full shingle sets of two texts are similar enough."""
    found = [shingle_sets(Texts(texts, lower), size) for texts in (texts_a, texts_b)]
    sizes = [np.diff(begin) for _, begin in found]
    rows = np.arange(len(texts_a))
    hashes, row = np.concatenate([hashes for hashes, _ in found]), np.concatenate([np.repeat(rows, n) for n in sizes])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    common = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=len(rows))
    return 100 * common >= percent * (sizes[0] + sizes[1] - common)


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int, lower: bool) -> DataFrame:
    """The pairs a, b of nodes whose full sets are similar enough. Texts are moved, since they take less room than their sets."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", TEXT_BYTES):
                similar = alike(part.column("text_a"), part.column("text_b"), size, percent, lower)
                yield part.select(["a", "b"]).filter(pa.array(similar))

    # these joins run alike at every size
    a, b = (texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")).hint("merge") for end in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(work, f"a {_NODE}, b {_NODE}")


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc and text of all wanted rows and a few others, so that a join with wanted moves few texts.

    The wanted rows are marked in a bitmap of fixed size. The more are wanted, the more others pass.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    maps = wanted.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    marked = np.zeros((FILTER_BITS // 8 // 4096, 4096), dtype=np.uint8)
    for row in maps:
        marked[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    marked = marked.ravel()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["slot"].to_numpy()
            yield batch.filter(pa.array((marked[at >> 3] >> (at & 7)) & 1 == 1)).select(["doc", "text"])

    return rows.select("doc", "text", slot.alias("slot")).mapInArrow(work, f"doc {_NODE}, text string")


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90,
                 lower: bool = True) -> DataFrame:
    """One row per row of docs: key, n_shingles and component_id.

    Documents are linked when 100 * shared shingles >= percent * all shingles of both.
    component_id is the smallest key that can be reached over links, the document's own
    included; null keys come after all others. A text with fewer than size words is one
    shingle. Null texts and texts without words have none and are linked with nothing.
    Repeated rows are linked and each returned. lower: capitals A to Z count as small ones.
    """
    mark = F.struct(*[F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias(seed) for seed in ("a", "b")])
    rows = docs.select(F.col(key).alias("key"), mark.alias("doc"), F.col(text).alias("text"))
    described = stored(_described(rows, size, percent, lower), "jaccard-prefixes")
    # a hash alone tells nodes apart here; what is dealt out is kept small, since there is a row for every tenth shingle
    entries = described.select("node.a", "node.b", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("position", "shingle"))
    # shingles of one node only are dropped where the entries are dealt out, and leaders are found there, so these move once
    holders = Window.partitionBy("shingle")
    shared = entries.withColumn("low", F.min("a").over(holders)).withColumn("high", F.max("a").over(holders)).where("low < high").select(
        "shingle", "a", "b", "n", "position").distinct().select("shingle", F.struct(F.struct("a", "b").alias("node"), "n", "position").alias("x"))
    led = shared.withColumn("first", F.min(F.struct(F.xxhash64("x.node").alias("order"), F.col("x").alias("y"))).over(holders)).withColumn(
        "size", F.count("*").over(holders)).select("shingle", "x", F.col("first.y").alias("y"), "size")
    leader = F.when((F.col("x.node") != F.col("y.node")) & _possible(percent), F.col("y.node")).alias("leader")
    crowded = stored(led.select("shingle", "x.*", "size", leader), "jaccard-shared")
    nodes = stored(described.where("n > 0").groupBy("node").agg(F.min(F.struct("doc", "n", "small", "parity")).alias("one")).select(
        "node", "one.*"), "jaccard-nodes")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough; only texts of these pairs are dealt out again."""
        close = stored(_close(pairs, nodes, percent), "jaccard-close")
        ends = F.array(*[F.struct(F.col(end).alias("node"), F.col(f"doc_{end}").alias("doc")) for end in ("a", "b")])
        wanted = stored(close.select(F.explode(ends).alias("end")).select("end.*").distinct(), "jaccard-wanted")
        texts = _likely(rows, wanted).join(wanted.hint("merge"), "doc").dropDuplicates(["doc"]).select("node", "text")
        return _verified(close.select("a", "b"), stored(texts, "jaccard-texts"), size, percent, lower)

    met = stored(_pairs(crowded.where("leader IS NOT NULL").select(F.col("node").alias("x"), F.col("leader").alias("y"))), "jaccard-pairs")
    own = crowded.select("node", F.col("node").alias("label")).distinct()
    labels = relabelled(stored(own, "jaccard-labels"), confirmed(met))

    # what shares a shingle with nodes of other components: all but each shingle's largest component meet every other node there
    # (two nodes alone have met already)
    placed = crowded.where("size > 2").select("shingle", "node", "n", "position").join(
        labels.join(nodes.select("node", "small"), "node"), "node")
    parts = placed.groupBy("shingle", "label").agg(F.count("*").alias("members"))
    largest = parts.groupBy("shingle").agg(F.max(F.struct("members", "label")).alias("top"), F.count("*").alias("parts")).where(
        "parts > 1").select("shingle", F.col("top.label").alias("largest"))
    mixed = stored(placed.join(largest, "shingle").withColumn("stray", F.col("label") != F.col("largest")), "jaccard-mixed")
    once = (F.col("x.label") != F.col("y.label")) & (~F.col("x.stray") | (F.col("x.node") < F.col("y.node")))
    others = mixed.alias("x").join(mixed.where("stray").alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & once & _possible(percent) & _maps_close(percent))
    left = stored(_pairs(others.select(F.col("x.node").alias("x"), F.col("y.node").alias("y"))).join(met, ["a", "b"], "left_anti"), "jaccard-pairs")
    labels = relabelled(labels, confirmed(left))

    found = described.select("key", "n", "node", F.col("n") == 0).toDF("key", "n", "node", "empty").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    # rows without shingles would all have one label, so they are left out of the groups
    first = found.where("not empty").groupBy("label").agg(F.min("key").alias("component_id"))
    linked = found.where("not empty").join(first, "label").select("key", "n", "component_id")
    return linked.union(found.where("empty").select("key", "n", F.col("key"))).toDF(key, "n_shingles", "component_id")
