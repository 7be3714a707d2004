"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles. Documents with equal sets are one node. Each
node has MinHash samples, used twice: bands of samples put similar nodes into common
buckets, and all samples folded into a bitmap by parity (an odd sketch) estimate high
similarities from the number of bits in which two bitmaps differ. A second bitmap folds the
whole set: two of these never differ in more bits than the sets do in shingles, which rules
out most pairs just below the similarity. Pairs that pass both are confirmed on their full
sets; links make components.

A bucket can hold very many nodes, so its pairs are never listed. Each node meets one
leader per bucket, a different one in each band. Bands are taken in turns, and nodes that
are in one component already don't meet again, so a large group of copies costs a few pairs
a node. Where a bucket still holds several components afterwards, its nodes are compared
with a core, the shingles that most of them have. Nodes close to the core are similar for
certain. Others are similar only to nodes that differ from the core in the same way, or that
belong to another core, and meet those with which they share enough rare shingles. So no
link is left out, and copies of one text that are just too different never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.graph import relabelled
from curbside.llm.words import Texts, mix, slices, stored

#: Bands of samples; two documents of similarity 0.8 share none once in 150,000 times.
BANDS = 30
SAMPLES_PER_BAND = 5
SAMPLES = BANDS * SAMPLES_PER_BAND
#: First and last band of each turn. A few bands join most copies, which then need no pairs in the others.
TURNS = ((0, 4), (5, BANDS - 1))
#: 64-bit words of a sketch.
SKETCH = 8
#: 64-bit words of the bitmap of a whole set, a power of two.
WHOLE = 16
#: Standard deviations by which an estimate may fall short before a pair is dismissed.
MARGIN = 4.5
#: Ratio between the bounds of a class of set sizes.
CLASS = 1.04
#: Width of a class of excesses, for each shingle of a node.
TIER = 8
#: Nodes of a home that are compared with its core in one task, about.
HOME_PART = 100

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of size-word shingles, text by text, and where each text's begin, with the end of the last.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words = texts.word_hashes()
    hashes, at = texts.windows(words, size)
    text = texts.text[at]
    short = np.flatnonzero((texts.counts > 0) & (texts.counts < size))
    for n in np.unique(texts.counts[short]):
        runs, begin = texts.windows(words, int(n))
        own = texts.counts[texts.text[begin]] == n
        hashes, text = np.concatenate([hashes, runs[own]]), np.concatenate([text, texts.text[begin[own]]])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(texts.counts) + 1))


def sketch(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and odd sketches of sets that are not empty; begin: where each set begins."""
    samples = np.empty((len(begin), SAMPLES), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        samples[:, i] = np.minimum.reduceat(hashes * factor, begin)
    spots = mix(samples + np.arange(SAMPLES, dtype=np.uint64))
    bands = np.zeros((len(begin), BANDS), dtype=np.uint64)
    for i in range(SAMPLES_PER_BAND):
        bands = mix(bands * np.uint64(31) + samples[:, i::SAMPLES_PER_BAND])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    bits = np.zeros((len(begin), SKETCH), dtype=np.uint64)
    word, bit = spots >> np.uint64(61), np.uint64(1) << (spots & np.uint64(63))
    for i in range(SKETCH):
        bits[:, i] = np.bitwise_xor.reduce(np.where(word == i, bit, np.uint64(0)), axis=1)
    return bands, bits


def parity(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Bitmaps of whole sets that are not empty: each shingle flips one bit."""
    spots = mix(hashes ^ np.uint64(0x2545F4914F6CDD1D))
    word, bit = (spots >> np.uint64(32)) % np.uint64(WHOLE), np.uint64(1) << (spots & np.uint64(63))
    return np.stack([np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), begin) for i in range(WHOLE)], axis=1)


def _fingerprint(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def describe(docs: DataFrame, key: str, text: str, size: int, lower: bool) -> DataFrame:
    """One row per row: doc (a fingerprint of key and text), key, n, whole_a and whole_b (the set's hash), bands, bits and parity."""
    longs = pa.list_(pa.int64())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, begin = shingle_sets(Texts(part.column("text"), lower), size)
                n = np.diff(begin)
                full = np.flatnonzero(n)
                whole = np.zeros((2, len(n)), dtype=np.uint64)
                bands, bits, flips = (np.zeros((len(n), width), np.uint64) for width in (BANDS, SKETCH, WHOLE))
                if len(full):
                    whole[0, full] = np.add.reduceat(mix(hashes), begin[full])
                    whole[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5DEECE66D)), begin[full])
                    bands[full], bits[full] = sketch(hashes, begin[full])
                    flips[full] = parity(hashes, begin[full])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("key"), pa.array(n), *[pa.array(w.view(np.int64)) for w in whole],
                     *[pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(longs)
                       for x in (bands, bits, flips)]], names=schema.names)

    rows = docs.select(_fingerprint(key, text).alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))
    many = T.ArrayType(T.LongType())
    schema = T.StructType([rows.schema["doc"], rows.schema["key"], *[
        T.StructField(c, kind) for c, kind in (("n", T.LongType()), ("whole_a", T.LongType()), ("whole_b", T.LongType()),
                                               ("bands", many), ("bits", many), ("parity", many))]])
    return rows.mapInArrow(work, schema)


def _sets(docs: DataFrame, text: str, size: int, lower: bool) -> DataFrame:
    """doc and shingles, the full set, of rows with doc and the text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, begin = shingle_sets(Texts(part.column("text"), lower), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    names=["doc", "shingles"])

    return docs.select("doc", F.col(text).alias("text")).mapInArrow(work, "doc long, shingles array<long>")


def _differing(a: str, b: str, words: int) -> Column:
    """In how many bits two bitmaps differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(words)])


def _promising(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b whose sketches and bitmaps allow the similarity."""
    a, b = (nodes.select(F.col("doc").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "bits", "parity")])
            for end in ("a", "b"))
    size = 64 * SKETCH
    lowest = similarity - MARGIN * (similarity * (1 - similarity) / SAMPLES) ** 0.5
    most = size / 2 * (1 - (1 - 2 / size) ** (2 * SAMPLES * (1 - lowest)))  # bits that differ at that similarity
    percent = round(100 * similarity)
    # sets of this similarity differ in at most this share of their sizes' sum
    possible = (100 + percent) * _differing("parity_a", "parity_b", WHOLE) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    alike = _differing("bits_a", "bits_b", SKETCH) <= most + MARGIN * most ** 0.5 / 2
    return pairs.join(a, "a").join(b, "b").where(alike & possible).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b whose full sets are similar enough."""
    a = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    percent = round(100 * similarity)
    return pairs.join(a, "a").join(b, "b").where(
        100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) / F.log(F.lit(CLASS)))


def _sharing(rows: DataFrame, percent: int) -> DataFrame:
    """Every pair a, b of one place that differs in label and side and can be similar enough, where one at least is a stray.

    rows: doc, place, label, side, stray, n (the size of the set), excess and items. Two nodes are similar
    enough when they have at least (excess + excess) / 2 (100 + percent) items in common. Nodes that must share k items
    share one of the first size - k + 1 in any common order. With rare items first, few nodes meet.
    """
    about = ["doc", "place", "label", "side", "stray", "n", "excess"]
    each = rows.select(*about, F.explode("items").alias("item"))
    shared = each.groupBy("place", "item").agg(F.count("*").alias("times"), F.min("side").alias("low"), F.max("side").alias("high")) \
        .where("low < high").select("place", "item", "times")
    known = each.join(shared, ["place", "item"]).groupBy(*about).agg(F.sort_array(F.collect_list(F.struct("times", "item"))).alias("shared"))
    # the size and excess of the other node, in narrow classes, tell how many items both must share
    kind = F.struct(_size_class(F.col("n")).alias("size"), F.floor(F.col("excess") / (TIER * F.col("n"))).alias("tier"))
    least = rows.groupBy("place", kind.alias("other")).agg(
        F.min("excess").alias("least"), F.min(F.when(F.col("stray"), F.col("excess"))).alias("least_stray")).withColumn("size", F.col("other.size"))
    classed = known.withColumn("own", kind).withColumn("size", F.explode(F.sequence(
        _size_class(F.greatest(F.floor(F.col("n") * percent / 100), F.lit(1))), _size_class(F.ceil(F.col("n") * 100 / percent)))))
    # what is no stray only looks for strays
    needed = F.ceil((F.col("excess") + F.when(F.col("stray"), F.col("least")).otherwise(F.col("least_stray"))) / (2 * (100 + percent)) - 1e-6)
    first = F.greatest(F.size("shared") - F.greatest(needed, F.lit(1)) + 1, F.lit(0)).cast("int")
    found = ["place", "item", "own", "other"]
    keys = stored(classed.join(least, ["place", "size"]).where("stray or least_stray is not null").select(
        "doc", "place", "label", "side", "stray", "own", "other", F.explode(F.slice("shared", F.lit(1), first)).alias("at"))
        .select("doc", "label", "side", "stray", "place", "at.item", "own", "other"), "neardup-prefixes")
    strays = keys.where("stray").select("place", "item", F.col("own").alias("other"), F.col("other").alias("own"),
                                        *[F.col(c).alias(f"stray_{c}") for c in ("doc", "label", "side")])
    # two strays find each other from both sides; one is enough
    return keys.join(strays, found).where("label != stray_label and side != stray_side and (not stray or doc < stray_doc)").select(
        F.least("doc", "stray_doc").alias("a"), F.greatest("doc", "stray_doc").alias("b")).distinct()


def _across(sets: DataFrame, places: DataFrame, similarity: float, side: str = "label") -> DataFrame:
    """Every pair a, b of nodes with different labels and sides that can be similar enough, where one at least is a stray.

    sets: doc and shingles; places: doc, label, stray and the column side. Shingles found on one side only don't count.
    """
    percent = round(100 * similarity)
    n = F.size("shingles").cast("long")
    return _sharing(sets.join(places, "doc").select("doc", F.lit(0).alias("place"), "label", F.col(side).alias("side"), "stray", n.alias("n"),
                                                    (2 * percent * n).alias("excess"), F.col("shingles").alias("items")), percent)


def _centred(sets: DataFrame, homes: DataFrame, similarity: float) -> DataFrame:
    """How each node differs from the core of its home, the shingles that more than half of the home's nodes have.

    homes: doc and home. Returns doc, home, n, items (the shingles that only one of node and core has) and excess.
    Two nodes never differ in more shingles than both differ from the core, so they are similar enough
    if their excesses add up to 0 or less. Otherwise they must share some of their differences.
    """
    percent = round(100 * similarity)
    members = homes.groupBy("home").agg(F.count("*").alias("members"))
    part = F.floor(F.col("members") / HOME_PART)
    # a core is repeated for each part of a large home, so that no task gets all of its nodes
    cores = sets.join(homes, "doc").select("home", F.explode("shingles").alias("shingle")).groupBy("home", "shingle").agg(
        F.count("*").alias("times")).join(members, "home").where("2 * times > members").groupBy("home", "members").agg(
        F.collect_list("shingle").alias("core")).select("home", "core", F.explode(F.sequence(F.lit(0), part)).alias("part"))
    rows = sets.join(homes.join(members, "home").select("doc", "home", F.pmod("doc", part + 1).alias("part")), "doc").join(
        cores, ["home", "part"], "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>")))
    return rows.select("doc", "home", F.size("shingles").cast("long").alias("n"), F.concat(
        F.array_except("shingles", "core"), F.array_except("core", "shingles")).alias("items")).withColumn(
        "excess", (100 + percent) * F.size("items") - (100 - percent) * F.col("n"))


def _around(centred: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Every pair a, b of nodes of one home with different labels that can be similar enough, but for pairs whose excesses cancel out."""
    placed = centred.join(labels, F.col("doc") == F.col("node")).drop("node")
    largest = placed.groupBy("home", "label").agg(F.count("*").alias("members")).groupBy("home").agg(
        F.max(F.struct("members", "label")).alias("top"), F.count("*").alias("parts")).where("parts > 1").select("home", "top.label")
    return _sharing(placed.join(largest.withColumnRenamed("label", "largest"), "home").select(
        "doc", F.col("home").alias("place"), "label", F.col("label").alias("side"), (F.col("label") != F.col("largest")).alias("stray"),
        "n", "excess", "items"), round(100 * similarity))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    similarity: float = 0.8, lower: bool = True) -> DataFrame:
    """One row per document: doc, key, n_shingles, component_id and kept.

    Documents are linked when their sets of size-word shingles have at least this Jaccard
    similarity. component_id is the smallest key that can be reached over links; the
    document that has it is kept. Documents without words are linked with nothing and
    kept. A null key counts as larger than all others. Rows with equal key and text are
    one document. doc is the fingerprint of key and text.
    """
    described = stored(describe(docs, key, text, size, lower), "neardup-sketches")
    groups = described.where("n > 0").groupBy("whole_a", "whole_b", "n").agg(F.min("doc").alias("node"))
    of_set = stored(described.where("n > 0").join(groups, ["whole_a", "whole_b", "n"]).select("doc", "node"), "neardup-equal")
    nodes = stored(described.select("doc", "n", "bands", "bits", "parity").join(
        of_set.where("doc = node").select("doc").distinct(), "doc").dropDuplicates(["doc"]), "neardup-nodes")

    # every bucket with two nodes or more, and the full sets of those nodes
    members = nodes.select("doc", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    crowded = stored(members.join(buckets, ["band", "bucket"]).select("band", "bucket", "doc"), "neardup-buckets")
    labels = stored(crowded.select(F.col("doc").alias("node"), F.col("doc").alias("label")).distinct(), "neardup-labels")
    # like all joins with texts, this one runs alike at every size
    held = docs.select(_fingerprint(key, text).alias("doc"), F.col(text).alias("text")).join(
        labels.select(F.col("node").alias("doc")).hint("merge"), "doc", "left_semi")
    sets = stored(_sets(held, "text", size, lower).dropDuplicates(["doc"]), "neardup-sets")

    def labelled() -> DataFrame:
        return crowded.join(labels, F.col("doc") == F.col("node")).select("band", "bucket", "doc", "label")

    met = []
    for first_band, last_band in TURNS:
        present = labelled().where(F.col("band").between(first_band, last_band))
        leaders = present.groupBy("band", "bucket").agg(
            F.min(F.struct(F.xxhash64("doc", "band").alias("order"), "doc", "label")).alias("leader"),
            F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        pairs = stored(present.join(leaders, ["band", "bucket"]).where("label != leader.label").select(
            F.least("doc", "leader.doc").alias("a"), F.greatest("doc", "leader.doc").alias("b")).distinct(), "neardup-pairs")
        met.append(pairs)
        labels = relabelled(labels, _confirmed(_promising(pairs, nodes, similarity), sets, similarity))

    # links between members of one bucket that no leader showed; a node's home is the largest component it meets
    parts = labelled().groupBy("band", "bucket", "label").agg(F.count("*").alias("n"))
    largest = parts.groupBy("band", "bucket").agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    places = stored(labelled().join(largest, ["band", "bucket"]).groupBy("doc").agg(
        F.max(F.col("label") != F.col("top.label")).alias("stray"), F.max("top").alias("top")).select(
        "doc", "stray", F.col("top.label").alias("home")), "neardup-mixed")
    centred = stored(_centred(sets, places.select("doc", "home"), similarity), "neardup-centred")
    # whatever is linked with any node by its excess is linked with the node of the least
    nearest = centred.groupBy("home").agg(F.min(F.struct("excess", "doc")).alias("least"))
    labels = relabelled(labels, centred.join(nearest, "home").where("excess + least.excess <= 0 and doc != least.doc").select(
        F.col("doc").alias("a"), F.col("least.doc").alias("b")))
    apart = places.join(labels, F.col("doc") == F.col("node")).drop("node")
    further = stored(_around(centred, labels, similarity).union(_across(sets, apart, similarity, "home")).join(
        reduce(DataFrame.union, met), ["a", "b"], "left_anti"), "neardup-pairs")
    labels = relabelled(labels, _confirmed(_promising(further, nodes, similarity), sets, similarity))

    placed = described.groupBy("doc").agg(F.max("key").alias("key"), F.max("n").alias("n_shingles")).join(
        of_set.distinct(), "doc", "left").join(labels, of_set["node"] == labels["node"], "left") \
        .select("doc", "key", "n_shingles", F.coalesce(labels["label"], of_set["node"], "doc").alias("label"))
    first = placed.groupBy("label").agg(F.min(F.struct(F.col("key").isNull(), "key", "doc")).alias("first"))
    return placed.join(first, "label").select(
        "doc", F.col("key").alias(key), "n_shingles", F.col("first.key").alias("component_id"),
        (F.col("doc") == F.col("first.doc")).alias("kept"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of docs for each group of near duplicates, with its columns unchanged."""
    kept = near_duplicates(docs, key, text, size, similarity).where("kept").select(F.col("doc").alias("kept_doc"))
    rows = docs.select(F.struct("*").alias("row"), _fingerprint(key, text).alias("kept_doc"))
    return rows.join(kept.hint("merge"), "kept_doc", "left_semi").dropDuplicates(["kept_doc"]).select("row.*")
