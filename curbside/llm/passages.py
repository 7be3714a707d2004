"""Removal of passages that occur more than once, in one document or in several.

A window is a run of consecutive words of one text. Words covered by a window that also
starts anywhere else are removed. Counting every window of a corpus would move several
times its size, so windows are preselected: each has an anchor, the smallest hash of the
shorter runs inside it, which all copies of the window share. Neighbouring windows mostly
have the same anchor, so anchors are few. Only windows whose anchor stands at two places or
more are counted, and only repeated ones lead back to their documents.

Repeated anchors reach the tasks as a bitmap of fixed size. A full bitmap lets more windows
through to be counted, and never changes which ones are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.words import Texts, covered, slices, stored

#: Words of a window.
WINDOW = 35
#: Base-2 logarithm of the bits in the bitmap: 32 MB.
FILTER_BITS = 28


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i:i + size] for every i where they all exist."""
    out, width = values, 1
    while 2 * width <= size:
        out = pick(out[:len(out) - width], out[width:])
        width *= 2
    return pick(out[:len(out) - (size - width)], out[size - width:]) if size > width else out


def anchored_windows(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of every window, and the anchors of all texts, once for each place."""
    words = texts.word_hashes()
    hashes, at = texts.windows(words, window)
    if not len(at):
        return hashes, at, hashes, hashes
    short = window // 2
    runs, begin = texts.windows(words, short)
    places = np.zeros(len(words) - short + 1, dtype=np.uint64)
    places[begin] = runs
    span = window - short + 1
    smallest = _sliding(places, span, np.minimum)
    anchors = smallest[at]
    owned = np.zeros(len(smallest) + 2 * (span - 1), dtype=np.uint64)  # windows across two texts own no anchor
    owned[at + span - 1] = anchors
    return hashes, at, anchors, places[_sliding(owned, span, np.maximum) == places]


def _spot(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _counts_of(pieces: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate(pieces), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["hash", "n"])


def _counted(pieces: Iterator[np.ndarray], most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of equal keys, taken together as far as memory for most keys goes."""
    held: list[np.ndarray] = []
    for piece in pieces:
        held.append(piece)
        if sum(map(len, held)) > most:
            yield _counts_of(held)
            held = []
    if held:
        yield _counts_of(held)


def repeated_anchors(rows: DataFrame, window: int, bits: int) -> np.ndarray:
    """A bitmap of the anchors that stand at two places or more."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(anchored_windows(Texts(part.column("text")), window)[3]
                        for batch in batches for part in slices(batch, "text"))

    repeated = rows.select("text").mapInArrow(anchors, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    spot = F.shiftrightunsigned("hash", 64 - bits)
    found = repeated.groupBy(F.shiftright(spot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, %d) & 63 as int))" % (64 - bits))).alias("value")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    bitmap[found.column("word").to_numpy()] = found.column("value").to_numpy().view(np.uint64)
    return bitmap


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                             bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of docs: key, kept (the words left, joined by one space), n_words and n_removed.

    Words are compared unchanged, windows by 64-bit hashes. Null texts count as empty;
    texts with fewer words than a window lose nothing. Equal rows are separate documents,
    so each repeats the other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))
    bitmap = spark.sparkContext.broadcast(repeated_anchors(rows, window, bits))

    def likely(part: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray]:
        texts = Texts(part.column("text"))
        hashes, at, anchors, _ = anchored_windows(texts, window)
        spot = _spot(anchors, bits)
        seen = (bitmap.value[spot >> 6] >> (spot & 63).astype(np.uint64)) & np.uint64(1) == 1
        return texts, hashes[seen], at[seen]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(likely(part)[1] for batch in batches for part in slices(batch, "text"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, hashes, at = likely(part)
                of = texts.text[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), part.column("doc").take(pa.array(of)),
                     pa.array((at - texts.first[of]).astype(np.int32))], names=["hash", "doc", "at"])

    repeated = stored(rows.select("text").mapInArrow(count, "hash long, n long").groupBy("hash")
                      .agg(F.sum("n").alias("n")).where("n > 1").select("hash"), "passages-windows")
    spots = rows.select("doc", "text").mapInArrow(place, "hash long, doc long, at int").join(repeated, "hash") \
        .groupBy("doc").agg(F.collect_set("at").alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept, total, gone = [], [], []
                for value, starts in zip(part.column("text"), part.column("starts"), strict=True):
                    words = (value.as_py() or "").encode().split()
                    total.append(len(words))
                    if starts.is_valid:
                        out = covered(starts.values.to_numpy(), window, len(words))
                        words = [words[i] for i in np.flatnonzero(~out).tolist()]
                    gone.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                                  pa.array(gone, pa.int64())], names=["key", "kept", "n_words", "n_removed"])

    schema = T.StructType([rows.schema["key"], T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return rows.join(spots.hint("merge"), "doc", "left").select("key", "text", "starts").mapInArrow(remove, schema).withColumnRenamed("key", key)
