"""Packing of token sequences: documents share sequences of a fixed length with little waste.

Only the histogram of lengths reaches the driver: one count for each length up to the
sequence length, however many documents there are. There, patterns of a few lengths that
fill a sequence exactly are fitted to the histogram by non-negative least squares, their
repeat counts are rounded down to what the histogram holds, and best fit places the rest,
again by counts. The resulting layouts say, for the k-th piece of a length, its sequence
and place. Pieces are numbered within their length by task, with the tasks' counts summed
before them, so a length shared by very many documents is numbered in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.tokens import word_tokens
from curbside.llm.words import Texts, slices, spread, stored

#: Tokens of a sequence.
SEQUENCE = 2048
#: Id that ends every document.
END = 0
#: Frequent lengths that patterns of three documents are built from.
COMMON = 16
#: Passes of the least-squares fit over all patterns.
PASSES = 12


def patterns(histogram: np.ndarray, common: int = COMMON) -> list[tuple[int, ...]]:
    """Two or three lengths that occur and fill a sequence exactly. histogram[n]: pieces of length n."""
    size = len(histogram) - 1
    present = np.flatnonzero(histogram[:size])
    often = sorted(present[np.argsort(-histogram[present], kind="stable")][:common].tolist())
    found = {tuple(sorted((a, size - a), reverse=True)) for a in present.tolist() if histogram[size - a]}
    for a in present.tolist():
        for b in often:
            rest = size - a - b
            if rest > 0 and histogram[rest]:
                found.add(tuple(sorted((a, b, rest), reverse=True)))
    return sorted(found, reverse=True)


def fit_repeats(histogram: np.ndarray, columns: list[tuple[int, ...]], passes: int = PASSES) -> list[float]:
    """Non-negative least squares: how often to use each pattern so that the lengths used match the histogram."""
    left = histogram.astype(float).tolist()
    repeats = [0.0] * len(columns)
    weights = [sum(column.count(a) for a in column) for column in columns]
    for _ in range(passes):
        for k, column in enumerate(columns):
            now = repeats[k]
            step = max(sum([left[a] for a in column]) / weights[k], -now)
            if step:
                repeats[k] = now + step
                for a in column:
                    left[a] -= step
    return repeats


def layouts(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many sequences), which use every piece of the histogram once."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).tolist()
    done = [((size,), left[size])] if left[size] else []
    left[size] = 0
    columns = patterns(histogram)
    for column, repeats in zip(columns, fit_repeats(np.array(left), columns), strict=True):
        times = min([int(repeats), *(left[a] // column.count(a) for a in column)])
        if times > 0:
            done.append((column, times))
            for a in column:
                left[a] -= times
    # best fit of what is left, longest first, for all pieces of a length at once
    free: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for a in range(size - 1, 0, -1):
        room = a
        while left[a]:
            while room < size and not free.get(room):
                room += 1
            if room >= size:
                each = size // a
                whole, rest = divmod(left[a], each)
                for held, times in ((each, whole), (rest, 1)):
                    if held and times:
                        free.setdefault(size - held * a, []).append(((a,) * held, times))
                left[a] = 0
                break
            held, times = free[room].pop()
            used = min(times, left[a])
            if used < times:
                free[room].append((held, times - used))
            free.setdefault(room - a, []).append(((*held, a), used))
            left[a] -= used
            room = a
    return done + [layout for rest in free.values() for layout in rest]


def places(found: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Runs of equal pieces: length, number of the first piece, its sequence and its offset, in order."""
    rows, used, sequence = [], {}, 0
    for lengths, times in found:
        offset = 0
        for a in lengths:
            rows.append((a, used.get(a, 0), sequence, offset))
            used[a] = used.get(a, 0) + times
            offset += a
        sequence += times
    rows.sort()
    return {name: np.array([row[i] for row in rows], dtype=np.int64)
            for i, name in enumerate(("length", "first", "sequence", "offset"))}


def cut_pieces(docs: DataFrame, tokenizer: str, key: str, text: str, sequence: int) -> DataFrame:
    """Every document's tokens and end in pieces: key, piece, start, length, ids_crc32, task and nth.

    nth counts the task's pieces of one length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(sequence + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, before = word_tokens(tokenizer).encode(Texts(part.column("text")))
                ids = np.insert(ids, before[1:], END).astype("<u4")
                begin = before[:-1] + np.arange(part.num_rows)
                total = np.diff(before) + 1
                count = -(-total // sequence)
                row = np.repeat(np.arange(part.num_rows), count)
                piece = spread(np.zeros_like(count), count)
                start = piece * sequence
                length = np.minimum(total[row] - start, sequence)
                at = begin[row] + start
                data = memoryview(ids.tobytes())
                crc = np.fromiter((zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)),
                                  np.int64, len(at))
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty_like(length)
                nth[order] = seen[ranked] + np.arange(len(order)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(length, minlength=sequence + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length, crc)),
                     pa.array(np.full(len(at), task, np.int32)), pa.array(nth)], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"], T.StructField("piece", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")],
                           T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())])
    return rows.mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """Place every document, ended by END, in sequences of at most sequence tokens.

    tokenizer: path of a tokenizers file that splits at white space and drops it. One row
    per piece: key, piece, start, length, ids_crc32 (of the piece's little-endian 32-bit
    ids), sequence_id and offset. Only documents longer than a sequence are cut. Null and
    empty texts are an end alone; rows with equal or null keys are separate documents; an
    empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, key, text, sequence), "packing-pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = counts.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    histogram = np.zeros(sequence + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length at most
        histogram[row["length"]] = row["n"]
    plan = places(layouts(histogram))
    runs = plan["length"] * (1 << 44) + plan["first"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            run = np.searchsorted(runs, length * (1 << 44) + nth, side="right") - 1
            columns = {c: batch.column(c) for c in ("key", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(plan["sequence"][run] + nth - plan["first"][run]),
                "offset": pa.array(plan["offset"][run])})

    numbered = pieces.join(before, ["length", "task"]).select(
        "key", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("nth"))
    schema = T.StructType([*numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema).withColumnRenamed("key", key)
