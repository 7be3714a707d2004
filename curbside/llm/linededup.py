"""Removal of passages of several lines that occur again anywhere in the corpus.

A passage is a run of lines, so it occurs again exactly where all its pairs of consecutive
lines do. Every pair in the corpus is counted by a cryptographic digest of its bytes. The
first copy of each pair stays whole; lines of its other copies go, unless they belong to
the first copy of another repeated pair. Lines without a word don't end a passage: a pair
is a line with a word, the next such line, and what is between them. Short runs, such as
the closing braces of program code, are no passages and stay, and so do lines without a
letter or digit at both ends of a longer run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.words import Texts, lines, slices, stored

#: Characters besides white space that a run of repeated lines needs to be removed.
LEAST_CHARS = 50


def line_pairs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Text, numbers of the first and last line in the text, first byte and end byte of every pair, in order."""
    start, end, text = lines(texts)
    filled = np.flatnonzero(np.searchsorted(texts.start, end) > np.searchsorted(texts.start, start))
    one, two = filled[:-1], filled[1:]
    same = text[one] == text[two]
    one, two = one[same], two[same]
    number = np.arange(len(text)) - np.searchsorted(text, text)
    return text[one], number[one], number[two], start[one], end[two]


def _find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = Texts(part.column("text"))
            text, first, last, begin, end = line_pairs(texts)
            data = texts.data.tobytes()
            digests = b"".join([blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
            yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(text)), *map(pa.array, (first, last, high, low))],
                                             names=["doc", "first", "last", "high", "low"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the pairs listed beside them; a document keeps the first of each pair it owns, and short runs."""
    for batch in batches:
        texts, removed = [], []
        for text, hits in zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist(), strict=True):
            gone, kept, seen = set(), set(), set()
            for hit in sorted(hits or [], key=lambda h: h["first"]):
                pair = hit["high"], hit["low"]
                (kept if hit["owned"] and pair not in seen else gone).update(range(hit["first"], hit["last"] + 1))
                seen.add(pair)
            gone -= kept
            if gone:
                parts = text.split("\n")
                for _, run in groupby(enumerate(sorted(gone)), lambda x: x[1] - x[0]):  # numbers without gaps
                    numbers = [number for _, number in run]
                    telling = [i for i in numbers if any(map(str.isalnum, parts[i]))] or numbers
                    if sum(len("".join(parts[i].split())) for i in numbers) < LEAST_CHARS:
                        gone.difference_update(numbers)
                    gone -= {i for i in numbers if not telling[0] <= i <= telling[-1]}
                text = "\n".join([line for i, line in enumerate(parts) if i not in gone])
            texts.append(text)
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         names=["row", "text", "n_removed"])


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with the text freed of repeated passages: row (a struct of all columns but the text), text, n_removed lines.

    One copy of each pair of lines stays, in the same document for all pairs that the same
    documents share. Null and empty texts stay as they are, and so do rows whose every line
    is unique. A run of repeated lines with fewer than LEAST_CHARS characters stays everywhere. Rows with equal key and text are copies of one document and lose the same lines.
    """
    mark = F.xxhash64(F.col(key), F.col(text))
    rows = docs.select(mark.alias("doc"), F.col(text).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"))
    found = stored(rows.select("doc", "text").mapInArrow(
        _find_pairs, "doc long, first long, last long, high long, low long"), "lines-pairs")
    repeated = found.groupBy("high", "low").agg(F.min("doc").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
    hits = found.join(repeated, ["high", "low"]).select(
        "doc", F.struct("first", "last", "high", "low", (F.col("doc") == F.col("owner")).alias("owned")).alias("hit"))
    listed = hits.groupBy("doc").agg(F.collect_set("hit").alias("hits"))
    others = F.exists("hits", lambda h: ~h["owned"])
    again = F.size(F.array_distinct(F.transform("hits", lambda h: F.struct(h["high"], h["low"])))) < F.size("hits")
    joined = rows.join(listed.where(others | again).hint("merge"), "doc", "left").select("row", "text", "hits")
    return joined.mapInArrow(_remove, T.StructType([joined.schema["row"], joined.schema["text"],
                                                    T.StructField("n_removed", T.LongType())]))


def keep_new_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with its columns and rows, the text without repeated passages."""
    found = remove_repeated_lines(docs, key, text)
    return found.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
