"""Vectorised work on the words of many texts at once.

A column of texts is one byte buffer with offsets; words, their hashes and windows of
words are found with array operations over that buffer, without a loop over texts or
words. White space is the six ASCII characters space, tab, line feed, vertical tab, form
feed and carriage return, so words are the same in bytes and in characters.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from curbside.session import shared_root

#: Texts are taken together up to this many bytes, which bounds the arrays in memory.
SLICE_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}

#: Spark deletes the shuffle files of a query when it ends if this is on.
_DELETES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """base ** 0 .. size - 1 modulo 2 ** 64, kept for the next call."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = table = np.multiply.accumulate(table)
    return table


class Texts:
    """The words of a run of texts.

    data: all bytes; bounds: where each text starts in data, and the end of the last;
    start, end: the bytes of each word; first: number of the first word of each text, and
    the number of all words; text: the text each word belongs to.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        whole = texts.buffers()[2]
        data = np.frombuffer(whole, dtype=np.uint8) if whole else np.empty(0, np.uint8)
        data = data[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.data = _LOWER[data] if lower else data
        inside = ~_SPACE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of data[start:end] for every span."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table("up", _STEP, n + 1)[:n], out=sums[1:])
        raw = (sums[end] - sums[start]) * _power_table("down", _STEP_INVERSE, n + 1)[start]
        return mix(raw + (end - start).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of size words inside one text, and the number of each run's first word."""
        n = len(hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * _power_table("up", _STEP, n + 1)[:n], out=sums[1:])
        at = np.flatnonzero(self.text[size - 1:] == self.text[:n - size + 1])
        return mix((sums[at + size] - sums[at]) * _power_table("down", _STEP_INVERSE, n + 1)[at]), at


def text_sizes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text, 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most limit bytes; a longer text stands alone."""
    total = np.cumsum(text_sizes(batch.column(column)))
    begin = 0
    while begin < batch.num_rows:
        base = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (without the line feed) and text number of every line of every text.

    A text has one line more than line feeds; an empty text has one empty line.
    """
    breaks = np.flatnonzero(texts.data == 10)
    firsts, lasts = texts.bounds[:-1], texts.bounds[1:]
    start = np.concatenate([firsts, breaks + 1])
    end = np.concatenate([breaks, lasts])
    text = np.searchsorted(texts.bounds, breaks, side="right") - 1
    order = np.lexsort((start, np.concatenate([np.arange(len(firsts)), text])))
    ends = np.lexsort((end, np.concatenate([text, np.arange(len(firsts))])))
    return start[order], end[ends], np.concatenate([np.arange(len(firsts)), text])[order]


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of count words lie in a run of size words from one of the starts."""
    edges = np.zeros(count + size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:count] > 0


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share; a session without one gets a folder of this machine."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
    return shared_root(spark)


def stored(df: DataFrame, label: str, block: int = 128 << 20) -> DataFrame:
    """Write a result to the shared folder and read it again.

    Later steps then survive lost executors without recomputing it, and Spark knows its
    size. What was shuffled to make it is deleted at once. The files stay until the shared
    folder is cleaned, since the frame returned reads them whenever it is used. block: bytes
    of a row group, which a task reads at once.
    """
    path = f"{shared_folder(df.sparkSession)}/curbside/{label}-{uuid.uuid4().hex[:12]}"
    conf = df.sparkSession.conf
    before = conf.get(_DELETES_SHUFFLES, "false")
    conf.set(_DELETES_SHUFFLES, "true")
    try:
        df.write.option("parquet.block.size", block).parquet(path)
    finally:
        conf.set(_DELETES_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
