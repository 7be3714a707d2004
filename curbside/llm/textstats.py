"""Counts of each text that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curbside.llm.words import Texts, covered, lines, mix, slices

#: Characters that are rare in prose and common in markup, code and broken text.
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when a text has it twice.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of every text; null counts as empty.

    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words in
    windows of WINDOW words that the text has twice or more, the first ones included.
    n_lines: lines with a word. n_upper: capital letters A to Z.
    """
    texts = Texts(column)
    n = len(column)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[texts.bounds[1:]] - total[texts.bounds[:-1]]

    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    inside[texts.start] += 1
    inside[texts.end] -= 1
    characters = (texts.data & 0xC0) != 0x80
    start, end, text = lines(texts)
    filled = np.searchsorted(texts.start, end) > np.searchsorted(texts.start, start)
    start, end, text, n_lines = start[filled], end[filled], text[filled], np.bincount(text[filled], minlength=n)
    _, first = np.unique(_within(texts.span_hashes(start, end), text), return_index=True)
    windows, at = texts.windows(texts.word_hashes(), WINDOW)
    _, which, times = np.unique(_within(windows, texts.text[at]), return_inverse=True, return_counts=True)
    repeated = covered(at[times[which] > 1], WINDOW, len(texts.start))
    return {
        "n_words": texts.counts,
        "word_chars": per_text(characters & (_starts_to_flags(inside) > 0)),
        "n_symbols": per_text(_IS_SYMBOL[texts.data]),
        "n_dup_lines": n_lines - np.bincount(text[first], minlength=n),
        "n_repeat_words": np.bincount(texts.text[repeated], minlength=n),
        "n_lines": n_lines,
        "n_upper": per_text((texts.data >= 65) & (texts.data <= 90)),
    }


def _starts_to_flags(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps[:-1], dtype=np.int8)


def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the COUNTS of the column text in its place."""
    for batch in batches:
        for part in slices(batch, "text"):
            counts = text_counts(part.column("text"))
            columns = {name: part.column(name) for name in part.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(
                columns | {name: pa.array(counts[name].astype(np.int64)) for name in COUNTS})
