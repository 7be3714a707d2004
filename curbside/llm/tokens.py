"""Token counts of whole texts, as the tokenizer's own library gives them.

Ordinary texts are encoded through a table of the words seen so far, for tokenizers that
never join text across white space; other tokenizers get whole texts. A huge document is
encoded in overlapping chunks with offsets. Two neighbouring chunks are spliced where both
end a token at the same place, white space follows and the tokens around it agree: no
tokenizer here lets text before such a place change what comes after it. Without such a
place in the overlap, the overlap is widened, at last to the whole document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.words import Texts, slices, spread, text_sizes

#: Characters of a chunk, and of the first overlap of two chunks.
CHUNK = 65_536
OVERLAP = 1_024
#: Tokens that must agree on each side of a splice.
AGREE = 4
#: Words kept with their tokens by one Python worker; then it starts anew.
KEPT_WORDS = 1_500_000
SPACE = " \t\n\r\x0b\x0c"

#: Encodes a text into token ids and the character where each token ends.
Encode = Callable[[str], tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encode:
    """The encoder of a tokenizer file: .json for tokenizers, .model for sentencepiece."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
            pieces = model.encode(text, return_type="proto").pieces
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # pieces end at bytes
            return (np.array([p.id for p in pieces], dtype=np.int64),
                    characters[np.array([p.end for p in pieces], dtype=np.int64)])
    else:
        tokenizer = load_tokenizer(path)

        def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
            found = tokenizer.encode(text, add_special_tokens=False)
            return np.array(found.ids, dtype=np.int64), np.array([e for _, e in found.offsets], dtype=np.int64)

    return encode


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """A tokenizers file without truncation or padding."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splice(text: str, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray],
            begin: int, end: int) -> tuple[int, int] | None:
    """The tokens of left and right before a stable common boundary in text[begin:end], or None.

    Ends are positions in the text. The boundary nearest to the middle is tried first.
    """
    places = np.intersect1d(left[1], right[1])
    places = places[(places > begin) & (places < end)]
    for place in places[np.argsort(np.abs(places - (begin + end) // 2), kind="stable")].tolist():
        if text[place] not in SPACE or text[place - 1].isspace():
            continue
        i = int(np.searchsorted(left[1], place, side="right"))
        j = int(np.searchsorted(right[1], place, side="right"))
        if i >= AGREE <= j and all(
                np.array_equal(x[i - AGREE:i + AGREE], y[j - AGREE:j + AGREE]) for x, y in zip(left, right, strict=True)):
            return i, j
    return None


def encode_long(text: str, encode: Encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Token ids of a text, encoded in overlapping chunks and spliced where they agree."""
    done: list[np.ndarray] = []
    begin, end = 0, min(chunk, len(text))
    ids, ends = encode(text[:end])
    while end < len(text):
        width = overlap
        while True:
            start = max(end - width, begin)
            stop = min(start + max(chunk, 2 * width), len(text))
            if start == begin:  # nothing agreed: take both chunks as one
                stop = min(max(stop, end + chunk), len(text))
            more, more_ends = encode(text[start:stop])
            more_ends = more_ends + start
            if start == begin:
                ids, ends = more, more_ends
                break
            if cut := _splice(text, (ids, ends), (more, more_ends), start, end):
                done.append(ids[:cut[0]])
                ids, ends = more[cut[1]:], more_ends[cut[1]:]
                begin = int(more_ends[cut[1] - 1])
                break
            width *= 2
        end = stop
    return np.concatenate([*done, ids])


class WordTokens:
    """Tokens of words, each encoded once and then found by its hash.

    Only for tokenizers that split at white space before anything else and drop it, so
    that a text's tokens are those of its words, one after the other.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """For every word, where its tokens start in self.ids and how many there are."""
        wanted, first, inverse = np.unique(texts.word_hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, wanted)
        new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != wanted if len(self.hashes) else np.ones(len(at), bool)
        if new.any():
            data = texts.data.tobytes()
            words = [data[a:b].decode("utf-8", "replace")
                     for a, b in zip(texts.start[first[new]].tolist(), texts.end[first[new]].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, flat])
            self.hashes, self.starts, self.lengths = (
                np.insert(old, at[new], more) for old, more in
                ((self.hashes, wanted[new]), (self.starts, starts), (self.lengths, lengths)))
            at = np.searchsorted(self.hashes, wanted)
        return self.starts[at][inverse], self.lengths[at][inverse]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and the number of tokens before each text, with the total last."""
        starts, lengths = self.find(texts)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[spread(starts, lengths)], before[texts.first]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The word table of this Python worker."""
    return WordTokens(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, by_word: bool = False,
                 key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """One row per row of docs: key, n_bytes, n_tokens, over_limit (more than limit tokens).

    tokenizer: path of the file, which every executor can read. by_word: the tokenizer
    splits at white space and drops it. Null and empty texts have 0 bytes and tokens. Rows
    with equal or null keys are counted each on its own; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                sizes = text_sizes(texts)
                tokens = np.zeros(len(texts), dtype=np.int64)
                whole = [i for i in np.flatnonzero(sizes > (0 if not by_word else chunk)).tolist()]
                for i in whole:
                    value = texts[i].as_py()
                    tokens[i] = len(encode_long(value, encode, chunk) if len(value) > chunk else encode(value)[0])
                if by_word:
                    rest = np.ones(len(texts), bool)
                    rest[whole] = False
                    words = Texts(texts.filter(pa.array(rest)))
                    before = np.concatenate([[0], np.cumsum(word_tokens(tokenizer).find(words)[1])])
                    tokens[rest] = np.diff(before[words.first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes), pa.array(tokens)], names=["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
