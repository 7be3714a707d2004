"""Language-model scores by deleted interpolation.

The probability of a word mixes two maximum-likelihood estimates: how often it follows the
word before it, and how often it occurs at all (a little is kept for unseen words). How
much the first one counts depends on how frequent the word before it is: contexts fall
into buckets by frequency, and expectation-maximisation learns one weight per bucket on
counts of documents that were deleted from the estimates.

Every count covers all training documents, and every word and pair of words counts, however
rare. Texts are taken in slices. Each slice deals the hashes of its distinct words and pairs
once, as packed sorted arrays, to parts of the range of hashes. A part adds up what all slices
have and returns to each the totals in the order in which its hashes came, so that hashes travel
once and a frequent word costs each slice one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import Texts, mix, slices, stored, text_sizes

#: Bytes of the texts in a slice; a longer text is a slice of its own.
SLICE = 1 << 20
#: Bytes of text for each part of the range of hashes, which bounds what one task counts.
PART = 8 << 20
#: Slices are stored in blocks of so many bytes, since a task reads a block at once.
BLOCK = 16 << 20
#: Added to every count, so that unseen words keep a chance.
UNSEEN = 0.1
#: One training document in DELETED is left out of the estimates that the weights are learnt on.
DELETED = 10
#: Steps for a factor of two in which ratios of estimates are kept, and the step that stands for 0.
FINE, NONE = 512, -(1 << 15)
#: Buckets of contexts, one for each binary digit of a count.
BUCKETS = 64

#: What the texts of a slice are used for.
HELD_OUT, DELETED_FROM_ESTIMATES, LEARNT_FROM = range(3)

END = mix(np.array([0xE0D], np.uint64))


class Slice:
    """The tokens of some texts: all words in lower case (A to Z), and an end after each text.

    keys: sorted hashes of the distinct words (odd) and pairs of words (even). word, before
    and pair: where in keys each token, the token before it, and the two as a pair are; the
    end also stands before the first token. text: each token's text.
    """

    def __init__(self, column: pa.Array):
        texts = Texts(column, lower=True)
        hashes = np.insert(texts.word_hashes(), texts.first[1:], END[0])
        self.text = np.repeat(np.arange(len(texts.counts)), texts.counts + 1)
        self.sizes = texts.counts + 1
        before = np.roll(hashes, 1)  # the token before a text's first is an end, in the first text that of the last
        pairs = mix(mix(before) + hashes)
        self.keys, at = np.unique(np.concatenate([hashes | np.uint64(1), pairs & ~np.uint64(1)]), return_inverse=True)
        self.word, self.pair = at[:len(hashes)], at[len(hashes):]
        self.before = np.roll(self.word, 1)

    def times(self) -> np.ndarray:
        """How often the texts have each key."""
        return np.bincount(np.concatenate([self.word, self.pair]), minlength=len(self.keys))


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, codec="zstd"), dtype=kind)


def _packed_texts(texts: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked_texts(packed: bytes) -> pa.Array:
    return pa.ipc.open_stream(packed).read_next_batch().column("text")


def _steps(ratios: np.ndarray) -> np.ndarray:
    """Ratios as whole steps on a logarithmic scale, to 0.1 %; NONE for 0."""
    return np.where(ratios > 0, np.clip(np.rint(FINE * np.log2(np.maximum(ratios, 1e-300))), NONE + 1, -NONE - 1), NONE).astype(np.int16)


def _ratios(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > NONE, np.exp2(steps / FINE), 0.0)


def bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts seen 1, 2 to 3, 4 to 7, ... times share a weight."""
    return np.log2(np.maximum(counts, 1)).astype(np.int64)


def learn_weights(ratio: np.ndarray, times: np.ndarray, buckets: np.ndarray, rounds: int = 40) -> np.ndarray:
    """A weight for each bucket, by expectation-maximisation over held-out counts.

    Per kind of event: ratio is the estimate of its word with the context over that without,
    times how often the held-out texts have it.
    """
    weights = np.full(BUCKETS, 0.5)
    total = np.bincount(buckets, times, BUCKETS)
    for _ in range(rounds):
        w = weights[buckets]
        weights = (np.bincount(buckets, times * w * ratio / (w * ratio + 1 - w), BUCKETS) + 0.5) / (total + 1)
    return np.where(total > 0, weights, 0.0)


def _sliced(rows: DataFrame, limit: int) -> DataFrame:
    """One row per slice: a number, its use, its size in bytes, its keys and its texts, packed."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for use in (HELD_OUT, DELETED_FROM_ESTIMATES, LEARNT_FROM):
                for part in slices(batch.filter(pc.equal(batch.column("use"), use)), "text", limit):
                    size = int(text_sizes(part.column("text")).sum()) + part.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row").slice(0, 1), pa.array([use], pa.int32()), pa.array([size]),
                         pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key")),
                         pa.array([_packed_texts(part.column("text"))], pa.binary())],
                        names=["slice", "use", "size", "key", "text"])

    return rows.mapInArrow(work, f"slice long, use int, size long, key array<{rows.schema['key'].dataType.simpleString()}>, text binary")


def _dealt(sliced: DataFrame, parts: int) -> DataFrame:
    """The keys of every slice in every part, as differences, and how often the slice has each."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, use, texts in zip(*(batch.column(c) for c in ("slice", "use", "text")), strict=True):
                tokens = Slice(_unpacked_texts(texts.as_py()))
                cuts = np.searchsorted(tokens.keys, bounds)
                keys, times = np.split(tokens.keys, cuts), np.split(tokens.times().astype(np.int32), cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts, dtype=np.int32)), pa.array([number.as_py()] * parts, pa.int64()), pa.array([use.as_py()] * parts, pa.int32()),
                     pa.array([len(k) for k in keys], pa.int32()), pa.array([_packed(np.diff(k, prepend=np.uint64(0))) for k in keys], pa.binary()),
                     pa.array([_packed(t) for t in times], pa.binary())],
                    names=["part", "slice", "use", "size", "keys", "n"])

    return sliced.select("slice", "use", "text").mapInArrow(work, "part int, slice long, use int, size int, keys binary, n binary")


def _add_up(part: pa.Table) -> pa.Table:
    """The counts of all training slices for each slice's keys; the first row also has the part's sums over words."""
    sizes = part.column("size").to_numpy()
    keys = np.concatenate([np.cumsum(_unpacked(k.as_py(), n, np.uint64), dtype=np.uint64)
                           for k, n in zip(part.column("keys"), sizes, strict=True)])
    times = np.concatenate([_unpacked(t.as_py(), n, np.int32) for t, n in zip(part.column("n"), sizes, strict=True)])
    use = np.repeat(part.column("use").to_numpy(), sizes)
    keys, at = np.unique(keys, return_inverse=True)
    n, deleted = (np.bincount(at, times * chosen, len(keys)).astype(np.int64) for chosen in (use != HELD_OUT, use == DELETED_FROM_ESTIMATES))
    word = keys & np.uint64(1) == 1
    sums = np.zeros((3, part.num_rows), dtype=np.int64)
    sums[:, 0] = np.count_nonzero(n[word]), n[word].sum(), deleted[word].sum()
    cuts = np.cumsum(sizes)[:-1]
    totals = [pa.array([_packed(c) for c in np.split(counts[at], cuts)], pa.binary()) for counts in (n, deleted)]
    return pa.Table.from_arrays([*[part.column(c) for c in ("slice", "part", "size")], *totals, *map(pa.array, sums)],
                                names=["slice", "part", "size", "n", "deleted", "kinds", "tokens", "out"])


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", slice_bytes: int = SLICE,
                part_bytes: int = PART) -> DataFrame:
    """One row per row of docs: key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words in lower case (A to Z) and an end. The model learns from the rows
    whose key's CRC-32 leaves a remainder when divided by ten; the others, and rows without
    a key, are held out. base_score is the log10 probability by word frequency alone, score
    that of the model. Null and empty texts are an end alone. Rows with equal keys are
    scored each on its own. slice_bytes and part_bytes change how work is dealt, not the scores.
    """
    crc = F.crc32(F.col(key).cast("string"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"),
                       F.when(crc % 10 == 0, HELD_OUT).when(F.floor(crc / 10) % DELETED == 0, DELETED_FROM_ESTIMATES)
                       .when(crc.isNotNull(), LEARNT_FROM).otherwise(HELD_OUT).alias("use"))
    sliced = stored(_sliced(rows, slice_bytes), "lm-texts", BLOCK)
    parts = int(sliced.agg(F.sum("size")).first()[0] or 0) // part_bytes + 1
    counts = stored(_dealt(sliced, parts).groupBy("part").applyInArrow(
        _add_up, "slice long, part int, size int, n binary, deleted binary, kinds long, tokens long, out long"), "lm-counts")
    kinds, tokens, out = (int(x or 0) for x in counts.agg(F.sum("kinds"), F.sum("tokens"), F.sum("out")).first())

    def single(n: np.ndarray, of: int) -> np.ndarray:
        return (n + UNSEEN) / (of + UNSEEN * (kinds + 1))

    def estimate(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Sums for each text of a slice, and for every token its context's bucket and the estimate with context over that without."""
        use = texts.column("use")[0].as_py()
        tokens_of = Slice(_unpacked_texts(texts.column("text")[0].as_py()))
        found = found.sort_by("part")
        n, deleted = (np.concatenate([_unpacked(c.as_py(), size.as_py(), np.int64) for c, size in zip(found.column(name), found.column("size"), strict=True)])
                      for name in ("n", "deleted"))

        def compared(n: np.ndarray, of: int) -> list[pa.Array]:
            context = n[tokens_of.before]
            ratio = n[tokens_of.pair] / np.maximum(context, 1) / single(n[tokens_of.word], of)
            return [pa.array([_packed(c)], pa.binary()) for c in (np.where(context > 0, bucket(context), -1).astype(np.int8), _steps(ratio))]

        of_word = n[tokens_of.word]
        sums = [np.bincount(tokens_of.text, c, len(tokens_of.sizes)) for c in (of_word > 0, np.log10(single(of_word, tokens)))]
        learnt = compared(n - deleted, tokens - out) if use == DELETED_FROM_ESTIMATES else [pa.nulls(1, pa.binary())] * 2
        return pa.Table.from_arrays(
            [texts.column("key"), pa.array([use == HELD_OUT]), *[pa.array([c]) for c in (tokens_of.sizes, sums[0].astype(np.int64), sums[1])],
             *compared(n, tokens), *learnt],
            names=["key", "held_out", "n_tokens", "n_known", "base", "buckets", "ratios", "learn_buckets", "learn_ratios"])

    key_type = rows.schema["key"].dataType.simpleString()
    estimates = stored(sliced.select("slice", "use", "key", "text").groupBy("slice").cogroup(
        counts.select("slice", "part", "size", "n", "deleted").groupBy("slice")).applyInArrow(
        estimate, f"key array<{key_type}>, held_out boolean, n_tokens array<long>, n_known array<long>, base array<double>, "
                  "buckets binary, ratios binary, learn_buckets binary, learn_ratios binary"), "lm-estimates")

    def events_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, buckets, steps in zip(*batch.columns, strict=True):
                size = int(sizes.values.to_numpy().sum())
                buckets, steps = _unpacked(buckets.as_py(), size, np.int8), _unpacked(steps.as_py(), size, np.int16)
                known = buckets >= 0
                kinds, times = np.unique((buckets[known].astype(np.int64) << 16) + steps[known] - NONE, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (kinds >> 16, (kinds & 0xFFFF) + NONE, times)], names=["bucket", "step", "times"])

    events = estimates.where("learn_buckets is not null").select("n_tokens", "learn_buckets", "learn_ratios").mapInArrow(
        events_of, "bucket long, step long, times long").groupBy("bucket", "step").agg(F.sum("times").alias("times")).toPandas()
    weights = np.append(learn_weights(_ratios(events["step"].to_numpy()), events["times"].to_numpy(), events["bucket"].to_numpy()), 0.0)  # the last for unseen contexts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, sizes, known, base = (batch.column(c)[i].values for c in ("key", "n_tokens", "n_known", "base"))
                texts, lengths, base = len(keys), sizes.to_numpy(), base.to_numpy()
                buckets, steps = (_unpacked(batch.column(c)[i].as_py(), int(lengths.sum()), kind) for c, kind in (("buckets", np.int8), ("ratios", np.int16)))
                w = weights[buckets]
                gain = np.bincount(np.repeat(np.arange(texts), lengths), np.log10(1 - w + w * _ratios(steps)), texts)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array([batch.column("held_out")[i].as_py()] * texts), sizes, known, pa.array(np.full(texts, tokens)), pa.array(base), pa.array(base + gain)],
                    names=["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return estimates.select("key", "held_out", "n_tokens", "n_known", "base", "buckets", "ratios").mapInArrow(
        score, f"key {key_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("key", key)
