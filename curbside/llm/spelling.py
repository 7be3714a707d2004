"""Groups of spelling variants: words one edit apart, and the frequent form each belongs to.

The vocabulary is a finite acceptor. Composed with a transducer that makes exactly one edit,
and with the acceptor again, it accepts the pairs of words that are one inserted, deleted or
replaced letter apart. The composed machine is split by the state it is in after a few
letters: pairs whose edit comes later share these letters, and all others share the last
letters, so they are found in the acceptor of the words read backwards. Each part has its own
minimal acceptor, built and composed within one task. A part with too many words for that is
taken one letter further by joins, which find the pairs with their edit at this letter, and
its rest falls into smaller parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import stored

#: A maximal run of these letters is a word.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that one task composes at a time.
PART_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000

_PAIR = "a string, n_a long, b string, n_b long"


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and n: how often every run of letters occurs in all texts, with A to Z as small letters. Null texts have none."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    # lower() changes only ASCII letters in bytes
                    counts.update(LETTERS.findall(value.as_py().encode().lower().decode()))
                    if len(counts) > COUNTED:
                        yield rows(counts)
                        counts = Counter()
        yield rows(counts)

    return docs.select(text).mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def minimal_acceptor(words: list[str]) -> tuple[list[dict[str, int]], list[bool]]:
    """The arcs of every state of the smallest acceptor of sorted distinct words, and whether words end there.

    Arcs lead to states with smaller numbers; the last state is the first one of every word.
    """
    arcs: list[dict[str, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    path: list[tuple[dict[str, int], bool]] = [({}, False)]  # states of the last word that may still change
    last = ""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            out, ends = path.pop()
            mark = (ends, *out.items())
            if mark not in known:
                known[mark] = len(arcs)
                arcs.append(out)
                final.append(ends)
            path[-1][0][last[len(path) - 1]] = known[mark]

    for word in words:
        common = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
        settle(common)
        path.extend(({}, False) for _ in word[common:])
        path[-1] = (path[-1][0], True)
        last = word
    settle(0)
    return [*arcs, path[0][0]], [*final, path[0][1]]


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of sorted distinct words that differ by exactly one edit, each once: acceptor, edit and acceptor composed."""
    arcs, final = minimal_acceptor(words)

    def shared(p: int, q: int) -> Iterator[str]:
        """The endings that both states accept."""
        todo = [(p, q, "")]
        while todo:
            p, q, ending = todo.pop()
            if final[p] and final[q]:
                yield ending
            todo.extend((arcs[p][c], arcs[q][c], ending + c) for c in arcs[p].keys() & arcs[q].keys())

    accepted: list[list[tuple[str, str]]] = []  # for every state, what follows when both words have reached it without an edit
    for state, out in enumerate(arcs):
        pairs = [(a + end, b + end) for a, b in combinations(out, 2) for end in shared(out[a], out[b])]
        # of equal letters in a row the last is the one left out, so that a pair has one path
        pairs += [(a + end, end) for a in out for end in shared(out[a], state) if end[:1] != a]
        pairs += [(a + x, a + y) for a, to in out.items() for x, y in accepted[to]]
        accepted.append(pairs)
    return accepted[-1]


def _composed(parts: DataFrame, start: int) -> DataFrame:
    """a, n_a, b, n_b: the pairs within each part (back, start) of words, which are reversed where back is true."""

    def pairs(rows: list[tuple[str, int]], back: bool) -> Iterator[tuple[str, int, str, int]]:
        counts = dict(rows)
        for a, b in one_edit_pairs(sorted(counts)):
            if not back:
                yield a, counts[a], b, counts[b]
            elif a[-start:] != b[-start:]:  # the others are found forwards
                yield a[::-1], counts[a], b[::-1], counts[b]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["back"], row["head"], row["word"], row["n"]) for batch in batches for row in batch.to_pylist())
        for (back, _), group in groupby(rows, key=lambda r: r[:2]):
            found = list(pairs([r[2:] for r in group], back))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "n_a", "b", "n_b"])

    return parts.select("back", "head", "word", "n").repartition("back", "head").sortWithinPartitions("back", "head").mapInArrow(work, _PAIR)


def _edited_here(crowded: DataFrame, depth: int, start: int) -> DataFrame:
    """The pairs within crowded parts that differ first at the letter after depth and are equal after the edit."""
    letter, rest = F.substring("word", depth + 1, 1), F.expr(f"substring(word, {depth + 2})")
    without = crowded.where(F.length("word") > depth).select("back", "head", rest.alias("rest"), letter.alias("letter"), "word", "n")
    whole = crowded.select("back", "head", F.expr(f"substring(word, {depth + 1})").alias("rest"), letter.alias("letter"), "word", "n")
    key = ["back", "head", "rest"]
    replaced = without.alias("x").join(without.alias("y"), key).where("x.letter < y.letter")
    removed = without.alias("x").join(whole.alias("y"), key).where("x.letter != y.letter")
    both = replaced.union(removed).select("back", F.col("x.word").alias("a"), F.col("x.n").alias("n_a"), F.col("y.word").alias("b"), F.col("y.n").alias("n_b"))
    return both.where(~F.col("back") | (F.right("a", F.lit(start)) != F.right("b", F.lit(start)))).select(
        *[F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(c) if c in "ab" else F.col(c) for c in ("a", "n_a", "b", "n_b")])


def near_words(words: DataFrame, min_length: int, part_words: int = PART_WORDS) -> DataFrame:
    """a, n_a, b, n_b: every pair of words (word, n; distinct, of min_length letters or more) one edit apart, once."""
    start = depth = min_length // 2
    spark = words.sparkSession
    left = words.select(F.lit(False).alias("back"), "word", "n")
    if start:
        left = left.union(words.select(F.lit(True), F.reverse("word"), "n"))
    found = spark.createDataFrame([], _PAIR)
    while True:
        parts = stored(left.withColumn("head", F.substring("word", 1, depth)), "spelling-parts")
        large = parts.groupBy("back", "head").agg(F.count("*").alias("size")).where(F.col("size") > part_words).select("back", "head")
        found = found.union(_composed(parts.join(large, ["back", "head"], "left_anti"), start))
        crowded = parts.join(large, ["back", "head"], "left_semi")
        if crowded.isEmpty():
            return stored(found, "spelling-pairs")
        found = found.union(_edited_here(crowded, depth, start))
        depth += 1
        left = crowded.where(F.length("word") >= depth).select("back", "word", "n")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: float = 5,
                      part_words: int = PART_WORDS) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters, with A to Z as small letters, that have min_length
    letters or more and occur min_count times or more (n). n_near: words one edit away. form: the most
    frequent of these (the first in code-point order if several are), if it occurs at least
    ratio times as often, with form_n times; else null. root: where forms of forms lead to, the
    word itself if it has none. ratio must exceed 1. Null and empty texts have no words.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or two words could be forms of each other")
    words = stored(word_counts(docs, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "spelling-words")
    pairs = near_words(words, min_length, part_words)
    near = pairs.union(pairs.select("b", "n_b", "a", "n_a")).groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("order"), F.col("b").alias("form"))).alias("best"))
    placed = words.join(near, "word", "left").withColumn("has", -F.col("best.order") >= ratio * F.col("n"))
    placed = stored(placed.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(F.col("has"), F.col("best.form")).alias("form"), F.when(F.col("has"), -F.col("best.order")).alias("form_n")), "spelling-forms")
    # each step doubles the forms that are followed; counts grow by ratio with every form, so there are few
    roots = placed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        done = roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if done:
            return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
