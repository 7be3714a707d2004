"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units after numbers and capitalised words inside a
sentence are replaced with typed placeholders, letters A to Z are lowered and punctuation
is dropped. Windows of eight template words are hashed and joined with those of the
benchmark. Questions that are too short for such a window, or consist of little but
placeholders, are sought as they stand, by windows of their plain words. A document contains a question when it has most of its windows, and when the
placeholders are filled consistently: wherever the question repeats a value, the document
repeats one too.

Everything is built from DataFrame functions. The benchmark's windows are broadcast in
blocks of bounded size, so a larger benchmark means more passes over the documents, not
larger broadcasts, and document windows are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import stored

#: Words of a window; a shorter question is one window of its own length.
WINDOW = 8
#: Literal words that a template window needs, so that placeholders alone never match.
LITERAL = 4
#: Words that a question needs; one or two words stand in too many texts to tell anything.
SHORTEST = 3
#: Share of a question's windows that a document must have.
SHARE = 0.6
#: Windows of the benchmark in one broadcast, about 32 bytes each.
BLOCK = 1_000_000

#: Placeholders are private-use characters, which texts don't have.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
#: Stands for the separator inside a number, such as 3.5, which is one word.
_INNER = "\ue003"
UNITS = ("percent|dollars|dollar|euros|euro|cents|pounds|kilometers|kilometres|meters|metres|miles|inches|feet|grams|litres|"
         "liters|hours|hour|minutes|minute|seconds|days|day|weeks|months|years|km|cm|mm|kg|mg|ml|lb|oz|mph|kmh|min|m|g|s|h|l")
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACES = "\t\n\r\x0b\x0c"


def _typed(text: Column) -> Column:
    """The text with placeholders; white space stays where it is."""
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{L}+", NAME)
    counted = F.regexp_replace(named, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    return F.regexp_replace(counted, rf"{NUMBER}( ?)(?:{UNITS})(?![\p{{L}}])", f"{NUMBER}$1{UNIT}")


def _split(text: Column) -> Column:
    """Lower-case words without punctuation; a word of punctuation alone is empty."""
    return F.split(F.translate(text, _UPPER + _SPACES + _PUNCTUATION, _UPPER.lower() + " " * len(_SPACES)), " ")


def template_words(text: Column) -> Column:
    """The words of the text's template."""
    return F.array_remove(_split(_typed(text)), "")


def _plain(text: Column) -> Column:
    """The words of _split(_typed()) without placeholders, one for one."""
    return _split(F.regexp_replace(text, "(?<=[0-9])[.,:/](?=[0-9])", _INNER))


def plain_words(text: Column) -> Column:
    """The lower-case words of the text without punctuation."""
    return F.array_remove(_plain(text), "")


def _plain_hashes(words: str, size: Column) -> Column:
    """Hashes of all runs of size words; null where the text has fewer."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), lambda i: F.xxhash64(F.slice(words, i + 1, size), size)))


def _with_hashes(rows: DataFrame) -> DataFrame:
    """Replace the column words with hashes of the eight words from each word on.

    The last seven cover fewer words. Each step doubles the window and stands in a
    projection of its own, so that it is computed once.
    """
    rows = rows.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    for shift in (1, 2, 4):
        rows = rows.withColumn("words", F.zip_with(
            "words", F.slice("words", shift + 1, 1 << 30), lambda a, b: F.xxhash64(a, b)))
    return rows.withColumnRenamed("words", "hashes")


def _values(text: Column) -> Column:
    """For each word of the template, the text's own word where it is a placeholder, else null."""
    pairs = F.filter(F.arrays_zip(_split(_typed(text)).alias("typed"), _plain(text).alias("plain")), lambda x: x["typed"] != "")
    return F.transform(pairs, lambda x: F.when(F.substring(x["typed"], 1, 1).isin(NUMBER, NAME, UNIT), x["plain"]))


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """One row per window of the benchmark: hash, item, at (its first word), plain and windows (how many the item has).

    plain is 0 for windows of template words, else the number of plain words in the window.
    """
    words = benchmark.select(F.col(item).alias("item"), template_words(F.col(text)).alias("words"))
    rows = _with_hashes(words.where(F.size("words") >= WINDOW).withColumn("template", F.col("words"))) \
        .select("item", "template", F.posexplode_outer("hashes").alias("at", "hash"))
    literal = F.size(F.filter(F.slice("template", F.col("at") + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT)))
    kept = rows.where((F.col("at") <= F.size("template") - WINDOW) & (literal >= LITERAL)) \
        .select("hash", "item", "at", F.lit(0).alias("plain"))
    others = benchmark.select(F.col(item).alias("item"), plain_words(F.col(text)).alias("words")) \
        .where(F.size("words") >= SHORTEST).join(kept.select("item").distinct(), "item", "left_anti") \
        .withColumn("plain", F.least(F.size("words"), F.lit(WINDOW))) \
        .select("item", "plain", F.posexplode(_plain_hashes("words", F.col("plain"))).alias("at", "hash"))
    kept = kept.unionByName(others).distinct()
    return kept.join(kept.groupBy("item").agg(F.count("*").alias("windows")), "item")


def find_questions(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", share: float = SHARE, block: int = BLOCK) -> DataFrame:
    """One row per document and question it contains: doc, key, item, share and n_slots.

    doc is a fingerprint of the document's key and text. share is the part of the
    question's windows found, n_slots the number of its placeholders. Questions of fewer than
    eight words, and those without enough literal words, are found only with their own
    values. Null and empty texts, and questions of one or two words, match nothing. Equal
    rows count once.
    """
    windows = stored(benchmark_windows(benchmark, item, item_text), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block))
    mark = F.xxhash64(F.col(key), F.col(text))
    rows = _with_hashes(docs.select(mark.alias("doc"), template_words(F.col(text)).alias("words"))) \
        .select("doc", F.posexplode_outer("hashes").alias("place", "hash"))  # the inner one would compute hashes twice
    for size in windows.where("plain > 0").select("plain").distinct().collect():  # lengths from SHORTEST to WINDOW
        plain = docs.select(mark.alias("doc"), plain_words(F.col(text)).alias("words"))
        rows = rows.union(plain.select("doc", F.posexplode_outer(_plain_hashes("words", F.lit(size.plain))).alias("place", "hash")))
    found = [rows.join(F.broadcast(windows.where(F.pmod("hash", F.lit(blocks)) == k)), "hash") for k in range(blocks)]
    hits = reduce(DataFrame.union, [f.select("doc", "item", "at", "place", "windows", "plain") for f in found])
    # windows of one copy of the question lie at one distance: it stands wherever a distance has enough of
    # them, or, if words were added inside, where most are
    aligned = hits.groupBy("doc", "item", "windows", "plain", (F.col("place") - F.col("at")).alias("begin")).agg(F.count_distinct("at").alias("n"))
    enough = F.when(F.col("n") >= share * F.col("windows"), F.col("begin"))
    whole = aligned.groupBy("doc", "item", "windows", "plain").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "begin")).alias("best"), F.collect_set(enough).alias("begins")) \
        .where(F.col("all") >= share * F.col("windows")).select(
            "doc", "item", "plain", F.least(F.col("all") / F.col("windows"), F.lit(1.0)).alias("share"),
            F.array_union("begins", F.array("best.begin")).alias("begins"))
    whole = stored(whole, "benchmark-hits")

    slots = benchmark.select(F.col(item).alias("item"), _values(F.col(item_text)).alias("asked")).dropDuplicates(["item"]).select(
        "item", F.filter(F.transform("asked", lambda value, at: F.struct(at.alias("at"), value.alias("value"))),
                         lambda s: s["value"].isNotNull()).alias("slots"))
    texts = docs.select(mark.alias("doc"), F.col(key).alias("key"), F.col(text).alias("text")).join(
        whole.select("doc").distinct().hint("merge"), "doc", "left_semi").dropDuplicates(["doc"]).select(
        "doc", "key", _values(F.col("text")).alias("values"))

    def consistent(begin: Column) -> Column:
        """Whether equal values of the question are equal in the text from the word begin on."""
        pairs = F.filter(F.transform("slots", lambda s: F.struct(s["value"].alias("asked"), F.get("values", s["at"] + begin).alias("given"))),
                         lambda p: p["given"].isNotNull())
        return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"])))

    both = whole.join(texts, "doc").join(slots, "item")
    return both.where((F.col("plain") > 0) | F.exists("begins", consistent)).select("doc", "key", "item", "share", F.size("slots").alias("n_slots"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of docs that contain no question, with their columns unchanged."""
    found = find_questions(docs, benchmark, key, text, item, item_text).select(F.col("doc").alias("found_doc")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(key), F.col(text)).alias("found_doc"))
    return rows.join(found.hint("merge"), "found_doc", "left_anti").select("row.*")
