"""Quality rules: documents whose statistics lie far from those of their language and source.

Each document becomes a vector of five transformed statistics. For every language and
source, and for every language, a minimum-covariance-determinant estimate describes the
half of the documents that lie closest together: starting from medians and quartiles, each
round measures the distance of every document, keeps the closest half and takes its mean
and covariance. A document is rejected when its Mahalanobis distance from the estimate of
its source is too large; sources with few documents use their language's estimate.

All documents count in every round. Rounds gather sums by distance bin, so a group that
holds most rows is summed by many tasks and no group's rows ever meet in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.textstats import COUNTS, with_counts
from curbside.llm.words import stored

#: Differences that say nothing: the least standard deviation of each statistic.
FLOORS = (0.1, 0.05, 0.05, 0.1, 0.1)
#: Rounds that improve the estimates; later ones change little.
ROUNDS = 4
#: Distance, in standard deviations, from which a document is rejected.
CUTOFF = 6.0
#: A source with fewer documents is judged by its language.
LEAST_DOCS = 50
#: Median of the chi-square distribution with five degrees of freedom.
CHI_MEDIAN = 4.351
_SIZE = len(FLOORS)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]


def statistics() -> list[Column]:
    """The transformed statistics; short texts are drawn towards ordinary prose."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [F.log((chars + 100) / (words + 20)),
            F.col("n_symbols") / (words + 20),
            F.col("n_upper") / (chars + 100),
            F.col("n_dup_lines") / (F.col("n_lines") + 5),
            F.col("n_repeat_words") / (words + 20)]


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def count_texts(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns to keep, renamed kept_0, kept_1, ... so that no name clashes, and the COUNTS."""
    rows = docs.select(*[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(text).alias("text"))
    fields = [f for f in rows.schema if f.name != "text"] + [T.StructField(c, T.LongType()) for c in COUNTS]
    return rows.mapInArrow(with_counts, T.StructType(fields))


def _levels(stats: DataFrame) -> DataFrame:
    """Every row once for its language and source and once for its language alone."""
    return stats.select("x", F.explode(F.array(
        F.struct(F.lit(2).alias("level"), "lang", "source"),
        F.struct(F.lit(1).alias("level"), "lang", F.lit(None).cast("string").alias("source")))).alias("of"),
    ).select("x", "of.*")


def _distance(x: str, center: str, precision: str) -> Column:
    """The squared Mahalanobis distance."""
    off = [F.col(x)[i] - F.col(center)[i] for i in range(_SIZE)]
    terms = [(1 if i == j else 2) * F.col(precision)[k] * off[i] * off[j] for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return ((left["level"] == right["level"]) & left["lang"].eqNullSafe(right["lang"])
            & left["source"].eqNullSafe(right["source"]))


def _closest_half(bins: pd.DataFrame) -> pd.DataFrame:
    """Center and precision of one group from its sums by distance bin, at most a few hundred rows."""
    bins = bins.sort_values("bin")
    n, upto = bins["n"].sum(), bins["n"].cumsum()
    enough = int(np.searchsorted(upto, (n + _SIZE + 1) // 2)) + 1
    taken = bins.iloc[:enough]
    total = taken["n"].sum()
    center = np.array([taken[f"s{i}"].sum() for i in range(_SIZE)]) / total
    spread = np.zeros((_SIZE, _SIZE))
    for i, j in _PAIRS:
        spread[i, j] = spread[j, i] = taken[f"s{i}{j}"].sum() / total - center[i] * center[j]
    # the closest half spreads less than all; the median distance tells by how much
    middle = float(bins["far"].iloc[min(int(np.searchsorted(upto, (n + 1) // 2)), len(bins) - 1)])
    scale = min(max(middle / CHI_MEDIAN, 1.0), 4.0)
    precision = np.linalg.inv(spread * scale + np.diag(np.square(FLOORS)))
    first = bins.iloc[0]
    return pd.DataFrame({"level": [first["level"]], "lang": [first["lang"]], "source": [first["source"]],
                         "n": [int(n)], "center": [center.tolist()],
                         "precision": [[precision[i, j] for i, j in _PAIRS]]})


def fit_groups(stats: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Estimates by level, language and source: n, center and precision.

    stats: lang, source and x, the vector of statistics. Null languages and sources are
    groups of their own.
    """
    rows = _levels(stats)
    quartiles = [F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
                 .alias(f"q{i}") for i in range(_SIZE)]
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor ** 2 for i, floor in enumerate(FLOORS)]
    fitted = stored(rows.groupBy("level", "lang", "source").agg(F.count("*").alias("n"), *quartiles).select(
        "level", "lang", "source", "n", F.array(*[F.col(f"q{i}")[1] for i in range(_SIZE)]).alias("center"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("precision")), "quality-start")
    for _ in range(rounds):
        far = rows.join(fitted, _same_group(rows, fitted)).select(
            rows["level"], rows["lang"], rows["source"], "x", _distance("x", "center", "precision").alias("far"))
        bins = far.groupBy("level", "lang", "source", F.floor(8 * F.log2(1 + F.col("far"))).alias("bin")).agg(
            F.count("*").alias("n"), F.max("far").alias("far"),
            *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(_SIZE)],
            *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}{j}") for i, j in _PAIRS])
        fitted = stored(bins.groupBy("level", "lang", "source").applyInPandas(_closest_half, fitted.schema),
                        "quality-round")
    return fitted


def judge(rows: DataFrame, fitted: DataFrame, least_docs: int = LEAST_DOCS, cutoff: float = CUTOFF) -> DataFrame:
    """Add base_failed, distance and kept to rows with lang, source, x and the counts."""
    of = fitted.where((F.col("level") == 2) & (F.col("n") >= least_docs)).select(
        F.col("lang").alias("own_lang"), F.col("source").alias("own_source"),
        F.col("center").alias("own_center"), F.col("precision").alias("own_precision"))
    broad = fitted.where("level = 1").select(
        F.col("lang").alias("broad_lang"), F.col("center").alias("broad_center"), F.col("precision").alias("broad_precision"))
    joined = rows.join(of, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left") \
        .join(broad, F.col("lang").eqNullSafe(F.col("broad_lang")), "left")
    judged = joined.withColumn("center", F.coalesce("own_center", "broad_center")) \
        .withColumn("precision", F.coalesce("own_precision", "broad_precision")) \
        .withColumn("distance", F.sqrt(F.greatest(_distance("x", "center", "precision"), F.lit(0.0)))) \
        .withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     source: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """One row per row of docs: key, the counts, base_failed, distance and kept.

    Null and empty texts have no words and fail. Rows with equal keys are judged each on
    its own. An empty table gives an empty result.
    """
    rows = count_texts(docs, text, [key, lang, source]).select(
        F.col("kept_0").alias("key"), F.col("kept_1").alias("lang"), F.col("kept_2").alias("source"),
        *COUNTS, F.array(*statistics()).alias("x"))
    rows = stored(rows, "quality-counts")
    return judge(rows, fit_groups(rows), cutoff=cutoff).select(
        F.col("key").alias(key), *COUNTS, "base_failed", "distance", "kept")


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
              cutoff: float = CUTOFF) -> DataFrame:
    """The rows of docs that pass, unchanged, with their columns.

    The counts are taken anew beside each text, so texts are neither shuffled nor matched by key.
    """
    with_x = F.array(*statistics()).alias("x")
    rows = count_texts(docs, text, [lang, source]).select(
        F.col("kept_0").alias("lang"), F.col("kept_1").alias("source"), with_x)
    fitted = fit_groups(stored(rows, "quality-counts"))
    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                       F.col(source).alias("source"))
    schema = T.StructType([f for f in held.schema if f.name != "text"] + [T.StructField(c, T.LongType()) for c in COUNTS])
    counted = held.mapInArrow(with_counts, schema).select("*", with_x)
    return judge(counted, fitted, cutoff=cutoff).where("kept").select("row.*")
