"""Point-in-time (as-of) join: each spine row takes the latest feature row of its key
whose timestamp is at or before the spine row's timestamp.

Spark has no as-of join operator, so it is composed from a union, windows and an
equi-join, in two levels so that a hot key cannot pile into one task:

1. Rows are grouped by (key, time bucket). Inside a bucket, spine and feature rows
   are unioned, ordered by time with feature rows first on ties, and each spine row
   carries forward the last feature seen in its bucket.
2. For spine rows with no earlier feature in their own bucket, the value comes from
   the latest feature of an *earlier* bucket of the same key. That is found on a
   small table with one row per (key, bucket), whose window per key holds at most one
   row per bucket however many rows the key has.

Features are carried as one struct, so a feature row whose values are NULL is still
"the latest row" and yields NULLs rather than an older value. Feature rows with a NULL
key or time are ignored; spine rows with a NULL key or time get NULL features. The
spine's row count never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket: str) -> Column:
    return F.date_trunc(bucket, ts.cast("timestamp"))


def asof_join(spine: DataFrame, features: DataFrame, keys: Sequence[str], spine_ts: str,
              feature_ts: str, feature_cols: Sequence[str], bucket: str = "day") -> DataFrame:
    """``spine`` plus ``feature_cols`` from the latest feature row at or before ``spine_ts``.

    ``keys`` name the join columns in both frames; ``bucket`` is a ``date_trunc`` unit
    that bounds how much of one key's history one task sees.
    """
    keys = list(keys)
    spine_cols = spine.columns
    valid_spine = F.lit(True)
    for k in keys:
        valid_spine = valid_spine & F.col(k).isNotNull()
    valid_spine = valid_spine & F.col(spine_ts).isNotNull()

    spine_rows = spine.where(valid_spine).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(spine_ts).cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*spine_cols).alias("_s"),
        F.lit(None).cast(features.select(F.struct(*feature_cols)).schema[0].dataType)
        .alias("_f"))
    feat_valid = F.col(feature_ts).isNotNull()
    for k in keys:
        feat_valid = feat_valid & F.col(k).isNotNull()
    feature_rows = features.where(feat_valid).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(feature_ts).cast("timestamp_ntz").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(spine.select(F.struct(*spine_cols)).schema[0].dataType).alias("_s"),
        F.struct(*feature_cols).alias("_f"))
    key_cols = [f"_k{i}" for i in range(len(keys))]

    both = spine_rows.unionByName(feature_rows).withColumn("_b", _bucket(F.col("_t"), bucket))
    in_bucket = (Window.partitionBy(*key_cols, "_b").orderBy("_t", "_kind")
                 .rowsBetween(Window.unboundedPreceding, 0))
    matched = (both.withColumn("_in", F.last("_f", ignorenulls=True).over(in_bucket))
               .where(F.col("_kind") == 1).select(*key_cols, "_b", "_s", "_in"))

    # One row per (key, bucket) holding that bucket's latest feature row, or NULL.
    per_bucket = both.groupBy(*key_cols, "_b").agg(
        F.max_by("_f", F.when(F.col("_kind") == 0, F.struct("_t", "_kind"))).alias("_last"))
    earlier = (Window.partitionBy(*key_cols).orderBy("_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*key_cols, "_b",
                                F.last("_last", ignorenulls=True).over(earlier).alias("_prev"))

    resolved = (matched.join(carried, [*key_cols, "_b"], "left")
                .select("_s", F.coalesce("_in", "_prev").alias("_f")))
    result = resolved.select(*[F.col(f"_s.{c}").alias(c) for c in spine_cols],
                             *[F.col(f"_f.{c}").alias(c) for c in feature_cols])
    rejected = spine.where(~valid_spine).select(
        *spine_cols, *[F.lit(None).cast(features.schema[c].dataType).alias(c)
                       for c in feature_cols])
    return result.unionByName(rejected)
