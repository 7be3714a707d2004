"""Equal-width histograms computed as a distributed aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Count non-NULL ``value``s in ``bins`` equal-width bins between their min and max.

    Returns exactly ``bins`` rows (bin, bin_start, bin_end, count) with empty bins at
    0; the maximum falls in the last bin. When every value is equal the width is 0 and
    all values land in bin 1. Without values there are no rows. Only the two bounds
    are global; the counting is a grouped aggregate.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    lo = values.select(F.min("v")).scalar()
    hi = values.select(F.max("v")).scalar()
    width = (hi - lo) / F.lit(bins)
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("v") - lo) / width) + 1).cast("int")))
    counts = values.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (df.sparkSession.range(1, bins + 1)
            .select(F.col("id").cast("int").alias("bin"))
            .where(lo.isNotNull()))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("bin_start"),
                    (lo + (F.col("bin") - 1) * width + width).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
