"""Column profiles computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer, decimal or floating type."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric column, one row each.

    All statistics come from a single ``agg`` over the table (partial aggregates per
    task, one small merge), then the wide result row is unpivoted. ``count`` is the
    number of non-NULL values; the others are over those values, as doubles; stddev is
    NULL below two values and every statistic is NULL for an empty column.
    """
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, stddev double, min double, "
                "max double")
    stats = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        stats += [F.count(F.col(c)).alias(f"n{i}"), F.avg(x).alias(f"a{i}"),
                  F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                  F.max(x).alias(f"hi{i}")]
    wide = df.agg(*stats)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")
