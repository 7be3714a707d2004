"""Calendar spines, gap filling and growing-window averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


def date_spine(spark: SparkSession, first: dt.date | str, last: dt.date | str,
               name: str = "date") -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, both included."""
    first, last = as_date(first), as_date(last)
    days = (last - first).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def date_spine_between(bounds: DataFrame, lo: str, hi: str, name: str = "date") -> DataFrame:
    """Every day from ``lo`` to ``hi`` of a one-row ``bounds`` frame (no rows if NULL)."""
    return bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias(name))


def gap_fill(spine: DataFrame, values: DataFrame, on: str, fill: dict[str, Column]) -> DataFrame:
    """Left join ``values`` onto ``spine`` and replace missing measures by ``fill``."""
    joined = spine.join(values, on, "left")
    return joined.select(
        on, *[F.coalesce(F.col(c), default).alias(c) for c, default in fill.items()])


def expanding_prior_mean(df: DataFrame, value: str, partition: list[str], order: str,
                         name: str) -> DataFrame:
    """Add the mean of ``value`` over all strictly earlier rows of the same partition.

    The frame ends one row before the current row, so a row never sees its own value
    and the first row of each partition gets NULL. NULL values are skipped.
    """
    w = (Window.partitionBy(*partition).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(name, F.avg(value).over(w))
