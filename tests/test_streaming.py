"""Incremental jobs equal their batch definitions whatever the batching and replays."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from curbside.plans.quality import loyalty_suite, read_history
from curbside.streaming.quality_watch import quality_history


def land(df, folder, parts, key):
    """Write ``df`` as ``len(parts)`` files, one per hash bucket of ``key``, in that order."""
    n = len(parts)
    for i in parts:
        (df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part{i}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def rows_with_nulls(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scheduled_and_on_change_measurements_share_one_history(spark, data_root, workdir):
    src = str(data_root / "sf0.001")
    history = quality_history(spark, src, workdir)
    n = len(loyalty_suite().bindings)
    assert history.count() == 2 * n and history.select("measured_at").distinct().count() == 2
    assert history.drop("measured_at").distinct().count() == n
    quality_history(spark, src, workdir)
    assert read_history(spark, workdir).count() == 4 * n
