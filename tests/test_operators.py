"""Relational building blocks on small hand-made inputs, including odd rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbside.functions.timefns import bucket_start, hour_label, parse_granularity
from curbside.functions.units import (fahrenheit_to_celsius, inch_to_millimeter,
                                      register_sql_functions)
from curbside.operators.asof import asof_join
from curbside.operators.histogram import equal_width_histogram
from curbside.operators.joins import left_join_sparse_key, small_side
from curbside.operators.timeseries import date_spine, expanding_prior_mean, gap_fill
from curbside.operators.update import AmbiguousUpdate, update_from

D = Decimal
T = dt.datetime


def test_asof_example_keeps_null_features(spark):
    features = spark.createDataFrame(
        [(1, T(2024, 1, 1, 0, 0, 1), 5), (1, T(2024, 1, 1, 0, 0, 3), None)],
        "k long, ft timestamp_ntz, v long")
    spine = spark.createDataFrame(
        [(i, 1, T(2024, 1, 1, 0, 0, s)) for i, s in enumerate([0, 1, 2, 4])],
        "id long, k long, ts timestamp_ntz")
    out = {r.id: r.v for r in asof_join(spine, features, ["k"], "ts", "ft", ["v"]).collect()}
    assert out == {0: None, 1: 5, 2: 5, 3: None}


def brute_asof(spine_rows, feature_rows):
    out = {}
    for sid, k, ts in spine_rows:
        best = None
        if k is not None and ts is not None:
            for fk, ft, v in feature_rows:
                if fk == k and ft is not None and ft <= ts and (best is None or ft > best[0]):
                    best = (ft, v)
        out[sid] = best[1] if best else None
    return out


@pytest.mark.parametrize("bucket", ["hour", "day", "month"])
def test_asof_matches_brute_force_across_buckets(spark, bucket):
    rng = random.Random(7)
    base = T(2024, 1, 1)

    def when():
        return base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 70, 7))

    # Feature times are unique per key so the latest row is well defined.
    feature_rows, seen = [], set()
    while len(feature_rows) < 150:
        k, ft = rng.choice([1, 2, 3, None]), rng.choice([when(), when(), None])
        if (k, ft) in seen:
            continue
        seen.add((k, ft))
        feature_rows.append((k, ft, rng.choice([rng.randrange(100), None])))
    spine_rows = [(i, rng.choice([1, 2, 3, 4, None]), rng.choice([when(), when(), None]))
                  for i in range(300)]
    features = spark.createDataFrame(feature_rows, "k long, ft timestamp_ntz, v long")
    spine = spark.createDataFrame(spine_rows, "id long, k long, ts timestamp_ntz")
    got = asof_join(spine, features, ["k"], "ts", "ft", ["v"], bucket=bucket)
    assert got.count() == len(spine_rows)
    assert {r.id: r.v for r in got.collect()} == brute_asof(spine_rows, feature_rows)


def test_gap_fill_month_with_empty_days(spark):
    sales = spark.createDataFrame(
        [(dt.date(2022, 2, d), Decimal("10.0000")) for d in range(1, 29) if not 16 <= d <= 21],
        "date date, daily_sales decimal(38,4)")
    spine = date_spine(spark, dt.date(2022, 2, 1), dt.date(2022, 2, 28))
    out = gap_fill(spine, sales, "date", {"daily_sales": F.lit(0).cast("decimal(38,4)")}).collect()
    assert len(out) == 28
    assert sum(1 for r in out if r.daily_sales == 0) == 6


def test_expanding_prior_mean_skips_nulls_and_own_row(spark):
    df = spark.createDataFrame([(1, "AM", dt.date(2022, 1, d), v)
                                for d, v in [(1, 10.0), (2, 20.0), (3, None), (4, None)]],
                               "location_id long, shift string, date date, shift_sales double")
    out = expanding_prior_mean(df, "shift_sales", ["location_id", "shift"], "date", "avg")
    assert [r.avg for r in out.orderBy("date").collect()] == [None, 10.0, 15.0, 15.0]


def test_histogram_bins_maximum_constant_and_empty(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10, 10]], "x double")
    rows = equal_width_histogram(df, "x", 20).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0]["count"] == 1 and rows[19]["count"] == 2
    assert sum(r["count"] for r in rows) == 5
    const = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    rows = equal_width_histogram(const, "x", 20).orderBy("bin").collect()
    assert rows[0]["count"] == 2 and rows[0].bin_start == rows[0].bin_end == 3.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert equal_width_histogram(empty, "x", 20).count() == 0


def test_update_from_matched_null_unmatched_and_repeated_key(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 6), (3, "c", 7)],
                                   "k long, name string, p int")
    source = spark.createDataFrame([(1, None), (2, 9)], "k long, p int")
    out = {r.k: (r.name, r.p) for r in update_from(target, source, ["k"], ["p"]).collect()}
    assert out == {1: ("a", None), 2: ("b", 9), 3: ("c", 7)}
    repeated = spark.createDataFrame([(1, 1), (1, 2)], "k long, p int")
    with pytest.raises(AmbiguousUpdate):
        update_from(target, repeated, ["k"], ["p"])


def test_sparse_key_left_join_keeps_null_keys_unmatched(spark):
    left = spark.createDataFrame([(i, None if i % 3 else i % 5) for i in range(30)],
                                 "row_id long, cid long")
    right = spark.createDataFrame([(0, "zero"), (3, "three"), (-1, "neg")],
                                  "member_id long, name string")
    out = left_join_sparse_key(left, right, "cid", "member_id", "row_id").collect()
    assert len(out) == 30
    assert all(r.name is None for r in out if r.cid is None)
    assert {(r.cid, r.name) for r in out if r.cid is not None} <= {(0, "zero"), (3, "three"),
                                                                   (1, None), (2, None), (4, None)}


def test_small_side_only_broadcasts_bounded_frames(spark):
    small = spark.range(10)
    assert "broadcast" in small_side(small, 100)._jdf.queryExecution().logical().toString().lower()
    big = spark.range(1000)
    assert small_side(big, 100) is big


def test_unit_conversions_exact_to_four_places(spark):
    df = spark.createDataFrame([(Decimal("32.0"), Decimal("1.00")), (Decimal("212.0"), None),
                                (Decimal("100.0"), Decimal("0.25"))],
                               "f decimal(5,1), inch decimal(5,2)")
    out = df.select(fahrenheit_to_celsius("f").alias("c"), inch_to_millimeter("inch").alias("mm"))
    rows = out.collect()
    assert [r.c for r in rows] == [Decimal("0.0000"), Decimal("100.0000"), Decimal("37.7778")]
    assert [r.mm for r in rows] == [Decimal("25.4000"), None, Decimal("6.3500")]
    register_sql_functions(spark)
    r = spark.sql("SELECT fahrenheit_to_celsius(100) AS c, inch_to_millimeter(1) AS mm").first()
    assert (r.c, r.mm) == (Decimal("37.7778"), Decimal("25.4000"))


def test_hour_label_and_buckets(spark):
    df = spark.createDataFrame([(T(2024, 3, 6, 7, 30),), (T(1970, 1, 4, 23, 0),)],
                               "ts timestamp").select(
        hour_label("ts").alias("h"),
        bucket_start(F.col("ts"), "WEEK").alias("w"),
        bucket_start(F.col("ts"), "2 DAY").alias("d2"),
        bucket_start(F.col("ts"), "QUARTER").alias("q"),
        bucket_start(F.col("ts"), None).alias("d"))
    first, second = df.collect()
    assert first.h == "07:00" and first.w == T(2024, 3, 4)
    assert first.q == T(2024, 1, 1) and first.d == T(2024, 3, 6)
    assert (first.d2 - T(1970, 1, 1)).days % 2 == 0
    assert second.w == T(1969, 12, 29)
    assert parse_granularity("ALL") == ("ALL", 0)
    with pytest.raises(ValueError):
        parse_granularity("fortnight")


def test_describe_numeric_edge_columns(spark):
    from curbside.operators.profile import describe_numeric

    df = spark.createDataFrame([(1, None, D("2.5"), "a", None), (3, None, D("3.5"), "b", 7.0)],
                               "a long, b int, c decimal(38,4), d string, e double")
    out = {r.column_name: r for r in describe_numeric(df).collect()}
    assert set(out) == {"a", "b", "c", "e"}
    assert (out["a"]["count"], out["a"].mean, out["a"].min, out["a"].max) == (2, 2.0, 1.0, 3.0)
    assert out["a"].stddev == pytest.approx(2 ** 0.5)
    assert (out["b"]["count"], out["b"].mean, out["b"].stddev) == (0, None, None)
    assert (out["e"]["count"], out["e"].mean, out["e"].stddev) == (1, 7.0, None)


def test_insert_partial_fills_typed_nulls(spark, workdir):
    from curbside.operators.update import insert_partial

    schema = spark.createDataFrame([], "customer_id long, first_name string, e_mail string").schema
    # A made-up row with no names, as a quality check would plant it.
    insert_partial(spark.createDataFrame([(1, "x y@b.co")], "customer_id long, e_mail string"),
                   schema, f"{workdir}/t")
    row = spark.read.parquet(f"{workdir}/t").first()
    assert (row.customer_id, row.first_name, row.e_mail) == (1, None, "x y@b.co")
    with pytest.raises(ValueError):
        insert_partial(spark.createDataFrame([(1,)], "nope long"), schema, f"{workdir}/t")
