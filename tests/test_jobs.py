"""Jobs on small hand-made rows that exercise the awkward cases of each job."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators.registry import ModelRegistry
from curbside.plans import forecast, masking, monitoring, purchasing, quality, shifts, weather
from curbside.plans.quality import Suite, evaluate, failing
from curbside.sources.tables import TableSet, read_if_written

D = Decimal
T = dt.datetime


@pytest.fixture
def dims(spark):
    truck = spark.createDataFrame([(1, "Hamburg", "North", "Germany", 1, 7)],
                                  "truck_id long, primary_city string, region string, "
                                  "country string, franchise_flag long, franchise_id long")
    menu = spark.createDataFrame([(10, "Brand", "Type", "Item")],
                                 "menu_item_id long, truck_brand_name string, menu_type string, "
                                 "menu_item_name string")
    franchise = spark.createDataFrame([(7, "Fran", "Chise")],
                                      "franchise_id long, first_name string, last_name string")
    locations = spark.createDataFrame([(5, "Dock 1", "Hamburg", "Germany")],
                                      "location_id long, location string, city string, "
                                      "country string")
    return truck, menu, franchise, locations


LOYALTY_SCHEMA = ("customer_id long, first_name string, last_name string, city string, "
                  "country string, e_mail string, phone_number string, children_count string, "
                  "gender string, marital_status string")


def test_city_metrics_true_sales_beside_weather_rows(spark):
    weather_rows = spark.createDataFrame(
        [("A", dt.date(2022, 2, 1), "Hamburg", "Germany", D("32.0"), D("1.00"), D("10.0")),
         ("B", dt.date(2022, 2, 1), "Hamburg", "Germany", D("33.0"), None, D("12.5"))],
        "postal_code string, date_valid_std date, city_name string, country_desc string, "
        "avg_temperature_air_2m_f decimal(5,1), tot_precipitation_in decimal(5,2), "
        "max_wind_speed_100m_mph decimal(5,1)")
    lines = spark.createDataFrame(
        [(dt.date(2022, 2, 1), "Hamburg", "Germany", D(10)),
         (dt.date(2022, 2, 1), "Hamburg", "Germany", D(20))],
        "date date, primary_city string, country string, price decimal(38,4)")
    r = weather.city_metrics(weather_rows, lines).first()
    assert (r.daily_sales, r.weather_rows) == (D(30), 2)
    assert r.avg_temperature_fahrenheit == D("32.50")
    assert r.avg_temperature_celsius == D("0.28")   # mean of 0.0000 and 0.5556
    assert r.avg_precipitation_inches == D("1.00") and r.avg_precipitation_millimeters == D("25.40")
    assert r.max_wind_speed_100m_mph == D("12.5")


def test_quality_metrics_catch_the_planted_row(spark):
    clean = [(1, "Ann", "Lee", "ann@b.co", "1"), (2, "Bob", "Ray", "bob@b.co", "2")]
    # A made-up bad row: repeated id, no names or phone, an address with a blank.
    planted = [(1, None, None, "bad mail@b.co", None)]
    df = spark.createDataFrame(clean + planted, "customer_id long, first_name string, "
                               "last_name string, e_mail string, phone_number string")
    suite = Suite("t").add("DUPLICATE_COUNT", "customer_id")
    for c in ("first_name", "last_name", "phone_number", "e_mail"):
        suite.add("NULL_COUNT", c)
    suite.add("INVALID_EMAIL_COUNT", "e_mail")
    got = {(r.metric, r.column_name): r.value for r in evaluate(df, suite).collect()}
    assert got == {("DUPLICATE_COUNT", "customer_id"): 1, ("NULL_COUNT", "first_name"): 1,
                   ("NULL_COUNT", "last_name"): 1, ("NULL_COUNT", "phone_number"): 1,
                   ("NULL_COUNT", "e_mail"): 0, ("INVALID_EMAIL_COUNT", "e_mail"): 1}
    assert failing(df, "DUPLICATE_COUNT", "customer_id").count() == 2
    assert failing(df, "NULL_COUNT", "first_name").count() == 1


def test_email_pattern_is_a_whole_value_match(spark):
    df = spark.createDataFrame([(None,), ("a@b.co",), ("a@b.museum",), ("a@b.co\n",),
                                ("Ünï@b.co",)], "e_mail string")
    suite = Suite("t").add("INVALID_EMAIL_COUNT", "e_mail")
    assert evaluate(df, suite).first().value == 3


def test_quality_history_keeps_every_run(spark, workdir):
    df = spark.createDataFrame([(1, None)], "customer_id long, first_name string")
    suite = Suite("t").add("NULL_COUNT", "first_name")
    quality.run_suite(df, suite, workdir, T(2024, 1, 1))
    quality.run_suite(df.union(df), suite, workdir, T(2024, 1, 2))
    hist = quality.read_history(spark, workdir).collect()
    assert [(r.measured_at, r.value) for r in hist] == [(T(2024, 1, 2), 2), (T(2024, 1, 1), 1)]


def test_masking_roles_tags_and_copy(spark, workdir):
    df = spark.createDataFrame([(1, "Ann", "x"), (2, None, "y")],
                               "customer_id long, first_name string, city string")
    assert {r.value for r in masking.masked_values(df, "first_name").collect()} == {"******"}
    seen = masking.masked_values(df, "first_name", ["Data_Engineer"]).collect()
    assert {r.value for r in seen} == {"Ann", None}
    with pytest.raises(ValueError):
        masking.tag(df, {"first_name": "SECRET"})
    tagged = masking.tag(df, {"first_name": "PUBLIC"})
    out = masking.write_masked_copy(tagged, f"{workdir}/masked")
    assert {r.first_name for r in out.collect()} == {"******"}
    assert {r.city for r in out.collect()} == {"x", "y"}
    assert out.schema["first_name"].metadata["visibility"] == "PUBLIC"
    only_private = masking.apply_masks(tagged, values=["PRIVATE"])
    assert {r.first_name for r in only_private.collect()} == {"Ann", None}


def test_precision_per_day_and_drift_alert(spark, workdir):
    rows = [(T(2024, 1, 1, h), p, a) for h, p, a in [(1, 1, 1), (2, 1, 1), (3, 1, 0), (4, 0, 1),
                                                     (5, None, 1)]]
    rows += [(T(2024, 1, 2, 1), 0, 1), (T(2024, 1, 3, 1), None, None)]
    df = spark.createDataFrame(rows, "transactiontimestamp timestamp_ntz, predicted_churn int, "
                               "exited int").withColumn("dataset_type", F.lit("drifted"))
    monitored = monitoring.monitored_rows(df)
    got = {r.event_timestamp.day: r.precision
           for r in monitoring.precision_metric(monitored, "1 DAY").collect()}
    assert got == {1: pytest.approx(2 / 3), 2: None}
    counts = {r.event_timestamp.day: r["count"] for r in
              monitoring.count_metric(monitored, "predicted_churn", None).collect()}
    assert counts == {1: 4, 2: 1, 3: 0}
    baseline = spark.createDataFrame([(0,), (0,)], "predicted_churn int")
    drift = monitoring.drift_metric(monitored, baseline, "predicted_churn", "1 MONTH")
    assert [r.drift for r in drift.collect()] == [pytest.approx(3 / 5)]
    path = f"{workdir}/notes"
    assert monitoring.check_drift_alert(drift, path, threshold=0.9).count() == 0
    assert spark.read.parquet(path).count() == 0
    assert monitoring.check_drift_alert(drift, path).count() == 1
    assert spark.read.parquet(path).count() == 1


def test_forecast_is_least_squares_and_reloads(spark, workdir):
    rng = np.random.default_rng(3)
    n = 400
    pop = rng.integers(1_000, 9_000, n).astype(float)
    prior = np.where(rng.random(n) < 0.2, np.nan, rng.normal(40, 5, n))
    am = rng.random(n) < 0.5
    y = 3 + 0.002 * pop + 0.5 * np.nan_to_num(prior) - 4 * am + rng.normal(0, 1, n)
    rows = [(int(i), int(p), dt.date(2022, 1, 1) + dt.timedelta(days=int(i)),
             "AM" if a else "PM", float(v), None if np.isnan(q) else float(q))
            for i, (p, a, v, q) in enumerate(zip(pop, am, y, prior))]
    rows.append((999, None, dt.date(2023, 1, 1), "AM", 10.0, 1.0))
    df = spark.createDataFrame(rows, "location_id long, city_population long, date date, "
                               "shift string, shift_sales double, avg_location_shift_sales double")
    model = forecast.fit_forecast(df)
    x = np.column_stack([np.ones(n), pop, np.nan_to_num(prior), am.astype(float)])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    weights = dict(forecast.coefficients(model))
    assert weights["city_population"] == pytest.approx(beta[1], rel=1e-6)
    assert weights["avg_location_shift_sales"] == pytest.approx(beta[2], rel=1e-6)
    assert weights["shift_am"] == pytest.approx(beta[3], rel=1e-6)
    registry = ModelRegistry(spark, workdir)
    version = registry.log_model(forecast.MODEL_NAME, model, {"rmse": 1.0})
    first = {r.location_id: r.forecasted_shift_sales
             for r in forecast.score(registry, df).collect()}
    again = {r.location_id: r.forecasted_shift_sales
             for r in forecast.score(registry, df, version).collect()}
    assert first == again and first[999] is None
    with pytest.raises(KeyError):
        forecast.score(registry, df, "v9")


def test_shift_sales_see_orders_added_between_calls(spark, data_root, workdir):
    source = data_root / "sf0.001"
    for name in ("locations", "country"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    header = spark.read.parquet(f"{source}/order_header.parquet")
    totals = []
    for part in range(2):
        header.where(F.pmod("order_id", F.lit(2)) == part).write.mode("append").parquet(f"{workdir}/order_header.parquet")
        totals.append(shifts.shift_sales_table(TableSet(spark, workdir)).agg(F.sum("shift_sales")).first()[0])
    assert totals[1] > totals[0]


def test_failing_duplicates_keep_the_column_order(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, name string")
    found = quality.failing(rows, "DUPLICATE_COUNT", "name")
    assert found.columns == rows.columns and found.count() == 2


def test_only_a_missing_path_is_an_empty_table(spark, workdir):
    assert read_if_written(spark, f"{workdir}/none") is None
    with open(f"{workdir}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_if_written(spark, f"{workdir}/broken.parquet").count()


def test_recommendations_are_the_same_for_menus_of_any_size(spark):
    bought = {1: [1, 2, 3], 2: [1, 2], 3: [2, 3, 4], 4: [1, 4, 5], 5: [5], 6: [9], 7: [1, 2], 8: []}
    header = spark.createDataFrame([(m, m) for m in bought] + [(99, None)], "order_id long, customer_id long")
    detail = spark.createDataFrame([(m, i) for m, items in bought.items() for i in items] + [(99, 2), (8, None)],
                                   "order_id long, menu_item_id long")
    small, large = (sorted(map(tuple, purchasing.recommended_items(detail, header, 2, pairs).collect())) for pairs in (1000, 0))
    assert small == large
    assert [r[:3] for r in small if r[0] in (5, 6, 8)] == [(5, 1, 4), (5, 2, 1)]
