"""Daily sales against third-party weather for the cities the fleet serves.

Weather readings come per postal code and day; sales per order line. Both sides are
reduced to one row per city and day *before* they meet, so the join neither moves
order lines nor multiplies sales by the number of postal codes of a city.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.units import (fahrenheit_to_celsius, inch_to_millimeter,
                                      register_sql_functions)
from curbside.functions.timefns import ntz
from curbside.operators.joins import small_side
from curbside.operators.timeseries import next_month
from curbside.plans.orders import date_orders, order_lines, publish
from curbside.sources.tables import TableSet

WEATHER_COLUMNS = ["postal_code", "country", "city_name", "date_valid_std",
                   "avg_temperature_air_2m_f", "tot_precipitation_in",
                   "max_wind_speed_100m_mph"]

DAILY_WEATHER_VIEW = "harmonized_daily_weather_v"
CITY_METRICS_VIEW = "analytics_daily_city_metrics_v"


def served_weather(history_day: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct weather rows of served cities with a year-month label and country name."""
    weather = history_day.select(*WEATHER_COLUMNS).dropDuplicates()
    cities = small_side(country.select(F.col("iso_country").alias("_iso"),
                                       F.col("city").alias("_city"),
                                       F.col("country").alias("country_desc")))
    joined = weather.join(cities, (F.col("country") == F.col("_iso"))
                          & (F.col("city_name") == F.col("_city")))
    return joined.select(*WEATHER_COLUMNS,
                         F.date_format("date_valid_std", "yyyy-MM").alias("yyyy_mm"),
                         "country_desc")


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return publish(served_weather(t["history_day"], t["country"]), DAILY_WEATHER_VIEW)


def metric_units(history_day: DataFrame) -> DataFrame:
    """Each distinct weather row with Celsius and millimetre readings (4 places)."""
    weather = history_day.dropDuplicates()
    return weather.select(
        "postal_code", "country", "date_valid_std", "avg_temperature_air_2m_f",
        fahrenheit_to_celsius("avg_temperature_air_2m_f").alias("avg_temperature_celsius"),
        "tot_precipitation_in",
        inch_to_millimeter("tot_precipitation_in").alias("tot_precipitation_millimeters"))


def weather_metric_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings in metric units; also registers the conversions for SQL."""
    register_sql_functions(spark)
    return metric_units(TableSet(spark, tables_dir)["history_day"])


def _round2(c):
    return F.round(c, 2).cast("decimal(38,2)")


def city_day_weather(weather: DataFrame) -> DataFrame:
    """Weather of served cities reduced to one row per (date, city, country)."""
    converted = weather.select(
        F.col("date_valid_std").alias("date"), "city_name", "country_desc",
        "avg_temperature_air_2m_f", "tot_precipitation_in", "max_wind_speed_100m_mph",
        fahrenheit_to_celsius("avg_temperature_air_2m_f").alias("_c"),
        inch_to_millimeter("tot_precipitation_in").alias("_mm"))
    return converted.groupBy("date", "city_name", "country_desc").agg(
        F.count(F.lit(1)).alias("weather_rows"),
        _round2(F.avg("avg_temperature_air_2m_f")).alias("avg_temperature_fahrenheit"),
        _round2(F.avg("_c")).alias("avg_temperature_celsius"),
        _round2(F.avg("tot_precipitation_in")).alias("avg_precipitation_inches"),
        _round2(F.avg("_mm")).alias("avg_precipitation_millimeters"),
        F.max("max_wind_speed_100m_mph").alias("max_wind_speed_100m_mph"))


def city_day_sales(lines_dated: DataFrame) -> DataFrame:
    """Sum of line prices per order date and truck city."""
    return (lines_dated.groupBy("date", F.col("primary_city").alias("_city"),
                                F.col("country").alias("_country"))
            .agg(F.sum("price").alias("daily_sales")))


CITY_METRIC_COLUMNS = ["date", "city_name", "country_desc", "daily_sales", "weather_rows",
                       "avg_temperature_fahrenheit", "avg_temperature_celsius",
                       "avg_precipitation_inches", "avg_precipitation_millimeters",
                       "max_wind_speed_100m_mph"]


def city_metrics(weather: DataFrame, lines_dated: DataFrame) -> DataFrame:
    """Sales beside weather for every served city and day that has weather.

    Sales are true sales. A per-postal-code join would repeat each sale once per
    weather row; that figure is ``daily_sales * weather_rows``.
    """
    w = city_day_weather(weather)
    s = city_day_sales(lines_dated)
    joined = w.join(s, (w["date"] == s["date"]) & (w["city_name"] == s["_city"])
                    & (w["country_desc"] == s["_country"]), "left")
    return joined.select(
        w["date"], "city_name", "country_desc",
        F.coalesce(s["daily_sales"], F.lit(0).cast("decimal(38,4)")).alias("daily_sales"),
        "weather_rows", "avg_temperature_fahrenheit", "avg_temperature_celsius",
        "avg_precipitation_inches", "avg_precipitation_millimeters",
        "max_wind_speed_100m_mph")


def _metrics(spark: SparkSession, tables_dir: str, country: str | None = None,
             city: str | None = None, first: dt.date | None = None) -> DataFrame:
    """City metrics, optionally narrowed to one country (and city) from a first day on.

    The narrowing is applied to both inputs before they are reduced, so the date range
    reaches both Parquet scans and only the chosen trucks' orders are joined.
    """
    t = TableSet(spark, tables_dir)
    history = t["history_day"]
    header_where = truck_where = None
    if first is not None:
        history = history.where(F.col("date_valid_std") >= F.lit(first))
        header_where = F.col("order_ts") >= ntz(dt.datetime.combine(first, dt.time()))
    if country is not None:
        truck_where = F.col("country") == country
        if city is not None:
            truck_where = truck_where & (F.col("primary_city") == city)
    weather = served_weather(history, t["country"])
    if country is not None:
        weather = weather.where(F.col("country_desc") == country)
        if city is not None:
            weather = weather.where(F.col("city_name") == city)
    return city_metrics(weather, date_orders(order_lines(t, header_where, truck_where)))


def daily_city_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales and weather per served city, published as the city metrics view."""
    return publish(_metrics(spark, tables_dir), CITY_METRICS_VIEW)


def _month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    first = dt.date(year, month, 1)
    return first, next_month(first)


def city_weather_days(weather: DataFrame, country_desc: str, city: str, year: int,
                      month: int) -> DataFrame:
    first, end = _month_bounds(year, month)
    return weather.where((F.col("country_desc") == country_desc) & (F.col("city_name") == city)
                         & (F.col("date_valid_std") >= F.lit(first))
                         & (F.col("date_valid_std") < F.lit(end)))


def city_daily_temperature(spark: SparkSession, tables_dir: str, country: str = "Germany",
                           city: str = "Hamburg", year: int = 2022,
                           month: int = 2) -> DataFrame:
    """Mean air temperature per day of one month for a served city, newest first."""
    t = TableSet(spark, tables_dir)
    days = city_weather_days(served_weather(t["history_day"], t["country"]), country, city,
                             year, month)
    return (days.groupBy("country_desc", "city_name", "date_valid_std")
            .agg(F.avg(F.col("avg_temperature_air_2m_f").cast("double"))
                 .alias("avg_temperature_air_2m_f"))
            .orderBy(F.col("date_valid_std").desc()))


def city_daily_wind(spark: SparkSession, tables_dir: str, country: str = "Germany",
                    city: str = "Hamburg", year: int = 2022, month: int = 2) -> DataFrame:
    """Peak wind speed per day of one month for a served city, newest first."""
    t = TableSet(spark, tables_dir)
    days = city_weather_days(served_weather(t["history_day"], t["country"]), country, city,
                             year, month)
    return (days.groupBy("country_desc", "city_name", "date_valid_std")
            .agg(F.max("max_wind_speed_100m_mph").alias("max_wind_speed_100m_mph"))
            .orderBy(F.col("date_valid_std").desc()))


def rainy_days(metrics: DataFrame, country: str, city: str, year: int,
               threshold: float) -> DataFrame:
    kept = metrics.where(
        (F.col("country_desc") == country) & (F.col("city_name") == city)
        & (F.col("date") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("date") < F.lit(dt.date(year + 1, 1, 1)))
        & (F.col("avg_precipitation_inches") > F.lit(Decimal(str(threshold)))))
    return kept.drop("city_name", "country_desc").orderBy(F.col("date").desc())


def rainy_day_sales(spark: SparkSession, tables_dir: str, country: str = "Germany",
                    city: str = "Hamburg", year: int = 2022,
                    threshold: float = 0.25) -> DataFrame:
    """A city's days of one year with rounded mean rain above the threshold, newest first."""
    metrics = _metrics(spark, tables_dir, country, city, dt.date(year, 1, 1))
    return rainy_days(metrics, country, city, year, threshold)


def freezing_days(metrics: DataFrame, country: str, first_year: int,
                  limit_f: float) -> DataFrame:
    kept = metrics.where(
        (F.col("country_desc") == country)
        & (F.col("date") >= F.lit(dt.date(first_year, 1, 1)))
        & (F.col("daily_sales") > 0)
        & (F.col("avg_temperature_fahrenheit") <= F.lit(Decimal(str(limit_f)))))
    return kept.groupBy(F.col("city_name").alias("city")).agg(
        F.sort_array(F.collect_set("date")).alias("date_array"))


def freezing_sales_days(spark: SparkSession, tables_dir: str,
                        country: str = "United States", first_year: int = 2022,
                        limit_f: float = 32.0) -> DataFrame:
    """Per city of a country, dates with sales and a mean temperature at or below freezing."""
    metrics = _metrics(spark, tables_dir, country, None, dt.date(first_year, 1, 1))
    return freezing_days(metrics, country, first_year, limit_f)


#: Weather readings that explain sales, and the names of their coefficients.
SALES_CAUSES = {"avg_temperature_fahrenheit": "sales_per_degree", "avg_precipitation_inches": "sales_per_inch",
                "max_wind_speed_100m_mph": "sales_per_mph"}
#: Determinant of the readings' correlations below which they don't determine one fit.
SINGULAR = 1e-10


def sales_effect(metrics: DataFrame) -> DataFrame:
    """Least squares of daily sales on temperature, rain and wind for every city.

    Variances and covariances are summed on every task's own rows first; the fit is then
    a closed formula over one row per city, on standardised readings. Cities whose days
    don't determine one fit have no coefficients.
    """
    x = list(SALES_CAUSES)
    rows = metrics.where(" and ".join(f"{c} is not null" for c in x)).select(
        "city_name", "country_desc", *[F.col(c).cast("double").alias(c) for c in x],
        F.coalesce("daily_sales", F.lit(0)).cast("double").alias("sales"))
    cities = metrics.select("city_name", "country_desc").distinct()
    pairs = [(0, 1), (0, 2), (1, 2)]
    sums = rows.groupBy("city_name", "country_desc").agg(
        F.count("*").alias("days"), F.avg("sales").alias("mean"), F.stddev_pop("sales").alias("spread"),
        F.min("sales").alias("least"), F.max("sales").alias("most"),
        *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(x)], *[F.stddev_pop(c).alias(f"spread{i}") for i, c in enumerate(x)],
        *[F.covar_pop(c, "sales").alias(f"with{i}") for i, c in enumerate(x)],
        *[F.covar_pop(x[i], x[j]).alias(f"between{i}{j}") for i, j in pairs])
    scaled = sums.select("*", *[F.try_divide(f"with{i}", f"spread{i}").alias(f"c{i}") for i in range(3)],
                         *[F.try_divide(f"between{i}{j}", F.col(f"spread{i}") * F.col(f"spread{j}")).alias(f"r{i}{j}") for i, j in pairs])
    # the inverse of the 3 x 3 matrix of correlations, by its cofactors
    r01, r02, r12, c0, c1, c2 = (F.col(c) for c in ("r01", "r02", "r12", "c0", "c1", "c2"))
    size = 1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12
    unit = [(1 - r12 * r12) * c0 + (r02 * r12 - r01) * c1 + (r01 * r12 - r02) * c2,
            (r02 * r12 - r01) * c0 + (1 - r02 * r02) * c1 + (r01 * r02 - r12) * c2,
            (r01 * r12 - r02) * c0 + (r01 * r02 - r12) * c1 + (1 - r01 * r01) * c2]
    fitted = scaled.withColumn("size", F.when((size > SINGULAR) & (F.col("days") > len(x)), size))
    fitted = fitted.select("*", *[F.try_divide(u / F.col("size"), F.col(f"spread{i}")).alias(name)
                                  for i, (u, name) in enumerate(zip(unit, SALES_CAUSES.values(), strict=True))])
    names = list(SALES_CAUSES.values())
    explained = sum((F.col(name) * F.col(f"with{i}") for i, name in enumerate(names)), F.lit(0.0))
    level = F.col("mean") - sum((F.col(name) * F.col(f"mean{i}") for i, name in enumerate(names)), F.lit(0.0))
    same_city = [F.equal_null(cities[c], fitted[c]) for c in ("city_name", "country_desc")]
    return cities.join(fitted, same_city, "left").select(
        cities["city_name"], cities["country_desc"], F.coalesce("days", F.lit(0)).alias("days"), level.alias("intercept"), *names,
        F.when(F.col("least") < F.col("most"), explained / (F.col("spread") * F.col("spread"))).alias("r_squared"))


def weather_sales_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far temperature, rain and wind explain the daily sales of every served city."""
    return sales_effect(daily_city_metrics(spark, tables_dir))
