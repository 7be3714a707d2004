"""Shift sales: sales per parking location, day and AM/PM shift, and its consumers.

``shift_sales`` is the base of the sales forecast and the sales dashboard. History
comes from order headers; seven future days of NULL placeholder rows per location
give the forecast something to predict. The dashboard queries below it are small
aggregates of that table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.histogram import equal_width_histogram
from curbside.operators.joins import small_side
from curbside.operators.ranks import open_ranges, read_page, write_ranges
from curbside.operators.timeseries import as_date, expanding_prior_mean
from curbside.plans.orders import publish
from curbside.session import run_folder
from curbside.sources.tables import TableSet, read_if_written

SHIFT_COLUMNS = ["location_id", "location_name", "city", "city_population", "date", "shift",
                 "shift_sales"]
SHIFT_SALES_VIEW = "analytics_shift_sales_v"
FUTURE_DAYS = 7
# Shifts starting before noon are morning (AM) shifts.
NOON = "12:00:00"


def population_number(text):
    """City population text to a number: commas and blanks removed, NULL if not digits."""
    digits = F.regexp_replace(text, r"[,\s]", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def location_profile(locations: DataFrame, country: DataFrame) -> DataFrame:
    """Each location with its name, city and the population of that city."""
    populations = (country.select("city", F.col("country").alias("_country"),
                                  population_number(F.col("city_population")).alias("_pop"))
                   .groupBy("city", "_country").agg(F.max("_pop").alias("city_population")))
    places = locations.select("location_id", F.col("location").alias("location_name"), "city",
                              F.col("country").alias("_country"))
    return (places.join(small_side(populations), ["city", "_country"], "left")
            .select("location_id", "location_name", "city", "city_population"))


def shift_of(start_time):
    return F.when(start_time < F.lit(NOON), F.lit("AM")).otherwise(F.lit("PM"))


def shift_totals(header: DataFrame) -> DataFrame:
    """Sum of order totals per (location_id, date, shift) over distinct orders.

    One shuffle on the group key serves both the order de-duplication (equal
    order ids are copies, so they share the group) and the sum.
    """
    h = header.select("order_id", "location_id", F.to_date("order_ts").alias("date"),
                      shift_of(F.col("shift_start_time")).alias("shift"), "order_total")
    return (h.where(F.col("location_id").isNotNull())
            .repartition("location_id", "date", "shift")
            .dropDuplicates()
            .groupBy("location_id", "date", "shift")
            .agg(F.sum("order_total").cast("double").alias("shift_sales")))


def build_shift_sales(header: DataFrame, locations: DataFrame, country: DataFrame) -> DataFrame:
    """History rows per location, date and shift plus NULL rows for the next 7 days."""
    profile = small_side(location_profile(locations, country))
    totals = shift_totals(header)
    history = totals.join(profile.select(F.col("location_id").alias("_lid"),
                                         F.col("location_id").cast("double").alias("_key")),
                          F.col("location_id") == F.col("_key"))
    history = history.select(F.col("_lid").alias("location_id"), "date", "shift", "shift_sales")
    last_day = history.select(F.max("date")).scalar()
    future = (history.select("location_id").distinct()
              .select("location_id",
                      F.explode(F.sequence(F.date_add(last_day, 1),
                                           F.date_add(last_day, FUTURE_DAYS))).alias("date"))
              .select("location_id", "date", F.explode(F.array(F.lit("AM"), F.lit("PM")))
                      .alias("shift"), F.lit(None).cast("double").alias("shift_sales")))
    rows = history.unionByName(future)
    return rows.join(profile, "location_id").select(*SHIFT_COLUMNS)


def shift_sales_table(tables: TableSet) -> DataFrame:
    return build_shift_sales(tables["order_header"], tables["locations"], tables["country"])


def shift_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per location, date and shift, published as the shift sales view."""
    return publish(shift_sales_table(TableSet(spark, tables_dir)), SHIFT_SALES_VIEW)


def with_prior_average(shifts: DataFrame) -> DataFrame:
    """Each shift row with the mean of all earlier sales of its location and shift."""
    return expanding_prior_mean(shifts, "shift_sales", ["location_id", "shift"], "date",
                                "avg_location_shift_sales")


def expanding_prior_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_prior_average(shift_sales_table(TableSet(spark, tables_dir)))


# The location shown first.
DEFAULT_LOCATION = 1135


def location_history(shifts: DataFrame, location_id) -> DataFrame:
    return (shifts.where(F.col("location_id") == location_id)
            .select("date", "shift", "shift_sales", "location_id", "city")
            .orderBy(F.col("date").desc(), F.col("shift").desc()))


def location_shift_history(spark: SparkSession, tables_dir: str,
                           location_id: int = DEFAULT_LOCATION) -> DataFrame:
    """One location's shift sales, newest date first and PM before AM.

    Where the default location has no rows, the lowest location id that has some is shown.
    """
    shifts = shift_sales_table(TableSet(spark, tables_dir))
    if location_id == DEFAULT_LOCATION:
        location_id = shifts.select(F.coalesce(
            F.max(F.when(F.col("location_id") == location_id, location_id)), F.min("location_id"))).scalar()
    return location_history(shifts, location_id)


def city_averages(shifts: DataFrame) -> DataFrame:
    return (shifts.groupBy("city").agg(F.avg("shift_sales").alias("avg_shift_sales"))
            .orderBy(F.col("avg_shift_sales").asc_nulls_first(), F.col("city").asc_nulls_last()))


def city_avg_shift_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shift sales per city, lowest first."""
    return city_averages(shift_sales_table(TableSet(spark, tables_dir)))


def location_averages(shifts: DataFrame, city: str) -> DataFrame:
    return (shifts.where((F.col("city") == city) & F.col("shift_sales").isNotNull())
            .groupBy("location_id").agg(F.avg("shift_sales").alias("avg_shift_sales")))


def location_avg_shift_sales(spark: SparkSession, tables_dir: str,
                             city: str = "Vancouver") -> DataFrame:
    """Mean shift sales of each location of one city."""
    return location_averages(shift_sales_table(TableSet(spark, tables_dir)), city)


def location_sales_histogram(spark: SparkSession, tables_dir: str,
                             city: str = "Vancouver") -> DataFrame:
    """A city's locations counted in 20 equal-width bins of their mean shift sales."""
    averages = location_averages(shift_sales_table(TableSet(spark, tables_dir)), city)
    return (equal_width_histogram(averages, "avg_shift_sales", 20)
            .withColumnRenamed("count", "location_count"))


def slice_rows(shifts: DataFrame, first: dt.date | str | None = None,
               last: dt.date | str | None = None,
               cities: Sequence[str] | None = None) -> DataFrame:
    """Shift rows inside a date range (both ends included) and a list of cities."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(first)))
    if last is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(last)))
    if cities is not None:
        cond = cond & (F.col("city").isin(list(cities)) if cities else F.lit(False))
    return shifts.where(cond)


def sales_slice(spark: SparkSession, tables_dir: str, first=None, last=None,
                cities: Sequence[str] | None = None) -> DataFrame:
    """The dashboard's slice of shift sales; by default every date and city."""
    return slice_rows(shift_sales_table(TableSet(spark, tables_dir)), first, last, cities)


def _total(col: str = "shift_sales"):
    return F.coalesce(F.sum(col), F.lit(0.0)).alias("total_sales")


def totals_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(_total())


def sales_over_time(spark: SparkSession, tables_dir: str, first=None, last=None,
                    cities=None) -> DataFrame:
    """Total shift sales per date of the slice; future dates show 0."""
    return totals_by(sales_slice(spark, tables_dir, first, last, cities), "date")


def sales_by_shift(spark: SparkSession, tables_dir: str, first=None, last=None,
                   cities=None) -> DataFrame:
    """Total shift sales per shift of the slice."""
    return totals_by(sales_slice(spark, tables_dir, first, last, cities), "shift")


def sales_vs_population(spark: SparkSession, tables_dir: str, first=None, last=None,
                        cities=None) -> DataFrame:
    """Total shift sales per city beside its population."""
    rows = sales_slice(spark, tables_dir, first, last, cities)
    return totals_by(rows.where(F.col("city").isNotNull() & F.col("city_population").isNotNull()),
                     "city", "city_population")


def top_cities_of(rows: DataFrame, k: int = 10) -> DataFrame:
    top = (totals_by(rows.where(F.col("city").isNotNull()), "city")
           .orderBy(F.col("total_sales").desc(), F.col("city").asc()).limit(k))
    # The frame holds at most k rows, so one ordered window over it is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("city").asc()))
    return top.select(rank.alias("rank"), "city", "total_sales")


def top_cities(spark: SparkSession, tables_dir: str, first=None, last=None,
               cities=None) -> DataFrame:
    """The ten cities with the highest total shift sales in the slice."""
    return top_cities_of(sales_slice(spark, tables_dir, first, last, cities))


PAGE_ORDER = ["location_id", "date", "shift"]


def shift_rows_page(spark: SparkSession, tables_dir: str, offset: int = 1,
                    size: int = 1000, pages: str | None = None) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` in (location_id, date, shift) order.

    The shift rows are stored once in ranges of this order; each page reads only its own
    ranges. Pass the same new folder ``pages`` to all calls that page through one result.
    """
    pages = pages or run_folder(spark, "shift_rows_page")
    shifts = shift_sales_table(TableSet(spark, tables_dir))
    if read_if_written(spark, pages, shifts.schema) is None:
        write_ranges(shifts, PAGE_ORDER, pages)
    return read_page(open_ranges(spark, shifts.schema, pages), PAGE_ORDER, offset, size)
