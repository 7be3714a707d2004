"""Data quality metrics bound to table columns, evaluated in one pass.

A metric is an aggregate over one column (``value``) plus, where it makes sense, the
row predicate behind it (``failing_rows``). Bindings of metrics to columns form a
suite; evaluating a suite runs every bound aggregate in a single ``agg`` and unpivots
the result to one row per binding. Each run can append its rows, stamped with one
measurement time, to a quality history table.

Rows count as stored: repeated rows are exactly what these metrics measure.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.timefns import now_local, ntz
from curbside.operators.profile import describe_numeric
from curbside.sources.tables import TableSet
from curbside.session import run_folder

# A plain e-mail address pattern; $ must be the very end of the value.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}$"


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; a trailing newline never passes."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


@dataclass(frozen=True)
class Metric:
    """An aggregate over one column and, optionally, the predicate of the rows it counts.

    ``merge`` tells how the value follows added rows: "sum" adds up the values of the added
    rows, "repeats" counts what has been seen before, None needs the whole table.
    """
    name: str
    aggregate: Callable[[Column], Column]
    failing: Callable[[Column], Column] | None = None
    merge: str | None = None


def _invalid_email(c: Column, pattern: str = EMAIL_PATTERN) -> Column:
    return c.isNotNull() & ~full_match(c, pattern)


DUPLICATE_COUNT = Metric("DUPLICATE_COUNT", lambda c: F.count(c) - F.count_distinct(c), merge="repeats")
NULL_COUNT = Metric("NULL_COUNT", lambda c: F.count_if(c.isNull()), lambda c: c.isNull(), "sum")


def email_metric(pattern: str = EMAIL_PATTERN, name: str = "INVALID_EMAIL_COUNT") -> Metric:
    """A user-defined metric: non-NULL values that do not fully match ``pattern``."""
    return Metric(name, lambda c: F.count_if(_invalid_email(c, pattern)),
                  lambda c: _invalid_email(c, pattern), "sum")


INVALID_EMAIL_COUNT = email_metric()

METRICS: dict[str, Metric] = {m.name: m for m in (DUPLICATE_COUNT, NULL_COUNT, INVALID_EMAIL_COUNT)}


def register_metric(metric: Metric) -> Metric:
    """Make a user-defined metric available to suites by name."""
    METRICS[metric.name] = metric
    return metric


@dataclass
class Suite:
    """The metrics bound to the columns of one table."""
    table_name: str
    bindings: list[tuple[str, str]] = field(default_factory=list)

    def add(self, metric: str, column: str) -> Suite:
        if metric not in METRICS:
            raise KeyError(f"unknown metric {metric}")
        if (metric, column) not in self.bindings:
            self.bindings.append((metric, column))
        return self

    def drop(self, metric: str, column: str) -> Suite:
        self.bindings.remove((metric, column))
        return self


def loyalty_suite() -> Suite:
    """The default bindings on customer_loyalty (the phone binding was added, then dropped)."""
    suite = Suite("customer_loyalty")
    suite.add("DUPLICATE_COUNT", "customer_id")
    for c in ("first_name", "last_name", "e_mail", "phone_number"):
        suite.add("NULL_COUNT", c)
    suite.drop("NULL_COUNT", "phone_number")
    suite.add("INVALID_EMAIL_COUNT", "e_mail")
    return suite


RESULT_COLUMNS = ["table_name", "metric", "column_name", "value"]


def evaluate(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per binding with its value, from a single aggregation pass."""
    if not suite.bindings:
        raise ValueError("the suite has no bindings")
    aggs = [METRICS[m].aggregate(F.col(c)).cast("bigint").alias(f"v{i}")
            for i, (m, c) in enumerate(suite.bindings)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column_name"),
                              F.col(f"v{i}").alias("value"))
                     for i, (m, c) in enumerate(suite.bindings)])
    return wide.select(F.explode(rows).alias("r")).select(
        F.lit(suite.table_name).alias("table_name"), "r.metric", "r.column_name", "r.value")


def single_metric(df: DataFrame, table_name: str, metric: str, columns: Iterable[str]) -> DataFrame:
    suite = Suite(table_name)
    for c in columns:
        suite.add(metric, c)
    return evaluate(df, suite)


HISTORY_COLUMNS = ["measured_at", *RESULT_COLUMNS]


def record(results: DataFrame, history_path: str, measured_at: dt.datetime | None = None,
           run: str | None = None) -> None:
    """Add one run's results to the history table with one measurement time.

    A run that repeats (its name is ``run``) replaces its own results.
    """
    stamp = measured_at or now_local()
    (results.select(ntz(stamp).alias("measured_at"), *RESULT_COLUMNS)
     .write.mode("overwrite").parquet(f"{history_path}/run={run or uuid.uuid4().hex}"))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Stored measurements, newest first."""
    return (spark.read.parquet(history_path).select(*HISTORY_COLUMNS)
            .orderBy(F.col("measured_at").desc(), "table_name", "metric", "column_name"))


def run_suite(df: DataFrame, suite: Suite, history_path: str | None = None,
              measured_at: dt.datetime | None = None) -> DataFrame:
    """Evaluate a suite; when a history path is given, also append the run to it."""
    results = evaluate(df, suite)
    if history_path is None:
        return results
    stamp = measured_at or now_local()
    record(results, history_path, stamp)
    return (df.sparkSession.read.parquet(history_path)
            .where(F.col("measured_at") == ntz(stamp)).select(*RESULT_COLUMNS))


def failing(df: DataFrame, metric: str, column: str) -> DataFrame:
    """The stored rows a metric counts against ``column``, repeats included."""
    c = F.col(column)
    if metric == "DUPLICATE_COUNT":
        repeated = (df.where(c.isNotNull()).groupBy(column).count()
                    .where(F.col("count") > 1).select(column))
        return df.join(repeated, column, "left_semi").select(df.columns)
    predicate = METRICS[metric].failing
    if predicate is None:
        raise ValueError(f"metric {metric} has no row predicate")
    return df.where(predicate(c))


def duplicate_count(spark: SparkSession, tables_dir: str, table: str = "customer_loyalty",
                    column: str = "customer_id") -> DataFrame:
    """Surplus repeated non-NULL values of a column."""
    return single_metric(TableSet(spark, tables_dir)[table], table, "DUPLICATE_COUNT", [column])


def null_count(spark: SparkSession, tables_dir: str, table: str = "customer_loyalty",
               columns: Iterable[str] = ("first_name", "last_name", "e_mail",
                                         "phone_number")) -> DataFrame:
    """NULL values in each chosen column."""
    return single_metric(TableSet(spark, tables_dir)[table], table, "NULL_COUNT", columns)


def invalid_email_count(spark: SparkSession, tables_dir: str, table: str = "customer_loyalty",
                        column: str = "e_mail", pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Non-NULL e-mail values that fail the address pattern."""
    metric = email_metric(pattern)
    suite = Suite(table, [(metric.name, column)])
    METRICS.setdefault(metric.name, metric)
    if pattern != EMAIL_PATTERN:
        return TableSet(spark, tables_dir)[table].agg(
            metric.aggregate(F.col(column)).cast("bigint").alias("value")).select(
            F.lit(table).alias("table_name"), F.lit(metric.name).alias("metric"),
            F.lit(column).alias("column_name"), "value")
    return evaluate(TableSet(spark, tables_dir)[table], suite)


def failing_rows(spark: SparkSession, tables_dir: str, table: str = "customer_loyalty",
                 metric: str = "NULL_COUNT", column: str = "first_name") -> DataFrame:
    """The rows behind a quality metric."""
    return failing(TableSet(spark, tables_dir)[table], metric, column)


def quality_suite(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                  measured_at: dt.datetime | None = None) -> DataFrame:
    """Every metric bound to customer_loyalty, evaluated in one pass.

    With ``history_path`` the run is also appended to the quality history.
    """
    history_path = history_path or run_folder(spark, "quality_suite")
    return run_suite(TableSet(spark, tables_dir)["customer_loyalty"], loyalty_suite(),
                     history_path, measured_at)


def column_summary(spark: SparkSession, tables_dir: str, table: str = "order_detail") -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every numeric column.

    Rows count as stored, repeats included, since this describes the table itself.
    """
    return describe_numeric(TableSet(spark, tables_dir)[table])
