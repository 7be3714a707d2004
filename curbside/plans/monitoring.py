"""Model monitoring over scored customer rows: volumes, NULLs, drift and precision per
time bucket, comparisons between model versions, and a drift alert.

Every metric is a grouped aggregate on the bucket start. Baselines are one-row
aggregates used as scalar subqueries, so nothing is cross-joined and nothing is
collected except the alert's yes/no answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from curbside.functions.timefns import bucket_start, now_local, ntz, parse_granularity, to_datetime, utc_instant
from curbside.operators.registry import ModelRegistry
from curbside.operators.snapshots import VersionedStore
from curbside.plans import churn
from curbside.session import run_folder
from curbside.streaming.schedule import every

TIMESTAMP = "transactiontimestamp"
PREDICTION = "predicted_churn"
ACTUAL = "exited"


def monitored_rows(scored: DataFrame, dataset_type: str | None = "drifted") -> DataFrame:
    """Rows of one dataset type (None: all) with their event time, which is UTC."""
    rows = scored if dataset_type is None else scored.where(F.col("dataset_type") == dataset_type)
    return rows.withColumn("_event", F.col(TIMESTAMP).cast("timestamp_ntz"))


def bucketed(rows: DataFrame, granularity: str | None, start=None, end=None) -> DataFrame:
    """Rows inside [start, end) with the start of their bucket as ``event_timestamp``."""
    cond = F.col("_event").isNotNull()
    if start is not None:
        cond = cond & (F.col("_event") >= ntz(to_datetime(start)))
    if end is not None:
        cond = cond & (F.col("_event") < ntz(to_datetime(end)))
    kept = rows.where(cond)
    all_start = None
    if parse_granularity(granularity)[0] == "ALL":
        all_start = utc_instant(ntz(to_datetime(start)) if start is not None
                                else kept.select(F.min("_event")).scalar())
    return kept.withColumn("event_timestamp", bucket_start(F.col("_event"), granularity,
                                                           all_start))


def count_metric(rows: DataFrame, column: str = PREDICTION, granularity: str | None = None,
                 start=None, end=None) -> DataFrame:
    return (bucketed(rows, granularity, start, end).groupBy("event_timestamp")
            .agg(F.count(column).alias("count")))


def count_null_metric(rows: DataFrame, column: str = PREDICTION,
                      granularity: str | None = None, start=None, end=None) -> DataFrame:
    return (bucketed(rows, granularity, start, end).groupBy("event_timestamp")
            .agg(F.count_if(F.col(column).isNull()).alias("count_null")))


def drift_metric(rows: DataFrame, baseline: DataFrame, column: str = PREDICTION,
                 granularity: str | None = None, start=None, end=None) -> DataFrame:
    """Signed difference between each bucket's mean and the baseline's mean."""
    base_mean = baseline.select(F.avg(F.col(column).cast("double"))).scalar()
    means = (bucketed(rows, granularity, start, end).groupBy("event_timestamp")
             .agg(F.avg(F.col(column).cast("double")).alias("_mean")))
    return (means.where(F.col("_mean").isNotNull() & base_mean.isNotNull())
            .select("event_timestamp", (F.col("_mean") - base_mean).alias("drift")))


def precision_metric(rows: DataFrame, granularity: str | None = None, start=None,
                     end=None) -> DataFrame:
    """Precision of predicted against actual class 1; NULL when nothing is predicted 1."""
    counted = bucketed(rows.where(F.col(PREDICTION).isNotNull() & F.col(ACTUAL).isNotNull()),
                       granularity, start, end)
    tp = F.count_if((F.col(PREDICTION) == 1) & (F.col(ACTUAL) == 1))
    fp = F.count_if((F.col(PREDICTION) == 1) & (F.col(ACTUAL) == 0))
    return counted.groupBy("event_timestamp").agg(
        F.try_divide(tp, tp + fp).cast("double").alias("precision"))


def metric_series(metric: str, rows: DataFrame, baseline: DataFrame | None, column: str,
                  granularity: str | None, start=None, end=None) -> DataFrame:
    """One named metric as (event_timestamp, value)."""
    kind = metric.upper()
    if kind == "COUNT":
        out = count_metric(rows, column, granularity, start, end)
    elif kind == "COUNT_NULL":
        out = count_null_metric(rows, column, granularity, start, end)
    elif kind in ("DRIFT", "DIFFERENCE_OF_MEANS"):
        out = drift_metric(rows, baseline, column, granularity, start, end)
    elif kind == "PRECISION":
        out = precision_metric(rows, granularity, start, end)
    else:
        raise ValueError(f"unknown metric {metric}")
    return out.select("event_timestamp", F.col(out.columns[1]).cast("double").alias("value"))


def compare_series(a: DataFrame, b: DataFrame) -> DataFrame:
    """Buckets present in both series, side by side."""
    return a.select("event_timestamp", F.col("value").alias("value_a")).join(
        b.select("event_timestamp", F.col("value").alias("value_b")), "event_timestamp")


NOTIFICATION_SCHEMA = StructType([StructField("notification", StringType()),
                                  StructField("created_at", TimestampNTZType())])


def check_drift_alert(drift: DataFrame, notifications_path: str,
                      threshold: float | None = None,
                      checked_at: dt.datetime | None = None,
                      check_id: str | int | None = None) -> DataFrame:
    """Append one 'ALERT' row when the drift series has a row (above the threshold).

    Each check writes its own ``check=<id>`` folder of the notification table, so at
    most one row is added per check and re-running a check replaces its own result.
    Returns the rows this check appended: none or one.
    """
    hits = drift if threshold is None else drift.where(F.abs("drift") > F.lit(threshold))
    spark = drift.sparkSession
    checked_at = checked_at or now_local()
    check_id = check_id if check_id is not None else checked_at.strftime("%Y%m%d%H%M%S%f")
    fired = not hits.isEmpty()
    rows = [Row(notification="ALERT", created_at=checked_at)] if fired else []
    appended = spark.createDataFrame(rows, NOTIFICATION_SCHEMA)
    # Writing even an empty frame creates the notification table when it is absent.
    appended.write.mode("overwrite").parquet(f"{notifications_path}/check={check_id}")
    return appended


def notifications(spark: SparkSession, notifications_path: str) -> DataFrame:
    """Every notification appended so far, newest first."""
    return (spark.read.parquet(notifications_path).select("notification", "created_at")
            .orderBy(F.col("created_at").desc()))


# -- jobs over the churn tables ------------------------------------------------------


def prepare_scored(spark: SparkSession, tables_dir: str, store_root: str,
                   versions: Sequence[str] = ("v1",)) -> dict[str, DataFrame]:
    """Load customers, train v1 (and v2 if asked) and score drifted and original rows.

    Returns one scored copy of the customers table per model version.
    """
    store = VersionedStore(spark, f"{store_root}/tables")
    registry = ModelRegistry(spark, f"{store_root}/models")
    customers = churn.customers_table(spark, tables_dir, store)
    trained = set(registry.versions(churn.MODEL_NAME))
    for version, kind in (("v1", "original"), ("v2", "retrain")):
        if version in versions and version not in trained:
            churn.train_classifier(registry, customers, kind, version)
    scored = {}
    for version in versions:
        name = f"customers_scored_{version}"
        if not store.exists(name):
            store.clone(customers, name, churn.CUSTOMERS)
            churn.write_back(store, registry, ("drifted", "original"), version, name)
        scored[version] = store.read(name)
    return scored


def _job_rows(spark, tables_dir, store_root, dataset_type="drifted"):
    scored = prepare_scored(spark, tables_dir, store_root)["v1"]
    return scored, monitored_rows(scored, dataset_type)


def monitor_count(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                  column: str = PREDICTION, granularity: str | None = "1 DAY", start=None,
                  end=None,
                  dataset_type: str | None = "drifted") -> DataFrame:
    """Non-NULL values of a monitored column per time bucket."""
    store_root = store_root or run_folder(spark, "monitor_count")
    _, rows = _job_rows(spark, tables_dir, store_root, dataset_type)
    return count_metric(rows, column, granularity, start, end)


def monitor_count_null(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       column: str = PREDICTION, granularity: str | None = "1 DAY",
                       start=None, end=None,
                       dataset_type: str | None = "drifted") -> DataFrame:
    """NULL values of a monitored column per time bucket."""
    store_root = store_root or run_folder(spark, "monitor_count_null")
    _, rows = _job_rows(spark, tables_dir, store_root, dataset_type)
    return count_null_metric(rows, column, granularity, start, end)


def monitor_drift(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                  column: str = PREDICTION, granularity: str | None = "1 DAY", start=None,
                  end=None,
                  dataset_type: str | None = "drifted") -> DataFrame:
    """Bucket mean minus baseline (original rows) mean of a monitored column."""
    store_root = store_root or run_folder(spark, "monitor_drift")
    scored, rows = _job_rows(spark, tables_dir, store_root, dataset_type)
    baseline = monitored_rows(scored, "original")
    return drift_metric(rows, baseline, column, granularity, start, end)


def monitor_precision(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      granularity: str | None = "1 DAY", start=None, end=None,
                      dataset_type: str | None = "drifted") -> DataFrame:
    """Precision of predicted churn per time bucket."""
    store_root = store_root or run_folder(spark, "monitor_precision")
    _, rows = _job_rows(spark, tables_dir, store_root, dataset_type)
    return precision_metric(rows, granularity, start, end)


def monitor_compare(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                    metric: str = "COUNT", column: str = PREDICTION,
                    granularity: str | None = "1 DAY", start=None, end=None) -> DataFrame:
    """The same metric for drifted rows scored by v1 and by v2, bucket by bucket."""
    store_root = store_root or run_folder(spark, "monitor_compare")
    scored = prepare_scored(spark, tables_dir, store_root, ("v1", "v2"))
    series = []
    for version in ("v1", "v2"):
        rows = monitored_rows(scored[version], "drifted")
        baseline = monitored_rows(scored[version], "original")
        series.append(metric_series(metric, rows, baseline, column, granularity, start, end))
    return compare_series(*series)


def drift_alert(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                threshold: float | None = None, start=None, end=None,
                checked_at: dt.datetime | None = None) -> DataFrame:
    """Monthly prediction drift check that appends one notification when it fires."""
    store_root = store_root or run_folder(spark, "drift_alert")
    scored, rows = _job_rows(spark, tables_dir, store_root)
    drift = drift_metric(rows, monitored_rows(scored, "original"), PREDICTION, "1 MONTH",
                         start, end)
    return check_drift_alert(drift, f"{store_root}/notifications", threshold, checked_at)


def schedule_drift_alert(spark: SparkSession, tables_dir: str, store_root: str,
                         threshold: float | None = None, interval: str = "60 minutes",
                         start=None, end=None):
    """Run the monthly drift check about hourly; returns the running streaming query.

    Each check reads the newest stored scores, so it follows a rescored table.
    """
    def check(epoch: int) -> None:
        scored, rows = _job_rows(spark, tables_dir, store_root)
        drift = drift_metric(rows, monitored_rows(scored, "original"), PREDICTION, "1 MONTH", start, end)
        check_drift_alert(drift, f"{store_root}/notifications", threshold, check_id=epoch)

    return every(spark, interval, check, f"{store_root}/checkpoints/drift_alert")
