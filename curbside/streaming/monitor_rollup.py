"""One-day aggregates of a prediction table, kept current as rows are added or rescored.

The prediction table changes by whole versions (each scoring run writes the next one), and
its change log is read as a stream. For each micro-batch the newest version is compared
with the one processed before: every day has a mark, the number of its rows and a sum of
their hashes, so equal rows all count, in whatever files they lie. Only days whose mark
differs are aggregated again and written over (dynamic partition overwrite).

A version never changes once it is in the log, so replays and restarts write the same
results. The per-minute refresh is the stream's processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.snapshots import LOG_SCHEMA, VersionedStore
from curbside.session import run_folder
from curbside.sources.tables import read_if_written

ROLLUP_COLUMNS = ["day", "row_count", "prediction_count", "prediction_null_count",
                  "actual_count", "prediction_sum", "actual_sum", "true_positives",
                  "false_positives"]


MARKS = "day date, n long, total decimal(38,0), epoch int"


def day_marks(rows: DataFrame) -> DataFrame:
    """Per day, a value that changes whenever one of its rows does: their number and the sum of their hashes."""
    each = F.xxhash64(*[c for c in rows.columns if c != "day"]).cast("decimal(20,0)")
    return rows.groupBy("day").agg(F.count("*").alias("n"), F.sum(each).cast("decimal(38,0)").alias("total"))


def daily_aggregates(rows: DataFrame, prediction: str, actual: str) -> DataFrame:
    p, a = F.col(prediction), F.col(actual)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(p).alias("prediction_count"),
        F.count_if(p.isNull()).alias("prediction_null_count"),
        F.count(a).alias("actual_count"),
        F.coalesce(F.sum(p), F.lit(0)).cast("bigint").alias("prediction_sum"),
        F.coalesce(F.sum(a), F.lit(0)).cast("bigint").alias("actual_sum"),
        F.count_if((p == 1) & (a == 1)).alias("true_positives"),
        F.count_if((p == 1) & (a == 0)).alias("false_positives"))


class DailyRollup:
    """Daily aggregates, below ``root``, of a table in a versioned store."""

    def __init__(self, store: VersionedStore, table: str, root: str,
                 timestamp: str = "transactiontimestamp", prediction: str = "predicted_churn",
                 actual: str = "exited", dataset_type: str | None = "drifted"):
        self.spark = store.spark
        self.store, self.table = store, table
        self.root = root.rstrip("/")
        self.timestamp, self.prediction, self.actual = timestamp, prediction, actual
        self.dataset_type = dataset_type

    def rollup(self) -> DataFrame:
        return (self.spark.read.parquet(f"{self.root}/rollup").where("row_count > 0")
                .select(*ROLLUP_COLUMNS).orderBy("day"))

    def rows(self, version: int) -> DataFrame:
        """The monitored rows of one version with their day; rows without a time belong to no day."""
        found = self.store.read(self.table, version)
        if self.dataset_type is not None:
            found = found.where(F.col("dataset_type") == self.dataset_type)
        return found.withColumn("day", F.to_date(self.timestamp)).where(F.col("day").isNotNull())

    def process_epoch(self, batch: DataFrame, epoch: int) -> None:
        newest = batch.agg(F.max("version")).first()[0]
        if newest is None:
            return
        rows = self.rows(newest)
        marks = f"{self.root}/marks"
        found = read_if_written(self.spark, marks, MARKS)
        last = None if found is None else found.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
        # A day without rows keeps a mark, so that each epoch has at least one.
        none = self.spark.createDataFrame([(dt.date(1, 1, 1), 0, None)], "day date, n long, total decimal(38,0)")
        day_marks(rows).union(none).write.mode("overwrite").parquet(f"{marks}/epoch={epoch}")
        now = self.spark.read.schema(MARKS).parquet(marks).where(F.col("epoch") == epoch)
        before = (now.limit(0) if last is None else found.where(F.col("epoch") == last)).select(
            "day", F.struct("n", "total").alias("old"))
        days = now.select("day", F.struct("n", "total").alias("new")).join(before, "day", "full").where(
            ~F.col("new").eqNullSafe(F.col("old"))).select("day")
        # Days that lost all their rows are written with a count of 0.
        counted = daily_aggregates(rows.join(days, "day", "left_semi"), self.prediction, self.actual)
        (days.join(counted, "day", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{self.root}/rollup"))

    def run(self, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        changes = reader.parquet(self.store.log_path).where(F.col("table_name") == self.table).select("version")
        return (changes.writeStream.foreachBatch(self.process_epoch)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def monitor_daily_rollup(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Daily monitoring aggregates of drifted rows, scored and then rescored.

    The customers table is loaded unscored, scored with v1 and rescored with v2; the
    three versions arrive one after another as changes of the table.
    """
    work_root = work_root or run_folder(spark, "monitor_daily_rollup")
    from curbside.operators.registry import ModelRegistry
    from curbside.plans import churn
    from curbside.plans.monitoring import prepare_scored

    prepare_scored(spark, tables_dir, work_root, ("v1", "v2"))
    store = VersionedStore(spark, f"{work_root}/tables")
    registry = ModelRegistry(spark, f"{work_root}/models")
    name = "customers_monitored"
    store.clone(store.read(churn.CUSTOMERS), name, churn.CUSTOMERS)
    churn.write_back(store, registry, ("drifted",), "v1", name)
    churn.write_back(store, registry, ("drifted",), "v2", name)
    roll = DailyRollup(store, name, f"{work_root}/rollup")
    query = roll.run(f"{work_root}/checkpoints/rollup", {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return roll.rollup()
