"""Measure a table's quality again whenever new rows land, or on a timer.

Rows land as files, which a Structured Streaming query reads. Each batch adds to the
metrics' values, which are stored with the batch's number and, with their measurement
time, in the quality history that scheduled runs share. All writes replace the batch's own
results, so replays and restarts from the checkpoint change nothing and lose nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbside.plans.quality import METRICS, Suite, evaluate, loyalty_suite, quality_suite, read_history, record
from curbside.session import run_folder
from curbside.sources.schemas import RAW_SCHEMAS
from curbside.sources.tables import TableSet, read_if_written
from curbside.streaming.orders_refresh import has_glob, table_files
from curbside.streaming.schedule import every

# Parts that the values seen so far are dealt to, by hash.
SEEN_PARTS = 1024
SEEN = "value string, column_name string, part int, epoch int"
TOTALS = "metric string, column_name string, value long, epoch int"


class QualityWatch:
    """The metrics of a growing table, kept below ``root`` and measured after every batch.

    Values follow from those before and the added rows. For repeated values, the distinct
    values seen so far are kept in parts, and a batch reads only the parts of its own. Only
    a suite with a metric that cannot be continued keeps the rows and reads them all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, suite: Suite,
                 history_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.suite = suite
        self.history_path = history_path or f"{self.root}/history"
        self.whole = any(METRICS[m].merge is None for m, _ in suite.bindings)

    def history(self) -> DataFrame:
        return read_history(self.spark, self.history_path)

    def _before(self, name: str, schema: str, epoch: int) -> DataFrame:
        found = read_if_written(self.spark, f"{self.root}/{name}", schema)
        return (self.spark.createDataFrame([], schema) if found is None else found).where(F.col("epoch") < epoch)

    def latest(self) -> DataFrame:
        """The newest evaluation: one row per binding."""
        totals = self.spark.read.schema(TOTALS).parquet(f"{self.root}/totals")
        return totals.where(F.col("epoch") == totals.select(F.max("epoch")).scalar()).select(
            F.lit(self.suite.table_name).alias("table_name"), "metric", "column_name", "value")

    def _new_values(self, batch: DataFrame, columns: list[str], epoch: int) -> DataFrame:
        """How many values of each column no earlier batch had; they are added to those seen."""
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
        values = batch.select(pairs.alias("v")).select("v.value", "v.column_name").where("value is not null").distinct().withColumn(
            "part", F.pmod(F.hash("value"), F.lit(SEEN_PARTS)))
        parts = [r.part for r in values.select("part").distinct().collect()]
        seen = self._before("seen", SEEN, epoch).where(F.col("part").isin(parts)).drop("epoch")
        (values.join(seen, values.columns, "left_anti").withColumn("epoch", F.lit(epoch)).hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("column_name", "part", "epoch").parquet(f"{self.root}/seen"))
        written = self.spark.read.schema(SEEN).parquet(f"{self.root}/seen").where(F.col("epoch") == epoch)
        return written.groupBy("column_name").agg(F.count("*").alias("fresh"))

    def process_epoch(self, batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        if self.whole:
            batch.write.mode("overwrite").parquet(f"{self.root}/received/epoch={epoch}")
            now = evaluate(self.spark.read.schema(self.schema).parquet(f"{self.root}/received"), self.suite)
        else:
            repeats = [b for b in self.suite.bindings if METRICS[b[0]].merge == "repeats"]
            # Of the added values, all but those that appear for the first time repeat one.
            counted = Suite(self.suite.table_name, [b for b in self.suite.bindings if METRICS[b[0]].merge == "sum"])
            added = evaluate(batch, counted).select("metric", "column_name", "value") if counted.bindings else None
            if repeats:
                sizes = batch.agg(*[F.count(c).alias(c) for _, c in repeats]).select(F.explode(F.array(*[
                    F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column_name"), F.col(c).alias("n")) for m, c in repeats])).alias("s")).select("s.*")
                more = sizes.join(self._new_values(batch, [c for _, c in repeats], epoch), "column_name", "left").select(
                    "metric", "column_name", (F.col("n") - F.coalesce("fresh", F.lit(0))).alias("value"))
                added = more if added is None else added.union(more)
            before = self._before("totals", TOTALS, epoch)
            last = before.agg(F.max("epoch")).first()[0]
            earlier = before.where(F.col("epoch") == F.lit(last)).select("metric", "column_name", "value")
            now = added.union(earlier).groupBy("metric", "column_name").agg(F.sum("value").alias("value"))
        now.select("metric", "column_name", "value").write.mode("overwrite").parquet(f"{self.root}/totals/epoch={epoch}")
        record(self.latest(), self.history_path, run=f"{uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex}-{epoch}")

    def run(self, landing: str, checkpoint: str, trigger: dict | None = None,
            max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(self.schema)
        if has_glob(landing):
            reader = reader.option("basePath", landing.rsplit("/", 1)[0])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(landing).writeStream.foreachBatch(self.process_epoch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"availableNow": True})).start())
        return query


def quality_on_change(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                      history_path: str | None = None) -> DataFrame:
    """Evaluate the loyalty suite after every landed batch; return the final evaluation.

    With ``history_path`` each evaluation is also added to that quality history.
    """
    work_root = work_root or run_folder(spark, "quality_on_change")
    watch = QualityWatch(spark, f"{work_root}/quality", RAW_SCHEMAS["customer_loyalty"],
                         loyalty_suite(), history_path)
    query = watch.run(table_files(tables_dir, "customer_loyalty"),
                      f"{work_root}/checkpoints/quality")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return watch.latest()


def schedule_quality_suite(spark: SparkSession, tables_dir: str, history_path: str, checkpoint: str,
                           interval: str = "60 minutes") -> StreamingQuery:
    """Evaluate the loyalty suite about hourly into the quality history; returns the running query."""
    def check(epoch: int) -> None:
        record(evaluate(TableSet(spark, tables_dir)["customer_loyalty"], loyalty_suite()), history_path,
               run=f"{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex}-{epoch}")

    return every(spark, interval, check, checkpoint)


def quality_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """All stored measurements, newest first, after one run of the suite and one that follows the landed rows."""
    history_path = history_path or run_folder(spark, "quality_history")
    quality_suite(spark, tables_dir, history_path)
    quality_on_change(spark, tables_dir, history_path=history_path)
    return read_history(spark, history_path)
