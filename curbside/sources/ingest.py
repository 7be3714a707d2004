"""Typed loading of raw inputs, and CSV reading with inferred types.

``load_raw`` turns delivered files into typed tables with the declared schemas:

* every input's columns are checked against its declared names and order before
  anything is written, so a missing or extra column fails the whole load;
* values are converted by checked casts (and JSON parsing for the semi-structured
  column), so a value the declared type cannot hold fails the job in any SQL mode;
* each run writes its new files as one load folder per table, and the load becomes
  visible only when the run appends its files to the load ledger, after every table
  has been written; a failed run leaves nothing visible;
* files already in the ledger are skipped, so a rerun loads no file twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from curbside.sources.listing import list_files
from curbside.sources.schemas import RAW_SCHEMAS, text_schema
from curbside.session import run_folder
from curbside.sources.tables import read_if_written

LEDGER_SCHEMA = StructType([StructField("table_name", StringType()),
                            StructField("file", StringType()),
                            StructField("load_id", StringType()),
                            StructField("rows", LongType())])


class SchemaMismatch(ValueError):
    """An input's columns differ from the declared ones."""


def read_delivered(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    """Read one input as delivered; CSV is headerless and read with the declared schema."""
    if fmt == "csv":
        return (spark.read.schema(text_schema(RAW_SCHEMAS[table]))
                .options(header=False, mode="FAILFAST", escape='"', quote='"')
                .csv(path))
    return spark.read.format(fmt).load(path)


def check_columns(df: DataFrame, table: str) -> None:
    declared = [f.name for f in RAW_SCHEMAS[table].fields]
    found = [c.lower() for c in df.columns]
    if found != declared:
        missing = [c for c in declared if c not in found]
        extra = [c for c in found if c not in declared]
        raise SchemaMismatch(f"{table}: columns {found} differ from declared {declared} "
                             f"(missing {missing}, extra {extra})")


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast every column to its declared type; JSON text becomes a variant value."""
    cols = []
    for source, field in zip(df.columns, RAW_SCHEMAS[table].fields):
        c = F.col(source)
        if isinstance(field.dataType, VariantType):
            cols.append(F.parse_json(c.cast("string")).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(c.alias(field.name))
        else:
            # Fails the job on a value the type cannot hold, whatever the ANSI setting.
            converted = c.try_cast(field.dataType)
            message = f"{table}.{field.name}: a value does not fit {field.dataType.simpleString()}"
            cols.append(F.when(c.isNotNull() & converted.isNull(), F.raise_error(F.lit(message)))
                        .otherwise(converted).alias(field.name))
    return df.select(*cols)


class RawLoad:
    """Typed raw tables below ``root`` with a ledger of the loaded files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_ledger"

    def ledger(self) -> DataFrame:
        found = read_if_written(self.spark, self.ledger_path, LEDGER_SCHEMA)
        return self.spark.createDataFrame([], LEDGER_SCHEMA) if found is None else found

    def table(self, name: str) -> DataFrame:
        """The committed rows of one loaded table."""
        loads = sorted({r.load_id for r in self.ledger().where(F.col("table_name") == name)
                        .select("load_id").collect()})
        if not loads:
            raise KeyError(f"table {name} has not been loaded")
        return self.spark.read.parquet(*[f"{self.root}/{name}/load={i}" for i in loads])

    def new_files(self, table: str, path: str) -> list[str]:
        """The input's files that no load has taken yet; past ones are only joined."""
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select(F.col("path").alias("file")))
        past = self.ledger().where(F.col("table_name") == table).select("file")
        return sorted(r.file for r in found.join(past, "file", "left_anti").collect())

    def load(self, inputs: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
        """Load the new files of every input; returns rows read and loaded per table."""
        delivered = {t: read_delivered(self.spark, p, t, fmt) for t, p in inputs.items()}
        for table, df in delivered.items():
            check_columns(df, table)
        load_id = uuid.uuid4().hex[:12]
        entries = []
        for table, df in delivered.items():
            new_files = self.new_files(table, inputs[table])
            if not new_files:
                continue
            fresh = read_delivered(self.spark, new_files, table, fmt)
            target = f"{self.root}/{table}/load={load_id}"
            typed(fresh, table).write.mode("errorifexists").parquet(target)
            rows = self.spark.read.parquet(target).count()
            entries += [Row(table_name=table, file=f, load_id=load_id,
                            rows=rows if i == 0 else 0) for i, f in enumerate(new_files)]
        if entries:
            # The commit point: only ledgered loads are visible.
            self.spark.createDataFrame(entries, LEDGER_SCHEMA).write.mode("append").parquet(
                self.ledger_path)
        report = [Row(table_name=t, rows_read=df.count(), rows_loaded=self.table(t).count())
                  for t, df in delivered.items()]
        return self.spark.createDataFrame(
            report, "table_name string, rows_read bigint, rows_loaded bigint")


def raw_load(spark: SparkSession, tables_dir: str, target_root: str | None = None,
             fmt: str = "parquet") -> DataFrame:
    """Load the eight raw point-of-sale and loyalty inputs of a folder into typed tables."""
    target_root = target_root or run_folder(spark, "raw_load")
    ext = {"parquet": "parquet", "csv": "csv"}[fmt]
    inputs = {t: f"{tables_dir.rstrip('/')}/{t}.{ext}" for t in RAW_SCHEMAS}
    return RawLoad(spark, target_root).load(inputs, fmt)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header and inferred types; column names lose quotes and case."""
    df = spark.read.options(header=True, inferSchema=True, quote='"', escape='"').csv(path)
    names = [c.strip().strip('"').strip("'").lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the files under a folder with path, size and last modification time."""
    return list_files(spark, tables_dir)
