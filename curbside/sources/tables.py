"""Access to the tables of one data folder, and the rule for dropping repeated rows.

Raw tables arrive as delivered: repeated rows, late rows and dirty values included.
Most jobs count an exact repeat once. Rows are de-duplicated on all their columns,
which Spark runs as a hash aggregate; where the data promises that rows equal in a key
are copies, the rows are first partitioned on that key, so the de-duplication reuses
the partitioning a following join or aggregation on the key needs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keys on which equal rows are exact copies of one another.
COPY_KEYS = {
    "order_header": "order_id",
    "order_detail": "order_id",
    "history_day": "postal_code",
    "country": "city_id",
}

# Tables whose first column never repeats, so they need no de-duplication.
UNIQUE_TABLES = {"franchise", "locations", "menu", "truck", "query_history"}


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at path, or None when nothing was written there yet.

    Any other failure is raised: a store that cannot be read is not an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableSet:
    """Reads ``<root>/<name>.parquet`` tables of one folder, lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def distinct(self, name: str) -> DataFrame:
        """The table with exact repeated rows counted once."""
        if name in UNIQUE_TABLES:
            return self[name]
        return distinct_rows(self[name], COPY_KEYS.get(name))


def distinct_rows(df: DataFrame, partition_key: str | None = None) -> DataFrame:
    """Drop exact repeats, partitioned on ``partition_key`` when one is given."""
    if partition_key is not None:
        df = df.repartition(partition_key)
    return df.dropDuplicates()
