"""A model registry on plain storage: fitted pipelines stored by name and version.

Each version is an MLlib ``PipelineModel`` saved at ``<root>/<name>/<version>/model``
with its metrics beside it at ``.../metrics``; preprocessing stages are part of the
pipeline, so a loaded version scores exactly as it was evaluated. An index table
``<root>/_versions`` records versions in creation order; the default version is the
newest. Versions are never overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from curbside.functions.timefns import now_local
from curbside.sources.tables import read_if_written

INDEX_SCHEMA = StructType([
    StructField("model_name", StringType()),
    StructField("version", StringType()),
    StructField("seq", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("metrics", StringType()),
])


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.index_path = f"{self.root}/_versions"

    def index(self) -> DataFrame:
        found = read_if_written(self.spark, self.index_path, INDEX_SCHEMA)
        return self.spark.createDataFrame([], INDEX_SCHEMA) if found is None else found

    def versions(self, name: str) -> list[str]:
        rows = (self.index().where(F.col("model_name") == name).orderBy("seq")
                .select("version").collect())
        return [r.version for r in rows]

    def default_version(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise KeyError(f"model {name} has no versions")
        return versions[-1]

    def next_version(self, name: str) -> str:
        return f"v{len(self.versions(name)) + 1}"

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def log_model(self, name: str, model: PipelineModel, metrics: Mapping[str, float],
                  version: str | None = None) -> str:
        """Store a fitted pipeline and its metrics as a new version; returns the version."""
        existing = self.versions(name)
        version = version or f"v{len(existing) + 1}"
        if version in existing:
            raise FileExistsError(f"model {name} version {version} already exists")
        model.write().save(f"{self.path(name, version)}/model")
        text = json.dumps({k: (None if v is None else float(v)) for k, v in metrics.items()})
        self.spark.createDataFrame([Row(metrics=text)]).write.mode("errorifexists").json(
            f"{self.path(name, version)}/metrics")
        row = Row(model_name=name, version=version, seq=len(existing) + 1,
                  created_at=now_local(), metrics=text)
        self.spark.createDataFrame([row], INDEX_SCHEMA).write.mode("append").parquet(
            self.index_path)
        return version

    def load(self, name: str, version: str | None = None) -> tuple[str, PipelineModel]:
        """``(version, model)``; the newest version when none is named."""
        version = version or self.default_version(name)
        if version not in self.versions(name):
            raise KeyError(f"model {name} has no version {version}")
        return version, PipelineModel.load(f"{self.path(name, version)}/model")

    def metrics(self, name: str, version: str) -> dict:
        row = self.spark.read.json(f"{self.path(name, version)}/metrics").first()
        return json.loads(row.metrics)
