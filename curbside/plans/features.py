"""Point-in-time features for order-level models.

* A *feature view* is a versioned table of feature values keyed by an entity's join
  keys and the time the values became known. ``truck_daily_sales`` is one: daily
  order counts and sales per truck, known from midnight after the day.
* A *dataset* enriches a labelled spine with the features that were known at each
  spine row's time (as-of join) plus untimed attributes (plain left join). It is
  stored as an immutable version together with the list of views it used, so the
  same features can be looked up again for scoring.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbside.operators.asof import asof_join
from curbside.operators.joins import small_side
from curbside.operators.metrics import regression_summary
from curbside.operators.registry import ModelRegistry
from curbside.operators.sampling import sample_n, split_by_key
from curbside.plans.shifts import location_profile
from curbside.sources.tables import TableSet
from curbside.session import run_folder


@dataclass(frozen=True)
class FeatureView:
    name: str
    version: int
    entity: str
    join_keys: tuple[str, ...]
    timestamp_col: str | None
    feature_cols: tuple[str, ...]
    description: str = ""
    refresh_freq: str | None = None
    path: str = ""


@dataclass
class FeatureStore:
    """Feature views and datasets stored below one folder."""
    spark: SparkSession
    root: str

    def view_path(self, name: str, version: int) -> str:
        return f"{self.root.rstrip('/')}/views/{name}/v{version}"

    def dataset_path(self, name: str, version: str) -> str:
        return f"{self.root.rstrip('/')}/datasets/{name}/{version}"

    def _write_meta(self, path: str, meta: dict) -> None:
        self.spark.createDataFrame([Row(meta=json.dumps(meta))]).write.mode(
            "errorifexists").json(f"{path}/_meta")

    def _read_meta(self, path: str) -> dict:
        return json.loads(self.spark.read.json(f"{path}/_meta").first().meta)

    def materialize(self, view: FeatureView, values: DataFrame) -> DataFrame:
        """Check (keys, timestamp) is unique, then store the view; versions never change."""
        keys = [*view.join_keys, *([view.timestamp_col] if view.timestamp_col else [])]
        # Computed once for the check and the write; released once stored.
        values = values.select(*keys, *view.feature_cols).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            repeated = values.groupBy(*keys).count().where(F.col("count") > 1)
            if not repeated.isEmpty():
                raise ValueError(f"feature view {view.name}: keys {keys} are not unique")
            path = self.view_path(view.name, view.version)
            values.write.mode("errorifexists").parquet(path)
        finally:
            values.unpersist()
        stored = FeatureView(**{**asdict(view), "path": path})
        self._write_meta(path, asdict(stored))
        return self.spark.read.parquet(path)

    def load_view(self, path: str) -> tuple[FeatureView, DataFrame]:
        meta = self._read_meta(path)
        meta["join_keys"] = tuple(meta["join_keys"])
        meta["feature_cols"] = tuple(meta["feature_cols"])
        return FeatureView(**meta), self.spark.read.parquet(path)

    def enrich(self, spine: DataFrame, spine_ts: str,
               views: Sequence[tuple[FeatureView, DataFrame]]) -> DataFrame:
        """Spine rows with each view's features as known at ``spine_ts``."""
        out = spine
        for view, values in views:
            if view.timestamp_col:
                out = asof_join(out, values, view.join_keys, spine_ts, view.timestamp_col,
                                view.feature_cols)
            else:
                out = _untimed_join(out, values, view)
        return out

    def generate_dataset(self, name: str, version: str, spine: DataFrame, spine_ts: str,
                         views: Sequence[tuple[FeatureView, DataFrame]],
                         label_cols: Sequence[str] = (),
                         exclude: Sequence[str] = ()) -> DataFrame:
        """Enrich the spine, drop excluded columns and store an immutable dataset."""
        path = self.dataset_path(name, version)
        data = self.enrich(spine, spine_ts, views).drop(*exclude)
        data.write.mode("errorifexists").parquet(f"{path}/data")
        self._write_meta(path, {"name": name, "version": version, "spine_timestamp": spine_ts,
                                "label_cols": list(label_cols), "exclude": list(exclude),
                                "views": [v.path for v, _ in views]})
        return self.spark.read.parquet(f"{path}/data")

    def retrieve(self, dataset_path: str, spine: DataFrame) -> DataFrame:
        """Look up, for a new spine, the same view versions a dataset was built from."""
        meta = self._read_meta(dataset_path)
        views = [self.load_view(p) for p in meta["views"]]
        return self.enrich(spine, meta["spine_timestamp"], views)


def _untimed_join(spine: DataFrame, values: DataFrame, view: FeatureView) -> DataFrame:
    """Left join of an untimed view; view keys are compared in the spine's key types."""
    renamed = values.select(*[F.col(k).cast(spine.schema[k].dataType).alias(f"_v_{k}")
                              for k in view.join_keys], *view.feature_cols)
    cond = F.lit(True)
    for k in view.join_keys:
        cond = cond & (F.col(k) == F.col(f"_v_{k}"))
    joined = spine.join(small_side(renamed), cond, "left")
    return joined.drop(*[f"_v_{k}" for k in view.join_keys])


TRUCK_DAILY_SALES = FeatureView(
    name="truck_daily_sales", version=1, entity="truck", join_keys=("truck_id",),
    timestamp_col="feature_ts", feature_cols=("daily_order_count", "daily_sales"),
    description="Orders and sales per truck and day, known from midnight after the day",
    refresh_freq="1 day")

LOCATION_PROFILE = FeatureView(
    name="location_profile", version=1, entity="location", join_keys=("location_id",),
    timestamp_col=None, feature_cols=("city_population",),
    description="Population of each parking location's city")


def truck_daily_values(header: DataFrame) -> DataFrame:
    """Distinct orders per truck and day, and their summed totals."""
    # Copies of an order share its truck and day, so one shuffle on (truck, day) serves
    # both the de-duplication and the daily sums, and splits a busy truck by day.
    orders = header.select("order_id", "truck_id", F.to_date("order_ts").alias("_day"),
                           "order_total")
    return (orders.repartition("truck_id", "_day")
            .dropDuplicates()
            .groupBy("truck_id", "_day")
            .agg(F.count(F.lit(1)).alias("daily_order_count"),
                 F.sum("order_total").alias("daily_sales"))
            .select("truck_id",
                    F.date_add("_day", 1).cast("timestamp_ntz").alias("feature_ts"),
                    "daily_order_count", "daily_sales"))


def order_spine(header: DataFrame) -> DataFrame:
    """Distinct orders with their label (order_total), time and entity keys."""
    return (header.select("order_id", "order_ts", "truck_id", "location_id", "order_total")
            .repartition("order_id").dropDuplicates())


def feature_view_materialize(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Compute and store the truck daily sales feature view, version 1."""
    store_root = store_root or run_folder(spark, "feature_view_materialize")
    store = FeatureStore(spark, store_root)
    return store.materialize(TRUCK_DAILY_SALES,
                             truck_daily_values(TableSet(spark, tables_dir)["order_header"]))


def _views(store: FeatureStore, tables: TableSet) -> list[tuple[FeatureView, DataFrame]]:
    """Materialize the truck and location views and load them back as stored."""
    store.materialize(TRUCK_DAILY_SALES, truck_daily_values(tables["order_header"]))
    profile = location_profile(tables["locations"], tables["country"]).select(
        "location_id", "city_population")
    store.materialize(LOCATION_PROFILE, profile)
    return [store.load_view(store.view_path(TRUCK_DAILY_SALES.name, 1)),
            store.load_view(store.view_path(LOCATION_PROFILE.name, 1))]


DATASET_NAME = "order_total_training"


def build_training_dataset(spark: SparkSession, tables_dir: str, store_root: str,
                           n: int | None = None, version: str = "v1",
                           exclude: Sequence[str] = ()) -> tuple[FeatureStore, DataFrame]:
    store = FeatureStore(spark, store_root)
    tables = TableSet(spark, tables_dir)
    views = _views(store, tables)
    spine = order_spine(tables["order_header"])
    if n is not None:
        spine = sample_n(spine, n, ["order_id"])
    data = store.generate_dataset(DATASET_NAME, version, spine, "order_ts", views,
                                  ["order_total"], exclude)
    return store, data


def training_dataset(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     n: int | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Build and store the versioned training set of orders with point-in-time features."""
    store_root = store_root or run_folder(spark, "training_dataset")
    return build_training_dataset(spark, tables_dir, store_root, n, exclude=exclude)[1]


def retrieve_features(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Features for an unlabelled spine of all orders, from the stored dataset's views."""
    store_root = store_root or run_folder(spark, "retrieve_features")
    store, _ = build_training_dataset(spark, tables_dir, store_root)
    spine = order_spine(TableSet(spark, tables_dir)["order_header"]).drop("order_total")
    return store.retrieve(store.dataset_path(DATASET_NAME, "v1"), spine)


def order_spine_sample(spark: SparkSession, tables_dir: str, n: int = 512,
                       seed: int = 42) -> DataFrame:
    """Exactly n distinct orders drawn reproducibly as a training spine."""
    return sample_n(order_spine(TableSet(spark, tables_dir)["order_header"]), n, ["order_id"], seed)


FOREST_MODEL = "order_total_forest"
FOREST_LABEL = "order_total"


def forest_features(columns: Sequence[str]) -> list[str]:
    return sorted(c for c in columns if c not in (FOREST_LABEL, "order_id", "order_ts"))


def train_forest(registry: ModelRegistry, data: DataFrame, seed: int = 42) -> dict:
    """Fit 20 trees of depth 3 on an 80/20 split keyed on order_id; store with metrics."""
    rows = data.dropna(how="any")
    features = forest_features(rows.columns)
    cast_sql = ", ".join(f"CAST({c} AS DOUBLE) AS _x_{c}" for c in features)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {cast_sql}, "
                       f"CAST({FOREST_LABEL} AS DOUBLE) AS _label FROM __THIS__"),
        VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol="_features"),
        RandomForestRegressor(featuresCol="_features", labelCol="_label",
                              predictionCol="prediction", numTrees=20, maxDepth=3, seed=seed),
    ])
    train, test = split_by_key(rows, ["order_id"], 0.2, seed)
    model = pipeline.fit(train)
    summary = regression_summary(model.transform(test), FOREST_LABEL, "prediction").first()
    metrics = {"train_rows": train.count(), "test_rows": summary.rows, "mse": summary.mse,
               "mape": summary.mape, "accuracy": summary.accuracy}
    metrics["model_version"] = registry.log_model(FOREST_MODEL, model, metrics)
    return metrics


def random_forest_train(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Train and store the order total random forest on the training dataset."""
    store_root = store_root or run_folder(spark, "random_forest_train")
    _, data = build_training_dataset(spark, tables_dir, f"{store_root}/features")
    m = train_forest(ModelRegistry(spark, f"{store_root}/models"), data)
    return spark.createDataFrame(
        [Row(model_version=m["model_version"], train_rows=m["train_rows"],
             test_rows=m["test_rows"], mse=m["mse"], mape=m["mape"], accuracy=m["accuracy"])],
        "model_version string, train_rows bigint, test_rows bigint, mse double, mape double, "
        "accuracy double")
