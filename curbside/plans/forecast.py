"""Shift sales forecast: an ordinary least-squares model on shift sales features.

Label ``shift_sales``; features ``city_population``, the location's expanding prior
average (NULL read as 0) and ``shift_am`` (1 for AM). The feature projection is the
first stage of the stored pipeline, so training, evaluation and scoring all apply the
same preprocessing. The model is fitted with MLlib's distributed normal-equation
solver: executors aggregate the Gram matrix, the driver only solves a 4x4 system.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbside.operators.metrics import regression_summary
from curbside.operators.registry import ModelRegistry
from curbside.plans.shifts import shift_sales_table, with_prior_average
from curbside.sources.tables import TableSet
from curbside.session import run_folder

MODEL_NAME = "shift_sales_forecast"
FEATURES = ["city_population", "avg_location_shift_sales", "shift_am"]
LABEL = "shift_sales"
PREDICTION = "forecasted_shift_sales"

FEATURE_SQL = (
    "SELECT *, CAST(city_population AS DOUBLE) AS _f_population, "
    "COALESCE(avg_location_shift_sales, 0D) AS _f_prior, "
    "CASE WHEN shift = 'AM' THEN 1D ELSE 0D END AS _f_am FROM __THIS__")
OUTPUT_SQL = (
    "SELECT * EXCEPT (_f_population, _f_prior, _f_am, _features, _raw_forecast), "
    f"CASE WHEN city_population IS NULL THEN CAST(NULL AS DOUBLE) ELSE _raw_forecast END "
    f"AS {PREDICTION} FROM __THIS__")


def forecast_pipeline() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=FEATURE_SQL),
        VectorAssembler(inputCols=["_f_population", "_f_prior", "_f_am"],
                        outputCol="_features", handleInvalid="keep"),
        LinearRegression(featuresCol="_features", labelCol=LABEL, predictionCol="_raw_forecast",
                         solver="normal", regParam=0.0, elasticNetParam=0.0,
                         fitIntercept=True, standardization=False),
        SQLTransformer(statement=OUTPUT_SQL),
    ])


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """Fit on rows with a label and a known city population."""
    usable = rows.where(F.col(LABEL).isNotNull() & F.col("city_population").isNotNull())
    return forecast_pipeline().fit(usable)


@dataclass
class TrainResult:
    version: str
    train_rows: int
    test_rows: int
    test_predictions: DataFrame
    metrics: dict


def train_and_store(registry: ModelRegistry, shifts_with_avg: DataFrame) -> TrainResult:
    """Hold out the last year, evaluate, refit on all history and store a new version.

    The shift table is bounded by locations x days x 2 whatever the order volume and is
    read by several jobs here (cut date, two fits, evaluation, counts), so it is stored.
    """
    spark = shifts_with_avg.sparkSession
    path = run_folder(spark, "shift_history")
    shifts_with_avg.where(F.col(LABEL).isNotNull()).write.parquet(path)
    history = spark.read.parquet(path)
    last = history.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=365)
    train = history.where(F.col("date") < F.lit(cut))
    test = history.where(F.col("date") >= F.lit(cut))
    model = fit_forecast(train)
    predictions = model.transform(test)
    summary = regression_summary(predictions, LABEL, PREDICTION).first()
    train_rows = train.where(F.col("city_population").isNotNull()).count()
    metrics = {"rmse": summary.rmse, "mae": summary.mae, "mape": summary.mape,
               "train_rows": train_rows, "test_rows": summary.rows}
    final = fit_forecast(history)
    version = registry.log_model(MODEL_NAME, final, metrics)
    return TrainResult(version, train_rows, summary.rows, predictions, metrics)


def _shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_prior_average(shift_sales_table(TableSet(spark, tables_dir)))


def shift_forecast_train(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Train, evaluate on the last year, refit on all history, store the version."""
    registry_root = registry_root or run_folder(spark, "shift_forecast_train")
    result = train_and_store(ModelRegistry(spark, registry_root), _shifts(spark, tables_dir))
    m = result.metrics
    return spark.createDataFrame(
        [Row(model_version=result.version, train_rows=result.train_rows,
             test_rows=result.test_rows, rmse=m["rmse"], mae=m["mae"], mape=m["mape"])],
        "model_version string, train_rows bigint, test_rows bigint, rmse double, "
        "mae double, mape double")


def _ensure_model(spark: SparkSession, tables_dir: str, registry: ModelRegistry) -> None:
    if not registry.versions(MODEL_NAME):
        train_and_store(registry, _shifts(spark, tables_dir))


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = model.stages[2]
    return list(zip(FEATURES, [float(w) for w in lr.coefficients]))


def feature_weights(spark: SparkSession, tables_dir: str, registry_root: str | None = None,
                    version: str | None = None) -> DataFrame:
    """The stored model's coefficients, largest absolute weight first."""
    registry_root = registry_root or run_folder(spark, "feature_weights")
    registry = ModelRegistry(spark, registry_root)
    _ensure_model(spark, tables_dir, registry)
    _, model = registry.load(MODEL_NAME, version)
    ranked = sorted(coefficients(model), key=lambda fw: (-abs(fw[1]), fw[0]))
    return spark.createDataFrame(
        [Row(feature=f, weight=w, rank=i + 1) for i, (f, w) in enumerate(ranked)],
        "feature string, weight double, rank int")


def score(registry: ModelRegistry, rows: DataFrame, version: str | None = None, name: str = MODEL_NAME) -> DataFrame:
    """Score rows with a stored version (the newest by default); unknown names and versions raise."""
    used, model = registry.load(name, version)
    return model.transform(rows).withColumn("model_version", F.lit(used))


def score_with_version(spark: SparkSession, tables_dir: str, registry_root: str | None = None,
                       version: str | None = None, name: str = MODEL_NAME) -> DataFrame:
    """Forecast every shift row, history and future, with a stored model, by name and version."""
    registry_root = registry_root or run_folder(spark, "score_with_version")
    registry = ModelRegistry(spark, registry_root)
    _ensure_model(spark, tables_dir, registry)
    scored = score(registry, _shifts(spark, tables_dir), version, name)
    return scored.select("location_id", "date", "shift", "model_version", PREDICTION)


def next_forecast(registry: ModelRegistry, shifts_with_avg: DataFrame, city: str, shift: str,
                  version: str | None = None) -> DataFrame:
    """Forecasts for one city and shift on the first date without sales.

    The prior averages are computed over all rows before this filter, so a future
    row carries the mean of the location's whole history.
    """
    first_open = (shifts_with_avg.where(F.col(LABEL).isNull())
                  .select(F.min("date")).scalar())
    rows = shifts_with_avg.where((F.col("city") == city) & (F.col("shift") == shift)
                                 & (F.col("date") == first_open))
    return score(registry, rows, version).select("location_id", "location_name", "date",
                                                 PREDICTION)


def next_shift_forecast(spark: SparkSession, tables_dir: str, registry_root: str | None = None,
                        city: str = "Vancouver", shift: str = "AM",
                        version: str | None = None) -> DataFrame:
    """Each location's forecast sales for one city and shift on the next open date."""
    registry_root = registry_root or run_folder(spark, "next_shift_forecast")
    registry = ModelRegistry(spark, registry_root)
    _ensure_model(spark, tables_dir, registry)
    return next_forecast(registry, _shifts(spark, tables_dir), city, shift, version)


def regression_metrics(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Error metrics of the hold-out year's forecasts of a fresh training run."""
    registry_root = registry_root or run_folder(spark, "regression_metrics")
    result = train_and_store(ModelRegistry(spark, registry_root), _shifts(spark, tables_dir))
    return regression_summary(result.test_predictions, LABEL, PREDICTION)
