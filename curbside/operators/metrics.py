"""Evaluation metrics computed as one distributed aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_summary(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """rows, mse, rmse, mae, mape (a fraction over non-zero actuals) and accuracy.

    Pairs with a NULL on either side are skipped; every metric is NULL when no pair
    remains. accuracy = 100 * (1 - mape).
    """
    y = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    pairs = df.where(y.isNotNull() & p.isNotNull() & ~F.isnan(p)).select(y.alias("y"),
                                                                        p.alias("p"))
    err = F.col("y") - F.col("p")
    summary = pairs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("mape"))
    return summary.select(
        "rows", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape",
        (F.lit(100.0) * (F.lit(1.0) - F.col("mape"))).alias("accuracy"))


def classification_summary(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """rows, accuracy, precision and recall of a 0/1 prediction (positive class 1)."""
    y = F.col(actual).cast("int")
    p = F.col(predicted).cast("int")
    tp = F.count_if((p == 1) & (y == 1))
    fp = F.count_if((p == 1) & (y == 0))
    fn = F.count_if((p == 0) & (y == 1))
    correct = F.count_if(p == y)
    return df.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"),
        (correct / F.count(F.lit(1))).alias("accuracy"),
        F.try_divide(tp, tp + fp).cast("double").alias("precision"),
        F.try_divide(tp, tp + fn).cast("double").alias("recall"))
