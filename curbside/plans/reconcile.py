"""Agreement of order headers with their lines and with their own totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.joins import distinct_by
from curbside.session import run_folder
from curbside.sources.tables import TableSet

AMOUNT = "decimal(38,4)"


def _amount(text: str) -> Column:
    """A number held as text; anything else counts 0."""
    return F.coalesce(F.col(text).try_cast(AMOUNT), F.lit(0).cast(AMOUNT))


def reconciled(header: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per order of either table with its amounts and the first disagreement.

    Both sides are dealt by order once; dropping copies, summing and joining reuse that.
    """
    lines = (distinct_by(detail.select("order_detail_id", "order_id", "price"), "order_id")
             .groupBy("order_id").agg(F.sum("price").alias("lines_amount"), F.lit(True).alias("has_lines")))
    expected = F.col("order_amount") + _amount("order_tax_amount") - _amount("order_discount_amount")
    headers = (distinct_by(header.select("order_id", "order_amount", "order_tax_amount", "order_discount_amount",
                                         "order_total"), "order_id")
               .select("order_id", "order_amount", expected.alias("expected_total"), "order_total",
                       F.lit(True).alias("has_header")))
    status = (F.when(F.col("has_header").isNull(), "missing_header")
              .when(F.col("has_lines").isNull(), "missing_lines")
              .when(~F.col("lines_amount").eqNullSafe(F.col("order_amount")), "amount_differs")
              .when(~F.col("expected_total").eqNullSafe(F.col("order_total")), "total_differs")
              .otherwise("ok"))
    amounts = ["lines_amount", "order_amount", "expected_total", "order_total"]
    return lines.join(headers, "order_id", "full").select(
        "order_id", *[F.col(c).cast(AMOUNT).alias(c) for c in amounts], status.alias("status"))


def order_reconciliation(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Check every order and write those that disagree to the table ``quarantine`` of the store."""
    store_root = store_root or run_folder(spark, "order_reconciliation")
    tables = TableSet(spark, tables_dir)
    reconciled(tables["order_header"], tables["order_detail"]).write.parquet(f"{store_root}/checked")
    checked = spark.read.parquet(f"{store_root}/checked")
    checked.where("status != 'ok'").write.parquet(f"{store_root}/quarantine")
    return checked
