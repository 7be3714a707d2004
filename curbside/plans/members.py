"""Loyalty members: how many come back, and which brand each of them likes best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.update import insert_partial, update_from
from curbside.session import run_folder
from curbside.sources.tables import TableSet


def retention(header: DataFrame) -> DataFrame:
    """Per month of first order, the members who order again in each later month.

    A member's months are few, so they are gathered per member in one shuffle; what
    follows works on one row per cohort and month.
    """
    members = (header.where("customer_id is not null").groupBy("customer_id")
               .agg(F.collect_set(F.trunc("order_ts", "month")).alias("months")))
    active = (members.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active_members")))
    cohorts = active.where("month = cohort_month").select(
        "cohort_month", F.col("active_members").alias("cohort_size"))
    latest = active.agg(F.max("month")).scalar()
    every = cohorts.withColumn("latest", latest).select(
        "cohort_month", "cohort_size",
        F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    found = F.coalesce("active_members", F.lit(0))
    return every.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", found.alias("active_members"), (found / F.col("cohort_size")).alias("retention"))


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new members that orders again, month by month."""
    return retention(TableSet(spark, tables_dir)["order_header"])


def favourite_brands(header: DataFrame, truck: DataFrame, menu: DataFrame) -> DataFrame:
    """The brand on which each customer spent most; of equal ones the first in code point order."""
    orders = (header.where("customer_id is not null")
              .select("order_id", "customer_id", "truck_id", "order_total").dropDuplicates())
    brands = truck.select("truck_id", "menu_type_id").join(
        menu.select("menu_type_id", "truck_brand_name").distinct(), "menu_type_id")
    spent = (orders.join(brands, "truck_id").groupBy("customer_id", "truck_brand_name")
             .agg(F.sum("order_total").alias("total")))
    best = F.min(F.struct((-F.col("total")).alias("rank"), "truck_brand_name"))
    return spent.groupBy("customer_id").agg(best["truck_brand_name"].alias("favourite_brand"))


def loyalty_favourites_update(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The loyalty table with favourite brands taken from orders.

    Customers known only from orders are appended with their id and brand alone.
    """
    store_root = store_root or run_folder(spark, "loyalty_favourites")
    tables = TableSet(spark, tables_dir)
    loyalty = tables["customer_loyalty"]
    favourite_brands(tables["order_header"], tables["truck"], tables["menu"]).write.parquet(
        f"{store_root}/favourites")
    favourites = spark.read.parquet(f"{store_root}/favourites")
    path = f"{store_root}/customer_loyalty"
    update_from(loyalty, favourites, ["customer_id"], ["favourite_brand"]).write.parquet(path)
    insert_partial(favourites.join(loyalty, "customer_id", "left_anti"), loyalty.schema, path)
    return spark.read.schema(loyalty.schema).parquet(path)
