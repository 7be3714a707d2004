"""What trucks earn, for settling with the franchises that run them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.joins import small_side
from curbside.sources.tables import TableSet

MONEY = "decimal(38,4)"


def monthly_profit(detail: DataFrame, header: DataFrame, truck: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales less discounts and cost of goods per truck and month; detail and header without repeated rows.

    Lines are summed per order before they meet the headers, so an order's discount counts
    once. Both sides are dealt by order_id alone; only sums per truck and month are dealt
    again. Lines of items without a cost are costed at 0 and shown as uncosted_sales.
    """
    costs = (menu.where("menu_item_id is not null").groupBy("menu_item_id")
             .agg(F.min_by(F.struct("cost_of_goods_usd"), "menu_id").alias("known")))
    lines = detail.join(small_side(costs), "menu_item_id", "left")
    orders = lines.groupBy("order_id").agg(
        F.sum("price").alias("sales"),
        F.sum(F.col("quantity") * F.col("known.cost_of_goods_usd")).alias("cost"),
        F.sum(F.when(F.col("known").isNull(), F.col("price"))).alias("uncosted"))
    trucks = truck.select("truck_id", "franchise_id")
    sold = (header.select("order_id", "truck_id", F.trunc("order_ts", "month").alias("month"),
                          F.col("order_discount_amount").try_cast(MONEY).alias("discount"))
            .join(orders, "order_id").join(small_side(trucks), "truck_id"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)

    return (sold.groupBy("month", "truck_id", "franchise_id")
            .agg(F.count("*").alias("orders"), total("sales").alias("sales"), total("discount").alias("discounts"),
                 total("cost").alias("cost"), total("uncosted").alias("uncosted_sales"))
            .select("month", "truck_id", "franchise_id", "orders", "sales", "discounts", "cost",
                    (F.col("sales") - F.col("discounts") - F.col("cost")).cast(MONEY).alias("profit"), "uncosted_sales"))


def truck_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every truck's monthly profit."""
    t = TableSet(spark, tables_dir)
    return monthly_profit(t.distinct("order_detail"), t.distinct("order_header"), t["truck"], t["menu"])
