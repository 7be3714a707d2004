"""What is sold together, and how much of every ingredient sales use up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.joins import DIMENSION_ROW_LIMIT, distinct_by, small_side
from curbside.sources.tables import TableSet

HEALTH_METRICS = "menu_item_health_metrics array<struct<ingredients: array<string>>>"


def item_pairs(detail: DataFrame) -> DataFrame:
    """Baskets, support, confidence and lift of every two items bought in one order.

    An order's distinct items are at most the menu. Orders with the same items are counted
    before their pairs are written out, so pairs grow with the kinds of basket.
    """
    baskets = (detail.where("menu_item_id is not null").groupBy("order_id")
               .agg(F.sort_array(F.collect_set("menu_item_id")).alias("items"))
               .groupBy("items").agg(F.count("*").alias("n")))
    per_item = (baskets.select(F.explode("items").alias("item"), "n")
                .groupBy("item").agg(F.sum("n").alias("holding")))
    pairs = (baskets.select("items", "n", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", "n", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.sum("n").alias("baskets")))
    a = per_item.select(F.col("item").alias("item_a"), F.col("holding").alias("with_a"))
    b = per_item.select(F.col("item").alias("item_b"), F.col("holding").alias("with_b"))
    everything = baskets.agg(F.sum("n")).scalar()
    return (pairs.join(a, "item_a").join(b, "item_b").withColumn("total", everything)
            .select("item_a", "item_b", "baskets",
                    (F.col("baskets") / F.col("total")).alias("support"),
                    (F.col("baskets") / F.col("with_a")).alias("confidence_a_to_b"),
                    (F.col("baskets") / F.col("with_b")).alias("confidence_b_to_a"),
                    (F.col("baskets") / F.col("with_a") / (F.col("with_b") / F.col("total")))
                    .alias("lift")))


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu items bought together, for bundles and menu placement."""
    return item_pairs(TableSet(spark, tables_dir)["order_detail"])


def item_ingredients(menu: DataFrame) -> DataFrame:
    """Each menu item's ingredients, every name once per item."""
    lists = F.from_json("menu_item_health_metrics_obj", HEALTH_METRICS)["menu_item_health_metrics"]
    return (menu.select("menu_item_id", F.explode(lists["ingredients"]).alias("names"))
            .select("menu_item_id", F.explode("names").alias("ingredient"))
            .where("ingredient is not null").distinct())


def portions_sold(detail: DataFrame, header: DataFrame, truck: DataFrame, menu: DataFrame) -> DataFrame:
    """Portions per week, country, city and ingredient.

    Units are summed per item first; ingredients multiply only those sums, not the lines.
    """
    headers = distinct_by(header.select("order_id", "truck_id", "order_ts"), "order_id")
    lines = distinct_by(detail.select("order_detail_id", "order_id", "menu_item_id", "quantity"), "order_id")
    cities = truck.select("truck_id", "country", F.col("primary_city").alias("city"))
    units = (lines.join(headers, "order_id").join(cities, "truck_id")
             .groupBy(F.date_trunc("week", "order_ts").cast("date").alias("week"), "country", "city",
                      "menu_item_id")
             .agg(F.sum("quantity").alias("units")))
    return (units.join(item_ingredients(menu), "menu_item_id")
            .groupBy("week", "country", "city", "ingredient").agg(F.sum("units").alias("portions")))


def ingredient_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portions of every ingredient sold per city and week, to plan purchases."""
    tables = TableSet(spark, tables_dir)
    return portions_sold(tables["order_detail"], tables["order_header"], tables["truck"], tables["menu"])


BEST = "customer_id long, rank int, menu_item_id long, millionths long"
#: Members whose scores a task holds at once.
MEMBERS_AT_ONCE = 1000


def best_unbought(batches: Iterator[pa.RecordBatch], similar: pa.Table, most: int) -> Iterator[pa.RecordBatch]:
    """The best items that each member of the batches (customer_id, items) has not bought.

    Similarities are whole millionths, so their sums are exact. Items are in order, so a
    stable sort leaves ties to the smaller one.
    """
    item, other, millionths = (similar.column(c).to_numpy() for c in ("item", "other", "millionths"))
    menu = np.union1d(item, other)
    table = np.zeros((len(menu), len(menu)))
    table[np.searchsorted(menu, item), np.searchsorted(menu, other)] = millionths
    for batch in batches:
        for start in range(0, batch.num_rows if len(menu) else 0, MEMBERS_AT_ONCE):
            part = batch.slice(start, MEMBERS_AT_ONCE)
            items = part.column("items")
            member = np.repeat(np.arange(part.num_rows), items.value_lengths().to_numpy(zero_copy_only=False))
            bought = items.flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(menu, bought), len(menu) - 1)
            known = menu[at] == bought
            owned = np.zeros((part.num_rows, len(menu)))
            owned[member[known], at[known]] = 1
            scores = np.where(owned > 0, 0, owned @ table)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
            found = np.take_along_axis(scores, best, axis=1)
            row, rank = np.nonzero(found > 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("customer_id").take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                 pa.array(menu[best[row, rank]], pa.int64()), pa.array(found[row, rank].astype("int64"))],
                names=["customer_id", "rank", "menu_item_id", "millionths"])


def best_by_joins(tastes: DataFrame, similar: DataFrame, most: int) -> DataFrame:
    """The same for menus whose similarities are too many for every task to hold."""
    scores = (tastes.select("customer_id", "items", F.explode("items").alias("item")).join(similar, "item")
              .where(~F.array_contains("items", F.col("other")))
              .groupBy("customer_id", "other").agg(F.sum("millionths").alias("score")).where("score > 0"))
    best = scores.groupBy("customer_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("other").alias("item")))), 1, most).alias("best"))
    return (best.select("customer_id", F.posexplode("best").alias("at", "x"))
            .select("customer_id", (F.col("at") + 1).alias("rank"), F.col("x.item").alias("menu_item_id"),
                    (-F.col("x.below")).alias("millionths")))


def recommended_items(detail: DataFrame, header: DataFrame, most: int = 10,
                      most_pairs: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Up to most items for every member that they never bought but similar buyers did.

    Two items are as similar as the share of members who bought both among those who
    bought either, to six decimals. Members with the same items are counted together before
    pairs are written out. Up to most_pairs similarities go to every task, which then scores
    its own members without writing out a row per member and item.
    """
    members = header.where("customer_id is not null").select("order_id", "customer_id").distinct()
    lines = detail.where("menu_item_id is not null").select("order_id", "menu_item_id").distinct()
    tastes = (members.join(lines, "order_id").groupBy("customer_id")
              .agg(F.sort_array(F.collect_set("menu_item_id")).alias("items")))
    kinds = tastes.groupBy("items").agg(F.count("*").alias("n"))
    pairs = (kinds.select("n", "items", F.explode("items").alias("item"))
             .select("n", "item", F.explode("items").alias("other"))
             .groupBy("item", "other").agg(F.sum("n").alias("both")))
    buyers = pairs.where("item = other").select("item", F.col("both").alias("n"))
    either = F.col("a.n") + F.col("b.n") - F.col("both")
    similar = (pairs.where("item <> other").join(buyers.alias("a"), "item")
               .join(buyers.select(F.col("item").alias("other"), "n").alias("b"), "other")
               .select("item", "other", F.floor((2_000_000 * F.col("both") + either) / (2 * either)).alias("millionths")))
    table = similar.limit(most_pairs + 1).toArrow()
    if table.num_rows <= most_pairs:
        best = tastes.mapInArrow(lambda batches: best_unbought(batches, table, most), BEST)
    else:
        best = best_by_joins(tastes, similar, most)
    return best.select("customer_id", "rank", "menu_item_id",
                       (F.col("millionths").cast("decimal(31,0)") / 1_000_000).cast("decimal(38,6)").alias("score"))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten menu items for every loyalty member, by what members with similar purchases bought."""
    t = TableSet(spark, tables_dir)
    return recommended_items(t["order_detail"], t["order_header"])
