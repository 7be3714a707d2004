"""Connected components of very large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.words import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, label (the smallest node it can reach).

    links: a and b, long. Each round every node takes the smallest label of its
    neighbours, then the label of its label, so long chains shorten by half. All steps are
    joins and minima, which are summed up before they are shuffled; nothing is collected.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "graph-links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("label")), "graph-labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        targets = labels.select(F.col("node").alias("at"), F.col("label").alias("further"))
        moved = stored(lower.join(targets, lower["label"] == targets["at"]).select(
            "node", "old", F.least("label", "further").alias("label")), "graph-labels")
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """labels (node, label) after further links between its nodes: the smallest label each can reach now.

    Only links between different labels count, so the graph to search shrinks with every call.
    """
    ends = links.join(labels.select(F.col("node").alias("a"), F.col("label").alias("label_a")), "a").join(
        labels.select(F.col("node").alias("b"), F.col("label").alias("label_b")), "b")
    joined = components(ends.where("label_a != label_b").select(
        F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b")).distinct())
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("lowest"))
    return stored(labels.join(joined, "label", "left").select("node", F.coalesce("lowest", "label").alias("label")), "graph-labels")
