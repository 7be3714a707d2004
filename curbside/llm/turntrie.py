"""The tree of all beginnings that conversations share, found by peeling turns off their ends.

Every distinct sequence of first turns is a node; a conversation passes through one node per
turn and ends at its last. Work starts at the greatest depth: conversations that end there
meet the nodes that are left over from further down, equal ones merge into one node, and each
node then loses its last turn and moves one level up. Counts of a whole subtree travel along
with what is left of it, so nodes are found and summed up in the same pass, and what many
conversations share is handled once.

A sequence is known by two 64-bit sums (exclusive or) of hashes of its turns and their
positions, so taking a turn off is looking up the sum before it. Where nothing else shares a
conversation's turns from some depth on, that end is one chain: it is counted at once, and
peeling starts above it. A single very long conversation so adds no further levels.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.words import shared_folder, stored

#: Ids that are joined into one text before a group's texts are hashed in turn.
IDS_PER_TEXT = 1 << 16

_LEVEL = ("depth int, node struct<a: bigint, b: bigint>, parent struct<a: bigint, b: bigint>, conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_bytes bigint, path array<struct<depth: int, a: bigint, b: bigint, total: bigint>>")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and path: for every depth from 0 on, the sums that stand for the first turns, and their bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    marks = turns.select("conv_id", "turn", F.octet_length(text).cast("long").alias("size"),
                         *[F.xxhash64(F.lit(seed), role, text).alias(f"mark_{seed}") for seed in ("a", "b")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "mark_a", "mark_b")
    placed = marks.withColumn("depth", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = placed.select("conv_id", "depth", *[F.bit_xor(F.xxhash64("depth", f"mark_{c}")).over(so_far).alias(c) for c in ("a", "b")],
                          F.sum("size").over(so_far).alias("total"))
    found = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "total"))).alias("path"))
    if conversations is not None:
        found = conversations.select("conv_id").distinct().join(found, "conv_id", "full")
    root = F.array(F.struct(F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "total")]))
    return found.select("conv_id", F.concat(root, F.coalesce("path", F.slice(root, 1, 0))).alias("path"))


def _sequences(paths: DataFrame) -> DataFrame:
    """Every distinct whole conversation: node, path, conv_id, n_convs, and top, the depth from which nothing else shares its path."""
    whole = paths.withColumn("last", F.element_at("path", -1)).groupBy(F.struct("last.a", "last.b").alias("node")).agg(
        F.min(F.struct("conv_id", "path")).alias("first"), F.count("*").alias("n_convs"))
    whole = stored(whole.select("node", "first.conv_id", "n_convs", "first.path", (F.size("first.path") - 1).alias("depth")), "trie-sequences")
    # looking at depths 1, 2, 4, ... keeps this small; peeling starts at most at twice the depth where it must
    probes = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda p: p <= F.col("depth"))
    probed = whole.select("node", F.explode(F.transform(probes, lambda p: F.get("path", p))).alias("at"))
    alone = probed.groupBy("at.depth", "at.a", "at.b").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    tops = alone.groupBy("node").agg(F.min("depth").alias("top"))
    return stored(whole.join(tops, "node", "left").withColumn("top", F.coalesce("top", "depth")), "trie-arrivals")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which every conversation ends.

    turns: conv_id (long), turn, role and text, one row per turn, in the order of turn; a
    null turn comes first, turns with equal numbers follow in a fixed order, and a null role or
    text is the same as an empty one. Repeated rows are turns of their own. conversations:
    further conv_id values, for conversations without turns, which end at the root. Rows
    without conv_id are one conversation. Without any conversation there is no node.

    Nodes: node (its key), depth, conv_id (the smallest that passes through), parent_conv_id
    (the parent's, null for the root), n_convs, n_children, n_leaves (nodes without children
    in the subtree, itself included) and saved_bytes: what the subtree's last texts would
    take once more for every conversation but the first. Ends: conv_id, node.
    """
    paths = stored(_paths(turns, conversations), "trie-paths")
    arrivals = _sequences(paths)

    # the ends that nothing else shares: one node per depth below top
    here = F.col("step")
    chains = arrivals.where("top < depth").withColumn("step", F.explode(F.expr("slice(path, top + 2, depth - top)")))
    before = F.get("path", here["depth"] - 1)
    chains = chains.select(
        F.struct("step.a", "step.b").alias("node"), here["depth"].alias("depth"), "conv_id", F.col("conv_id").alias("parent_conv_id"), "n_convs",
        (here["depth"] < F.col("depth")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * (F.element_at("path", -1)["total"] - before["total"])).alias("saved_bytes"))

    below = F.element_at("path", -1)["total"] - F.get("path", F.col("top"))["total"]
    entering = arrivals.select(
        F.col("top").alias("depth"), F.expr("slice(path, 1, top + 1)").alias("path"), "conv_id", "n_convs",
        (F.col("top") < F.col("depth")).cast("long").alias("n_children"), (F.col("top") < F.col("depth")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * below).alias("saved_bytes"))
    columns = entering.columns
    spark = turns.sparkSession
    folder = f"{shared_folder(spark)}/curbside/trie-levels-{uuid.uuid4().hex[:12]}"
    deepest = arrivals.agg(F.max("top")).first()[0]
    levels, left_over = [], None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        present = entering.where(F.col("depth") == depth)
        if left_over is not None:
            present = present.union(left_over)
        last = F.element_at("path", -1)
        nodes = present.groupBy(F.struct(last["a"].alias("a"), last["b"].alias("b")).alias("node")).agg(
            F.min(F.struct("conv_id", "path")).alias("first"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
        parent = F.get("first.path", F.lit(depth - 1)) if depth else F.lit(None)
        own = F.element_at("first.path", -1)["total"] - (parent["total"] if depth else 0)
        levels.append(f"{folder}/{depth}")
        nodes.select(
            F.lit(depth).alias("depth"), "node", (F.struct(parent["a"].alias("a"), parent["b"].alias("b")) if depth else parent).cast(
                "struct<a: bigint, b: bigint>").alias("parent"), "first.conv_id", "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_bytes") + (F.col("n_convs") - 1) * own).alias("saved_bytes"),
            F.slice("first.path", 1, max(depth, 1)).alias("path")).write.parquet(levels[-1])
        left_over = spark.read.schema(_LEVEL).parquet(levels[-1]).select(
            F.lit(depth - 1).alias("depth"), "path", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_bytes").select(columns)

    merged = spark.read.schema(_LEVEL).parquet(*levels) if levels else spark.createDataFrame([], _LEVEL)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    nodes = merged.join(parents, ["parent", "depth"], "left").select(chains.columns).union(chains)
    last = F.element_at("path", -1)
    return nodes, paths.select("conv_id", F.struct(last["a"].alias("a"), last["b"].alias("b")).alias("node"))


def id_digests(members: DataFrame, group: str, key: str) -> DataFrame:
    """group and sha256: the lowercase hex digest of each group's distinct ids, ascending, as decimals joined by commas.

    Ids are joined into texts of a bounded size first, which a task then hashes one after the
    other, so a group of any size needs little memory.
    """
    texts = members.select(group, key).distinct().groupBy(group, F.floor(F.col(key) / IDS_PER_TEXT).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list(key)).cast("array<string>"), ",").alias("ids"))
    texts = texts.select(F.to_json(group).alias("name"), "part", "ids").repartition("name").sortWithinPartitions("name", "part")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for next_name, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if next_name == name:
                    digest.update(b"," + ids.encode())
                    continue
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = next_name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.string()) for c in (zip(*done) if done else ([], []))], ["name", "sha256"])
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["name", "sha256"])

    found = texts.mapInArrow(work, "name string, sha256 string")
    return found.select(F.from_json("name", members.schema[group].dataType).alias(group), "sha256")
