"""Truck table changes on a development copy: correct makes, label truck types, inspect
and roll back a faulty update, and promote development to production.

Every change is a DataFrame transform written as the next version of a table in a
``VersionedStore``, with a change-log row. The truck table is a small fixed dimension;
the same steps apply unchanged to any table size, since each is one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.snapshots import VersionedStore
from curbside.sources.tables import TableSet
from curbside.session import run_folder

# The misspelt make in the raw truck table and its correction.
MISSPELT_MAKE = "Ford_"
CORRECT_MAKE = "Ford"

DEV, PROD = "truck_dev", "truck_prod"

FIX_MAKE_SQL = f"UPDATE {DEV} SET make = '{CORRECT_MAKE}' WHERE make = '{MISSPELT_MAKE}'"
ADD_TYPE_SQL = f"ALTER TABLE {DEV} ADD COLUMN truck_type VARCHAR(100)"
FAULTY_TYPE_SQL = (f"UPDATE {DEV} SET truck_type = "
                   "CONCAT(year, make, ' ', REPLACE(model, ' ', '_'))")
TYPE_SQL = (f"UPDATE {DEV} SET truck_type = "
            "CONCAT(year, ' ', make, ' ', REPLACE(model, ' ', '_'))")


def fix_make(df: DataFrame) -> DataFrame:
    """Replace the exact misspelt make; every other value, NULL included, is kept."""
    make = F.col("make")
    return df.withColumn("make", F.when(make == MISSPELT_MAKE, F.lit(CORRECT_MAKE))
                         .otherwise(make))


def add_text_column(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(None).cast("string"))


def model_token() -> Column:
    return F.replace(F.col("model"), F.lit(" "), F.lit("_"))


def truck_type_label() -> Column:
    """``<year> <make> <model with underscores>``; NULL if any part is NULL."""
    return F.concat(F.col("year").cast("string"), F.lit(" "), F.col("make"), F.lit(" "),
                    model_token())


def faulty_truck_type_label() -> Column:
    """The mistaken backfill: no blank after the year."""
    return F.concat(F.col("year").cast("string"), F.col("make"), F.lit(" "), model_token())


def label_trucks(truck: DataFrame) -> DataFrame:
    """Corrected makes with the truck type label, in one projection."""
    return fix_make(truck).withColumn("truck_type", truck_type_label())


def start_development(store: VersionedStore, truck: DataFrame) -> None:
    """Copy the loaded truck table into an independent development table."""
    store.clone(truck, DEV, "raw_pos.truck")


def run_faulty_sequence(store: VersionedStore, truck: DataFrame) -> int:
    """Fix makes, add the label column, then backfill it wrongly; returns the bad change id."""
    start_development(store, truck)
    store.commit(DEV, fix_make(store.read(DEV)), "UPDATE", FIX_MAKE_SQL)
    store.commit(DEV, add_text_column(store.read(DEV), "truck_type"), "ALTER", ADD_TYPE_SQL)
    bad = store.commit(DEV, store.read(DEV).withColumn("truck_type", faulty_truck_type_label()),
                       "UPDATE", FAULTY_TYPE_SQL)
    return bad.change_id


def latest_change_setting(store: VersionedStore, column: str, table: str = DEV) -> int:
    """Id of the newest logged change whose statement sets ``column``."""
    hits = [c for c in store.changes(table)
            if f"SET {column} =" in (c.statement_text or "")]
    if not hits:
        raise KeyError(f"no logged change sets {column}")
    return hits[-1].change_id


def restore_and_fix(store: VersionedStore, truck: DataFrame) -> DataFrame:
    """Roll back the faulty backfill, then apply the correct one."""
    bad = run_faulty_sequence(store, truck)
    before = [c for c in store.changes(DEV) if c.change_id < bad][-1]
    store.restore(DEV, before.version)
    store.commit(DEV, store.read(DEV).withColumn("truck_type", truck_type_label()),
                 "UPDATE", TYPE_SQL)
    return store.read(DEV)


def truck_type_labels(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Correct makes and label truck types on a development copy, versioning every step."""
    store_root = store_root or run_folder(spark, "truck_type_labels")
    store = VersionedStore(spark, store_root)
    start_development(store, TableSet(spark, tables_dir)["truck"])
    store.commit(DEV, fix_make(store.read(DEV)), "UPDATE", FIX_MAKE_SQL)
    store.commit(DEV, add_text_column(store.read(DEV), "truck_type"), "ALTER", ADD_TYPE_SQL)
    store.commit(DEV, store.read(DEV).withColumn("truck_type", truck_type_label()),
                 "UPDATE", TYPE_SQL)
    return store.read(DEV)


def snapshot_copy(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                  source: str = "truck", name: str = "truck_clone") -> DataFrame:
    """An independent copy of a table as version 0 of a new name."""
    store_root = store_root or run_folder(spark, "snapshot_copy")
    store = VersionedStore(spark, store_root)
    store.clone(TableSet(spark, tables_dir)[source], name, source)
    return store.read(name)


def snapshot_read_before(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                         change_id: int | None = None) -> DataFrame:
    """The development table as it stood just before a change (default: the bad backfill)."""
    store_root = store_root or run_folder(spark, "snapshot_read_before")
    store = VersionedStore(spark, store_root)
    run_faulty_sequence(store, TableSet(spark, tables_dir)["truck"])
    target = change_id if change_id is not None else latest_change_setting(store, "truck_type")
    return store.before(target).select("truck_id", "make", "truck_type")


def snapshot_restore(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Restore the state before the bad backfill, then backfill correctly."""
    store_root = store_root or run_folder(spark, "snapshot_restore")
    store = VersionedStore(spark, store_root)
    return restore_and_fix(store, TableSet(spark, tables_dir)["truck"])


def promote(store: VersionedStore, truck: DataFrame) -> DataFrame:
    """Exchange development and production, then drop the label from development."""
    store.clone(truck, PROD, "raw_pos.truck")
    restore_and_fix(store, truck)
    store.swap(DEV, PROD)
    dev = store.read(DEV)
    if "truck_type" in dev.columns:
        store.commit(DEV, dev.drop("truck_type"), "ALTER",
                     f"ALTER TABLE {DEV} DROP COLUMN IF EXISTS truck_type")
    return store.read(PROD)


def snapshot_promote(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Promote the corrected development table to production."""
    store_root = store_root or run_folder(spark, "snapshot_promote")
    return promote(VersionedStore(spark, store_root), TableSet(spark, tables_dir)["truck"])
