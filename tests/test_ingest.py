"""Typed loading: CSV with JSON fields, schema checks, failed loads and reruns."""

import os
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from curbside.sources.ingest import RawLoad, SchemaMismatch, read_csv_inferred
from curbside.sources.listing import list_files

MENU_CSV = (
    '1,0,Drinks,House,10,Lemonade,Beverage,Cold,0.5000,3.0000,'
    '"{""menu_item_health_metrics"": [{""is_healthy_flag"": ""Y""}]}"\n'
    '2,3,Tacos,Taco Co,11,Taco,Main,Hot,1.2500,4.5000,"{""a"": 1}"\n')


def test_csv_load_parses_json_and_reruns_nothing(spark, workdir):
    (open(f"{workdir}/menu.csv", "w")).write(MENU_CSV)
    load = RawLoad(spark, f"{workdir}/raw")
    report = load.load({"menu": f"{workdir}/menu.csv"}, "csv").collect()
    assert [(r.rows_read, r.rows_loaded) for r in report] == [(2, 2)]
    menu = load.table("menu")
    assert isinstance(menu.schema["menu_item_health_metrics_obj"].dataType, VariantType)
    flag = menu.select(F.expr("variant_get(menu_item_health_metrics_obj, "
                              "'$.menu_item_health_metrics[0].is_healthy_flag', 'string')")
                       .alias("f")).where(F.col("f").isNotNull()).first().f
    assert flag == "Y"
    again = load.load({"menu": f"{workdir}/menu.csv"}, "csv").collect()
    assert [(r.rows_read, r.rows_loaded) for r in again] == [(2, 2)]
    assert load.ledger().count() == 1


def test_bad_value_fails_whole_load(spark, workdir):
    (open(f"{workdir}/menu.csv", "w")).write(MENU_CSV.replace("2,3,Tacos", "x,3,Tacos"))
    load = RawLoad(spark, f"{workdir}/raw")
    with pytest.raises(Exception):
        load.load({"menu": f"{workdir}/menu.csv"}, "csv")
    assert load.ledger().count() == 0
    with pytest.raises(KeyError):
        load.table("menu")


def test_extra_column_is_refused_before_writing(spark, data_root, workdir):
    truck = spark.read.parquet(str(data_root / "sf0.001" / "truck.parquet"))
    truck.withColumn("truck_type", F.lit("x")).write.parquet(f"{workdir}/truck")
    good = str(data_root / "sf0.001" / "menu.parquet")
    load = RawLoad(spark, f"{workdir}/raw")
    with pytest.raises(SchemaMismatch):
        load.load({"menu": good, "truck": f"{workdir}/truck"})
    assert load.ledger().count() == 0


def test_inferred_csv_names_are_normalized(spark, workdir):
    # Made-up customer rows for the test.
    (open(f"{workdir}/c.csv", "w")).write('"CustomerId","Age"\n1,40\n2,31\n')
    df = read_csv_inferred(spark, f"{workdir}/c.csv")
    assert df.columns == ["customerid", "age"] and df.schema["age"].dataType.typeName() == "integer"


def test_file_listing_reads_no_content(spark, workdir):
    (open(f"{workdir}/a.txt", "w")).write("hello")
    listing = list_files(spark, workdir)
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString()
    rows = {r.path.rsplit("/", 1)[1]: r.size_bytes for r in listing.collect()}
    assert rows["a.txt"] == 5


def test_file_listing_has_hidden_and_nested_files(spark, workdir):
    os.makedirs(f"{workdir}/in/_b/.c")
    for name in ("x", ".hidden", "_b/_marker", "_b/.c/deep"):
        (open(f"{workdir}/in/{name}", "w")).write(name)
    own = {r.path: r for r in spark.read.format("binaryFile").load(f"{workdir}/in/x").collect()}
    for folder in (f"{workdir}/in", f"file://{workdir}/in/"):
        rows = {r.path: r for r in list_files(spark, folder).collect()}
        assert {p.split("/in/")[1]: r.size_bytes for p, r in rows.items()} == {
            "x": 1, ".hidden": 7, "_b/_marker": 10, "_b/.c/deep": 10}
        for path, r in own.items():  # named and dated as by Spark's own file sources
            assert abs(rows[path].modified_at - r.modificationTime).total_seconds() < 1


def test_unfit_value_fails_even_without_ansi(spark, data_root, workdir):
    truck = spark.read.parquet(str(data_root / "sf0.001" / "truck.parquet"))
    # A made-up bad year written as text.
    bad = truck.withColumn("year", F.when(F.col("truck_id") == 1, F.lit("abc"))
                           .otherwise(F.col("year").cast("string")))
    bad.write.parquet(f"{workdir}/truck")
    load = RawLoad(spark, f"{workdir}/raw")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            load.load({"truck": f"{workdir}/truck"})
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert load.ledger().count() == 0
    good = truck.withColumn("year", F.col("year").cast("string"))
    good.write.parquet(f"{workdir}/truck_ok")
    report = load.load({"truck": f"{workdir}/truck_ok"}).first()
    assert report.rows_read == report.rows_loaded == truck.count()
    assert dict(load.table("truck").dtypes)["year"] == "bigint"
