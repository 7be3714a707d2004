"""CSV files held as table rows, against Python's csv module and on hand-made files."""

import csv
import io

import duckdb
from curbside.sources.csvtexts import churn_csv_read, csv_fields, read_csv_texts
from pyspark.sql import functions as F


def test_fields_of_awkward_lines(spark):
    lines = ['a,"b, c",d', '"say ""hi""",,', ',x', '""', 'ä,"é"']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.fields for r in df.select("line", csv_fields(F.col("line")).alias("fields")).collect()}
    assert got == {line: next(csv.reader([line])) for line in lines}


def test_columns_go_by_name_and_types_by_value(spark):
    files = spark.createDataFrame(
        [("one", '"ID","Name", SCORE \n1,"a, b",2\n\n2,,3\n2,,3\n'),
         ("two", '"""SCORE""","""id"""\r\n2.5,3\r\n'), ("three", "id,name"), ("four", None)],
        "source string, content string")
    got = read_csv_texts(files, ["id", "name", "score"], {}, keep=["source"])
    assert dict(got.dtypes) == {"id": "bigint", "name": "string", "score": "double", "source": "string"}
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == [
        (1, "a, b", 2.0, "one"), (2, None, 3.0, "one"), (2, None, 3.0, "one"), (3, None, 2.5, "two")]
