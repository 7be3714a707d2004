"""CSV files that arrive as rows of a table, one whole file per row.

Each file has its own header, so column order and quoting may differ between files.
Records are split and typed with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources.tables import TableSet

CUSTOMER_COLUMNS = ["rownumber", "customerid", "creditscore", "geography", "gender", "age", "tenure",
                    "balance", "numofproducts", "hascrcard", "isactivemember", "estimatedsalary",
                    "debttoincome", "transactiontimestamp", "exited"]
#: Types that do not follow from the values: scores may gain fractions, times come in two layouts.
CUSTOMER_TYPES = {"creditscore": "double", "transactiontimestamp": "string"}

WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def csv_fields(line: Column) -> Column:
    """The fields of one record: quoted ones may hold commas, and quotes written twice."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*+)'), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_csv_texts(files: DataFrame, columns: Sequence[str], types: Mapping[str, str],
                   keep: Sequence[str] = (), content: str = "content") -> DataFrame:
    """All records of all files, with ``columns`` found by name and ``keep`` taken from the file's row.

    Names count without quotes, outer blanks and case. Empty fields and columns that a file
    lacks are NULL. A column not in ``types`` is bigint if all its values are whole numbers,
    double if all are numbers, else text; that takes one more pass over the files.
    """
    lines = files.select(*keep, F.split(content, "\r?\n").alias("lines"))
    names = F.transform(csv_fields(F.col("lines")[0]), lambda n: F.lower(F.trim(F.regexp_replace(n, "[\"']", ""))))
    records = (lines.select(*keep, names.alias("names"), F.explode(F.expr("slice(lines, 2, size(lines))")).alias("line"))
               .where("line != ''").select(*keep, "names", csv_fields(F.col("line")).alias("fields")))
    texts = records.select(*[
        F.nullif(F.try_element_at("fields", F.nullif(F.array_position("names", c), F.lit(0)).cast("int")), F.lit(""))
        .alias(c) for c in columns], *keep)
    open_columns = [c for c in columns if c not in types]
    found = texts.agg(*[F.every(F.col(c).rlike(p)).alias(f"{c}_{kind}") for c in open_columns
                        for kind, p in (("bigint", WHOLE), ("double", NUMBER))]).first() if open_columns else {}
    chosen = dict(types) | {c: next((k for k in ("bigint", "double") if found[f"{c}_{k}"]), "string")
                            for c in open_columns}
    return texts.select(*[F.col(c).cast(chosen[c]).alias(c) for c in columns], *keep)


def churn_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of the delivered CSV files, ready for the churn customers table."""
    return read_csv_texts(TableSet(spark, tables_dir)["churn_files"], CUSTOMER_COLUMNS, CUSTOMER_TYPES,
                          keep=["dataset_type"])
