"""Keyed updates expressed as joins, and appends of rows that name only some columns.

``update_from`` is the DataFrame form of ``UPDATE t SET c = s.c FROM s WHERE keys``.
Matched rows take the source values even when those are NULL; unmatched rows keep
theirs. A key repeated in the source would make the update ambiguous, so it is an
error. The result has the target's rows and columns; nothing is dropped or added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class AmbiguousUpdate(ValueError):
    """The source holds a key more than once."""


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    keys, columns = list(keys), list(columns)
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise AmbiguousUpdate(f"source repeats keys {keys}")
    src = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                        *[F.col(c).alias(f"_s_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    joined = target.join(src, cond, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(*[
        F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType)
        .alias(c) if c in columns else F.col(c)
        for c in target.columns])


def complete_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rows that name only some columns, completed to ``schema`` with typed NULLs.

    Columns come out in the table's order and types; a column the table lacks is an
    error rather than being silently dropped.
    """
    unknown = [c for c in rows.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the table")
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def insert_partial(rows: DataFrame, schema: StructType, path: str) -> None:
    """Append rows naming only some columns to the Parquet table at ``path``."""
    complete_rows(rows, schema).write.mode("append").parquet(path)
