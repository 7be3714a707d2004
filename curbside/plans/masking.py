"""Masking of personal text columns.

A column is tagged through its schema metadata (``visibility``: PUBLIC or PRIVATE).
The mask is a projection: every tagged text column shows six asterisks, NULLs
included, unless the caller holds the allowed role. Masking makes a redacted copy of
the data; it is not access control over the source files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curbside.sources.tables import TableSet
from curbside.session import run_folder

ALLOWED_ROLE = "DATA_ENGINEER"
MASK = "******"
VISIBILITY_TAG = "visibility"
VISIBILITY_VALUES = ("PUBLIC", "PRIVATE")
# Personal columns of customer_loyalty that carry the PRIVATE tag by default.
DEFAULT_PRIVATE = ("first_name", "last_name", "e_mail", "phone_number")


def may_see(roles: Iterable[str] | None) -> bool:
    """True when one of the caller's effective roles is the allowed role (any case)."""
    return any(r.upper() == ALLOWED_ROLE for r in roles or ())


def mask(column: str, roles: Iterable[str] | None):
    return F.col(column) if may_see(roles) else F.lit(MASK)


def masked_values(df: DataFrame, column: str = "first_name", roles: Iterable[str] | None = None,
                  key: str = "customer_id") -> DataFrame:
    return df.select(key, mask(column, roles).alias("value"))


def mask_column(spark: SparkSession, tables_dir: str, column: str = "first_name",
                roles: Iterable[str] | None = None) -> DataFrame:
    """A personal text column, shown only to the allowed role."""
    return masked_values(TableSet(spark, tables_dir)["customer_loyalty"], column, roles)


def tag(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Set the visibility tag on columns; values outside the allowed list are an error."""
    for column, value in tags.items():
        if value not in VISIBILITY_VALUES:
            raise ValueError(f"tag value {value!r} is not one of {VISIBILITY_VALUES}")
        meta = dict(df.schema[column].metadata)
        meta[VISIBILITY_TAG] = value
        df = df.withMetadata(column, meta)
    return df


def tagged_columns(df: DataFrame, values: Iterable[str] | None = None) -> list[str]:
    """Text columns carrying the tag, optionally only with one of ``values``."""
    wanted = set(values) if values is not None else None
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and VISIBILITY_TAG in f.metadata
            and (wanted is None or f.metadata[VISIBILITY_TAG] in wanted)]


def apply_masks(df: DataFrame, roles: Iterable[str] | None = None,
                values: Iterable[str] | None = None) -> DataFrame:
    """Mask every tagged text column in one projection; tags stay in the metadata."""
    hidden = set(tagged_columns(df, values)) if not may_see(roles) else set()
    return df.select(*[
        F.lit(MASK).alias(f.name, metadata=f.metadata) if f.name in hidden else F.col(f.name)
        for f in df.schema.fields])


def write_masked_copy(df: DataFrame, path: str, roles: Iterable[str] | None = None,
                      values: Iterable[str] | None = None) -> DataFrame:
    """Write the masked copy as a Parquet table and return it as read back."""
    apply_masks(df, roles, values).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def mask_tagged_columns(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        roles: Iterable[str] | None = None,
                        tags: Mapping[str, str] | None = None) -> DataFrame:
    """Write a masked copy of customer_loyalty with its PRIVATE columns hidden."""
    out_path = out_path or run_folder(spark, "mask_tagged_columns")
    loyalty = TableSet(spark, tables_dir)["customer_loyalty"]
    tags = dict(tags) if tags is not None else {c: "PRIVATE" for c in DEFAULT_PRIVATE}
    return write_masked_copy(tag(loyalty, tags), out_path, roles)
