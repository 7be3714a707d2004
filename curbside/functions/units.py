"""Unit conversions for weather readings, as columns and as SQL functions.

Each reading is converted exactly in decimal arithmetic and rounded half up to four
places, before any averaging, so that means of converted values are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CONVERTED_TYPE = "decimal(35,4)"

# Millimetres per inch.
MM_PER_INCH = "25.4"


def fahrenheit_to_celsius(f: Column | str) -> Column:
    c = F.col(f) if isinstance(f, str) else f
    return F.round((c - F.lit(32)) * F.lit(5) / F.lit(9), 4).cast(CONVERTED_TYPE)


def inch_to_millimeter(inch: Column | str) -> Column:
    c = F.col(inch) if isinstance(inch, str) else inch
    return F.round(c * F.lit(MM_PER_INCH).cast("decimal(3,1)"), 4).cast(CONVERTED_TYPE)


def register_sql_functions(spark: SparkSession) -> None:
    """Expose the conversions to SQL as ``fahrenheit_to_celsius`` and ``inch_to_millimeter``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fahrenheit_to_celsius(temp_f DECIMAL(38,4)) "
        f"RETURNS {CONVERTED_TYPE} RETURN CAST(ROUND((temp_f - 32) * 5 / 9, 4) AS {CONVERTED_TYPE})")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION inch_to_millimeter(inch DECIMAL(38,4)) "
        f"RETURNS {CONVERTED_TYPE} RETURN CAST(ROUND(inch * {MM_PER_INCH}BD, 4) AS {CONVERTED_TYPE})")
