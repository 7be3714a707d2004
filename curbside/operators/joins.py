"""Join helpers that keep large joins shuffle-friendly and skew-safe.

* ``small_side`` broadcasts a dimension only after a bounded count proves it small;
  beyond the bound the join stays a shuffle join that adaptive execution may still
  turn into a broadcast from measured sizes.
* ``left_join_sparse_key`` left-joins on a key that is NULL for much of the left
  side (orders without a loyalty member). NULL keys never match, but a plain hash
  shuffle would send every one of them to the same task; here they are spread over
  many partitions by a salt so no task holds the NULL group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every task.
DIMENSION_ROW_LIMIT = 1_000_000

_known_sizes: dict[tuple, bool] = {}


def is_small(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts at most ``max_rows + 1``.

    The answer is remembered per session, plan and set of input files, so a table that
    gains files is checked again.
    """
    key = (id(df.sparkSession), df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _known_sizes:
        _known_sizes[key] = df.limit(max_rows + 1).count() <= max_rows
    return _known_sizes[key]


def small_side(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small, else leave it."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def distinct_by(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows, dealt by ``key`` for a join on it that needs no further shuffle.

    The number of partitions is the session's and stays so: a distinct holds all rows of
    its partition in memory, and adaptive execution merges partitions by their compressed size.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, key).dropDuplicates()


# Number of distinct salt values given to rows whose join key is NULL.
NULL_KEY_SPREAD = 4096


def left_join_sparse_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         spread_by: Column | str) -> DataFrame:
    """Left join ``left.left_key = right.right_key`` with NULL left keys spread out.

    ``spread_by`` is any well-distributed left column (a row id) used to salt the
    NULL keys. The salted value is paired with a flag so it can never equal a real
    key. Output has all left columns and all right columns; unmatched right columns
    are NULL.
    """
    spread = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    is_null = F.col(left_key).isNull()
    salted = (left
              .withColumn("_jk", F.when(is_null, -1 - F.pmod(F.xxhash64(spread), F.lit(NULL_KEY_SPREAD)))
                          .otherwise(F.col(left_key).cast("long")))
              .withColumn("_jnull", is_null))
    keyed_right = (right
                   .withColumn("_rk", F.col(right_key).cast("long"))
                   .withColumn("_rnull", F.lit(False)))
    joined = salted.join(
        keyed_right,
        (F.col("_jk") == F.col("_rk")) & (F.col("_jnull") == F.col("_rnull")),
        "left")
    return joined.drop("_jk", "_jnull", "_rk", "_rnull")
