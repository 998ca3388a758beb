"""Skew-tolerant joins and rankings for data where a single key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, distributing the hot keys of ``df`` across multiple tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on their partitioning. Joining edges with a per-user aggregate violates the
    first condition, and grouping by that user afterwards violates the second, so the hot key silently stays in one
    task. Adding a hash of the key to the join keys satisfies both, at the cost of an extra shuffle of ``other``.
    Spark still broadcasts a side that it measures to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined_df = df.withColumn(_KEY_HASH, key_hash).join(
        other.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    return joined_df.drop(_KEY_HASH)


def salted_join(
    df: DataFrame, small_df: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Perform a salted inner join on a low-cardinality key where every value is hot.

    ``df`` is salted with a hash of ``spread_by`` to distribute its rows across all shuffle partitions, and
    ``small_df`` is replicated for each salt value.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_df = small_df.withColumn(
        _SALT, expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return (
        df.withColumn(_SALT, pmod(F.hash(spread_by), lit(num_salts)))
        .join(replicated_df, [on, _SALT])
        .drop(_SALT)
    )


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups are reduced early.
    This window group limit only applies up to a threshold; for a larger ``k``, number the rows with ``Ordering``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 1 <= k <= threshold:
        raise ValueError(
            f"k must lie between 1 and spark.sql.optimizer.windowGroupLimitThreshold ({threshold})"
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
