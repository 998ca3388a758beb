"""Approximate aggregations using fixed-size sketches. Tasks build partial sketches, so no task holds a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tieweave.operators.activity import with_day
from tieweave.operators.edges import explode_endpoints
from tieweave.operators.features import with_language
from tieweave.operators.strength import pair_counts

# A theta sketch of 2**13 hashes takes 64 KB and has a relative error of about 1.1%. Unlike Spark's HyperLogLog
# estimate, it depends only on the set of users, not on row order or duplicates.
_THETA_SIZE_LOG2 = 13

# The rank error of an approximate percentile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000

PERCENTILES = (50, 90, 95, 99)


def build_daily_user_sketches(edges: DataFrame) -> DataFrame:
    """Build one theta ``sketch`` of active users per ``epoch_day``."""
    return (
        with_day(edges)
        .select("epoch_day", explode_endpoints())
        .groupBy("epoch_day")
        .agg(theta_sketch_agg("user_id", _THETA_SIZE_LOG2).alias("sketch"))
    )


def estimate_users_between(
    sketches: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Return a single row with the estimated distinct ``users`` from ``first_day`` to ``last_day``, inclusive."""
    return sketches.filter(col("epoch_day").between(first_day, last_day)).agg(
        _estimate_distinct_users().alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each day that has a sketch."""
    day = col("epoch_day")
    daily_estimate = when(day == col("last_day"), theta_sketch_estimate("sketch"))
    return (
        sketches.withColumn("last_day", explode(sequence(day, day + 6)))
        .groupBy("last_day")
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            _estimate_distinct_users().alias("weekly_users"),
        )
        .filter(col("daily_users").isNotNull())
        .withColumnRenamed("last_day", "epoch_day")
    )


def compute_strength_quantiles(
    edges: DataFrame, features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of ordered-pair strength per sender language."""
    estimates = percentile_approx(
        "connection_strength", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_language(pair_counts(edges), features, "source_user", "source_lang")
        .groupBy("source_lang")
        .agg(
            count("*").alias("pairs"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("source_lang", "pairs", explode("estimates").alias("pct", "strength"))
        .select("source_lang", "pct", "pairs", "strength")
    )


def _estimate_distinct_users() -> Column:
    return theta_sketch_estimate(theta_union_agg("sketch", _THETA_SIZE_LOG2))
