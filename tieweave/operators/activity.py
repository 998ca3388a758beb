"""Network activity over time: growth, turnover and retention."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    unix_millis,
    when,
)

from tieweave.functions.time import as_date, epoch_day, floor_div, week_start_day
from tieweave.operators.edges import (
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    explode_endpoints,
    sort_endpoints,
)
from tieweave.plans.skew import skew_join

_LINK_STATES = ("new", "kept", "resumed", "lapsed")


def with_day(edges: DataFrame) -> DataFrame:
    """Drop edges with a null event time and add the event's UTC day as ``epoch_day``."""
    return edges.filter(col("event_ms").isNotNull()).withColumn(
        "epoch_day", epoch_day(col("event_ms"))
    )


def daily_growth(edges: DataFrame) -> DataFrame:
    """Count edges, active users, new users and new links per day, with running totals of users and links."""
    dated_edges = with_day(filter_valid_endpoints(edges))
    active_users = dated_edges.select(explode_endpoints(), "epoch_day").distinct()
    first_day = F.min("epoch_day").alias("epoch_day")
    measure_dfs = {
        "edge_count": dated_edges,
        "active_users": active_users,
        "new_users": active_users.groupBy("user_id").agg(first_day),
        "new_links": dated_edges.groupBy(*sort_endpoints()).agg(first_day),
    }
    tagged_dfs = (
        df.select("epoch_day", lit(name).alias("measure"))
        for name, df in measure_dfs.items()
    )
    daily_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("epoch_day")
        .agg(*(count_if(col("measure") == name).alias(name) for name in measure_dfs))
    )
    # Only one row per day remains, so an unpartitioned window is safe for the running totals.
    running_window = Window.orderBy("epoch_day")
    return daily_counts.withColumns(
        {
            "total_users": F.sum("new_users").over(running_window),
            "total_links": F.sum("new_links").over(running_window),
        }
    )


def weekly_turnover(edges: DataFrame) -> DataFrame:
    """For each week with edges, count links that are new, kept from the prior week, resumed after a gap, or lapsed."""
    weekly_links = (
        with_day(filter_valid_endpoints(edges))
        .select(*sort_endpoints(), week_start_day(col("epoch_day")).alias("week"))
        .distinct()
    )
    # Each window partition has one row per week, regardless of how many edges the link has.
    link_window = Window.partitionBy(*LINK_ENDPOINTS).orderBy("week")
    week = col("week")
    prev_active_week = lag("week").over(link_window)
    next_active_week = lead("week").over(link_window)
    state_cols = {
        "this_week": when(prev_active_week.isNull(), "new")
        .when(prev_active_week == week - 7, "kept")
        .otherwise("resumed"),
        "next_week": when(~next_active_week.eqNullSafe(week + 7), "lapsed"),
    }
    state_counts = (
        count_if(col("state") == state).alias(f"{state}_links")
        for state in _LINK_STATES
    )
    return (
        weekly_links.withColumns(state_cols)
        .selectExpr(
            "stack(2, week, this_week, week + 7, next_week) AS (monday_epoch_day, state)"
        )
        .groupBy("monday_epoch_day")
        .agg(*state_counts)
        .filter("new_links + kept_links + resumed_links > 0")
    )


def cohort_retention(edges: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that sends an edge in its sign-up week and each later week."""
    user_cohorts = features.filter(col("created_at").isNotNull()).select(
        "user_id", week_start_day(epoch_day(unix_millis("created_at"))).alias("cohort")
    )
    active_weeks = (
        with_day(edges)
        .select(
            col("user_id_1").alias("user_id"),
            week_start_day(col("epoch_day")).alias("week"),
        )
        .distinct()
    )
    retained_counts = (
        skew_join(active_weeks, user_cohorts, "user_id")
        .filter(col("week") >= col("cohort"))
        .groupBy("cohort", "week")
        .agg(count("*").alias("active_users"))
    )
    return retained_counts.join(
        user_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size")), "cohort"
    ).select(
        as_date(col("cohort")).alias("cohort_week"),
        floor_div(col("week") - col("cohort"), 7).alias("week_offset"),
        "active_users",
        "cohort_size",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )
