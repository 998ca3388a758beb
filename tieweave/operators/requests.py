"""Validation and session navigation analysis for logged lookup requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tieweave.functions.users import request_status, parse_user_id
from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    get_distinct_links,
    sort_endpoints,
)
from tieweave.plans.ordering import SLICE_COLUMN, Ordering, LagNonNull, RunningTotal
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests with their raw id, ``status`` and, if the status is ``ok``, parsed ``user_id``."""
    raw_id = col("raw_user_id")
    deduplicated = requests.select("request_id", raw_id).distinct()
    return deduplicated.select(
        "request_id",
        parse_user_id(raw_id).alias("user_id"),
        request_status(raw_id).alias("status"),
        raw_id,
    )


def get_requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct valid user ids that were requested."""
    return (
        requests.select(parse_user_id(col("raw_user_id")).alias("user_id"))
        .dropna()
        .distinct()
    )


def summarize_session_navigation(
    requests: DataFrame, connections: DataFrame
) -> DataFrame:
    """Count each session's steps from a user to one of its connections, and find the longest streak of such steps."""
    session_ordering = Ordering(["session_id"], ["requested_at", "request_id"])
    views = session_ordering.cut(
        requests.select(
            "session_id",
            "requested_at",
            "request_id",
            parse_user_id(col("raw_user_id")).alias("user_id"),
        )
        .dropna(subset=["session_id", "user_id"])
        .distinct()
    )

    step_endpoints = ("came_from", "user_id")
    steps = session_ordering.scan(
        views, step_no=RunningTotal(lit(1)), came_from=LagNonNull(col("user_id"))
    )
    steps = filter_valid_endpoints(steps, step_endpoints).select(
        "session_id", SLICE_COLUMN, "step_no", *sort_endpoints(step_endpoints)
    )
    linked_steps = materialize(
        skew_join(
            steps,
            get_distinct_links(connections, CONNECTION_ENDPOINTS),
            LINK_ENDPOINTS,
            "left_semi",
        )
    )

    # Gaps and islands: both row numbers increase together within a streak, so their difference identifies it.
    streak_stats = (
        Ordering(["session_id"], ["step_no"])
        .scan(linked_steps, followed_no=RunningTotal(lit(1)))
        .groupBy("session_id", col("step_no") - col("followed_no"))
        .agg(count("*").alias("steps"))
        .groupBy("session_id")
        .agg(
            F.sum("steps").alias("followed_steps"),
            F.max("steps").alias("longest_trail"),
        )
    )
    session_stats = views.groupBy("session_id").agg(
        count("*").alias("requests"), count_distinct("user_id").alias("users_viewed")
    )
    return session_stats.join(streak_stats, "session_id", "left").fillna(
        0, subset=["followed_steps", "longest_trail"]
    )
