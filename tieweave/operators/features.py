"""User feature history and point-in-time joins.

A user's *versions* are its stored row, effective at ``updated_at``, and its changes, effective at ``changed_at``.
Null timestamps sort first. On ties, a change takes precedence over the stored row and the largest ``change_id``
wins, so out-of-order and duplicate changes do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from tieweave.functions.time import floor_div
from tieweave.functions.users import UNKNOWN_LANGUAGE, normalize_language
from tieweave.plans.ordering import Lead, Ordering, LagNonNull, RunningTotal
from tieweave.plans.skew import skew_join

# Feature columns that a change record overwrites together.
MUTABLE_COLUMNS = ("lang", "view_count", "is_mature", "is_partner")


def with_language(
    df: DataFrame, features: DataFrame, user_col: str, output_col: str
) -> DataFrame:
    """Add the normalized language of the user in ``user_col`` as ``output_col``, defaulting to ``unknown``."""
    languages = features.select(
        col("user_id").alias(user_col),
        normalize_language(col("lang")).alias(output_col),
    )
    return skew_join(df, languages, user_col, "left").fillna(
        UNKNOWN_LANGUAGE, subset=[output_col]
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each user."""
    change = struct("changed_at", "change_id", "is_delete", *MUTABLE_COLUMNS)
    return (
        changes.groupBy("user_id")
        .agg(F.max(change).alias("change"))
        .select("user_id", "change.*")
    )


def get_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the users whose latest change is a delete."""
    return get_latest_changes(changes).filter("is_delete").select("user_id")


def versions(features: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the effective ``state`` per user and ``valid_from`` timestamp. All deleted states compare equal."""
    snapshot = features.select(
        "user_id",
        col("updated_at").alias("changed_at"),
        lit(False).alias("is_delete"),
        *MUTABLE_COLUMNS,
    )
    feature_cols = [
        when(~col("is_delete"), col(name)).alias(name) for name in MUTABLE_COLUMNS
    ]
    versioned_state = struct(
        "change_id", struct("is_delete", *feature_cols).alias("state")
    )
    return (
        changes.unionByName(snapshot, allowMissingColumns=True)
        .groupBy("user_id", col("changed_at").alias("valid_from"))
        .agg(F.max(versioned_state)["state"].alias("state"))
    )


def history(features: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: the periods when a user existed with unchanged features, numbered in time order."""
    ordering = Ordering(["user_id"], ["valid_from"])
    user_exists = ~col("state.is_delete")
    timeline = ordering.scan(
        ordering.cut(versions(features, changes)), earlier=LagNonNull(col("state"))
    )
    periods = ordering.scan(
        timeline.filter(~col("state").eqNullSafe(col("earlier"))),
        version_no=RunningTotal(user_exists.cast("long")),
        valid_to=Lead(col("valid_from")),
    )
    feature_cols = [col("state")[name].alias(name) for name in MUTABLE_COLUMNS]
    return periods.filter(user_exists).select(
        "user_id", "version_no", *feature_cols, "valid_from", "valid_to"
    )


def with_features_as_of(
    events: DataFrame,
    features: DataFrame,
    changes: DataFrame,
    user_col: str,
    tiebreak_cols: list[str],
) -> DataFrame:
    """Add the features of the user in ``user_col`` as of each event's ``event_ms``, plus a ``has_features`` flag.

    Events and versions are unioned into one timeline per user, and the latest version is forward-filled onto each
    event. A join on the user would instead produce the cross product of a hub's events and versions.
    ``tiebreak_cols`` distinguish otherwise equal events, so that they can be split across slices.
    """
    # A version takes effect at its timestamp rounded up to a whole millisecond.
    valid_from_micros = unix_micros("valid_from")
    feature_versions = versions(features, changes).select(
        col("user_id").alias(user_col),
        (-floor_div(-valid_from_micros, 1000)).alias("event_ms"),
        lit(False).alias("is_event"),
        "valid_from",
        "state",
    )
    ordering = Ordering(
        [user_col], ["event_ms", "is_event", "valid_from", *tiebreak_cols]
    )
    timeline = ordering.cut(
        events.withColumn("is_event", lit(True)).unionByName(
            feature_versions, allowMissingColumns=True
        )
    )
    return (
        ordering.scan(timeline, current=LagNonNull(col("state")))
        .filter("is_event")
        .select(
            *events.columns,
            coalesce(~col("current.is_delete"), lit(False)).alias("has_features"),
            *(col("current")[name].alias(name) for name in MUTABLE_COLUMNS),
        )
    )
