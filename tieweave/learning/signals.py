"""Features shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    unix_millis,
    when,
)

from tieweave.functions.time import DAY_MS, elapsed
from tieweave.operators.network import compute_user_degrees
from tieweave.operators.strength import decayed_weight

_TRAFFIC_COLUMNS = (
    "sent",
    "received",
    "out_degree",
    "in_degree",
    "mutual_degree",
    "lately_sent",
)

# Ages are capped at ten years. Null or implausibly old timestamps get this age.
_MAX_AGE_DAYS = 3650


def log_days_since(timestamp_ms: Column, as_of_ms: int) -> Column:
    """Return ``log(1 + days)`` since the timestamp, with days clamped to ``[0, _MAX_AGE_DAYS]``."""
    days = least(elapsed(timestamp_ms, lit(as_of_ms)) / DAY_MS, lit(_MAX_AGE_DAYS))
    return log1p(greatest(days, lit(0)))


def log_views() -> Column:
    """Return ``log(1 + view_count)``, or null if the count is null or negative."""
    return when(col("view_count") >= 0, log1p("view_count"))


def build_account_features(as_of_ms: int) -> dict[str, Column]:
    """Return non-null account feature expressions over the output of ``with_traffic``. None uses a label column."""
    return {
        **{f"log_{name}": log1p(coalesce(name, lit(0))) for name in _TRAFFIC_COLUMNS},
        "has_sent": col("last_sent_ms").isNotNull().cast("double"),
        "log_days_silent": log_days_since(col("last_sent_ms"), as_of_ms),
        "log_days_old": log_days_since(unix_millis("created_at"), as_of_ms),
        "log_days_unchanged": log_days_since(unix_millis("updated_at"), as_of_ms),
        "partner": col("is_partner").eqNullSafe(True).cast("double"),
        "mature": col("is_mature").eqNullSafe(True).cast("double"),
    }


def with_traffic(features: DataFrame, edges: DataFrame, as_of_ms: int) -> DataFrame:
    """Left-join degree and send recency metrics onto each account. They are null for accounts with no edges."""
    recency = (
        edges.filter(col("event_ms") <= as_of_ms)
        .groupBy(col("user_id_1").alias("user_id"))
        .agg(
            F.max("event_ms").alias("last_sent_ms"),
            F.sum(decayed_weight(as_of_ms)).alias("lately_sent"),
        )
    )
    return features.join(compute_user_degrees(edges), "user_id", "left").join(
        recency, "user_id", "left"
    )
