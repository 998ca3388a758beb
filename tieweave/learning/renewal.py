"""Predict which existing links will be active again within a time horizon."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, when

from tieweave.folders import Folder
from tieweave.functions.time import DAY_MS
from tieweave.learning.evaluation import area_under_curve
from tieweave.learning.linear import LinearModel, fit_logistic
from tieweave.learning.signals import log_days_since
from tieweave.operators.edges import (
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    sort_endpoints,
)
from tieweave.operators.strength import decayed_weight
from tieweave.plans.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_MS = 14 * DAY_MS


def predict_renewal(
    edges: DataFrame,
    cutoff_ms: int,
    model_folder: Folder,
    train: bool = True,
    horizon_ms: int = HORIZON_MS,
) -> DataFrame:
    """Predict the ``probability`` of a new edge within the horizon for each link seen before ``cutoff_ms``.

    The actual outcome is returned as ``renewed``. To avoid leakage, training uses a cutoff one horizon earlier, so
    it includes no edges at or after ``cutoff_ms``.
    """
    if train:
        train_cutoff_ms = cutoff_ms - horizon_ms
        fit_logistic(
            _build_examples(edges, train_cutoff_ms, horizon_ms),
            list(_build_feature_aggregates(train_cutoff_ms)),
            "renewed",
        ).save(model_folder)

    model = LinearModel.load(model_folder)
    links = _build_examples(edges, cutoff_ms, horizon_ms)
    predictions = materialize(
        links.select(
            *LINK_ENDPOINTS, "renewed", model.probability().alias("probability")
        )
    )
    log.info(
        "renewal model: AUC %.3f on the held-out weeks",
        area_under_curve(predictions, "renewed"),
    )
    return predictions


def _build_examples(edges: DataFrame, cutoff_ms: int, horizon_ms: int) -> DataFrame:
    """Compute pre-cutoff features and the post-cutoff label for each link in a single aggregation."""
    event_time = col("event_ms")
    feature_cols = (
        expr.alias(name) for name, expr in _build_feature_aggregates(cutoff_ms).items()
    )
    return (
        filter_valid_endpoints(edges)
        .filter(event_time < cutoff_ms + horizon_ms)
        .groupBy(*sort_endpoints())
        .agg(
            (F.min(event_time) < cutoff_ms).alias("is_known"),
            (F.max(event_time) >= cutoff_ms).alias("renewed"),
            *feature_cols
        )
        .filter("is_known")
    )


def _build_feature_aggregates(cutoff_ms: int) -> dict[str, Column]:
    """Return aggregate expressions over a link's edges before the cutoff, keyed by feature name."""

    def before_cutoff(value: Column) -> Column:
        return when(col("event_ms") < cutoff_ms, value)

    event_time = before_cutoff(col("event_ms"))
    sender = before_cutoff(col("user_id_1"))
    return {
        "log_edges": log1p(count(event_time)),
        "log_recent_edges": log1p(F.sum(before_cutoff(decayed_weight(cutoff_ms)))),
        "log_days_silent": log_days_since(F.max(event_time), cutoff_ms),
        "log_days_known": log_days_since(F.min(event_time), cutoff_ms),
        "is_one_off": (count(event_time) == 1).cast("double"),
        "is_mutual": (F.min(sender) != F.max(sender)).cast("double"),
    }
