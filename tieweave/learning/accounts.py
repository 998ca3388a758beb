"""Churn and view count prediction from each account's network features."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt

from tieweave.folders import Folder
from tieweave.learning.evaluation import area_under_curve, is_held_out
from tieweave.learning.linear import LinearModel, fit_least_squares, fit_logistic
from tieweave.learning.signals import build_account_features, log_views, with_traffic
from tieweave.plans.scratch import materialize

log = logging.getLogger(__name__)


def predict_churn(
    user_features: DataFrame,
    edges: DataFrame,
    as_of_ms: int,
    model_folder: Folder,
    train: bool = True,
) -> DataFrame:
    """Train on labelled users outside the holdout set, and predict every user's churn ``probability``."""
    feature_exprs = {
        **build_account_features(as_of_ms),
        "log_views": coalesce(log_views(), lit(0.0)),
    }
    accounts = materialize(
        with_traffic(user_features, edges, as_of_ms)
        .withColumns({**feature_exprs, "held_out": is_held_out()})
        .select("user_id", "held_out", "churned", *feature_exprs)
    )
    if train:
        fit_logistic(
            accounts.filter(~col("held_out")), list(feature_exprs), "churned"
        ).save(model_folder)

    probability = LinearModel.load(model_folder).probability()
    predictions = accounts.select(
        "user_id", "held_out", "churned", probability.alias("probability")
    )
    log.info(
        "churn model: AUC %.3f on the held-out users",
        area_under_curve(predictions.filter("held_out"), "churned"),
    )
    return predictions


def predict_views(
    user_features: DataFrame,
    edges: DataFrame,
    as_of_ms: int,
    model_folder: Folder,
    train: bool = True,
) -> DataFrame:
    """Train on users with view counts outside the holdout set, and compute every user's ``predicted_log_views``."""
    feature_exprs = build_account_features(as_of_ms)
    accounts = materialize(
        with_traffic(user_features, edges, as_of_ms)
        .withColumns(
            {**feature_exprs, "held_out": is_held_out(), "log_views": log_views()}
        )
        .select("user_id", "held_out", "log_views", *feature_exprs)
    )
    if train:
        fit_least_squares(
            accounts.filter(~col("held_out")), list(feature_exprs), "log_views"
        ).save(model_folder)

    model = LinearModel.load(model_folder)
    predictions = accounts.select(
        "user_id", "held_out", "log_views", model.score().alias("predicted_log_views")
    )
    squared_error = (col("predicted_log_views") - col("log_views")) ** 2
    rmse = (
        predictions.filter("held_out")
        .agg(F.round(sqrt(avg(squared_error)), 3))
        .first()[0]
    )
    log.info("view model: root mean squared error %s on the held-out users", rmse)
    return predictions
