"""Holdout split and evaluation metrics."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether ``user_id`` is in the holdout set. Splitting by id keeps it stable across models and runs."""
    return col("user_id") % _HOLDOUT_MODULUS == 0


def area_under_curve(predictions: DataFrame, label_col: str) -> float:
    """Compute the ROC AUC of ``probability``, ignoring rows with a missing label or probability."""
    labelled = predictions.select(
        "probability", col(label_col).cast("double").alias("label")
    ).dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
