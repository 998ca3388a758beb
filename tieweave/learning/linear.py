"""Linear models trained with MLlib, stored as a table of weights, and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from tieweave.folders import Folder
from tieweave.plans.literals import create_literal_df
from tieweave.plans.scratch import MaterializedResult
from tieweave.sources.tables import VersionedTable

_SCHEMA = "intercept double, weights map<string, double>"

# Minimal regularisation to keep coefficients finite under collinear features or perfect separation.
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        return sum(
            (weight * col(name) for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))

    def save(self, folder: Folder) -> None:
        """Publish the model as a new version. Previous versions are retained for comparison."""
        VersionedTable(folder).publish(
            create_literal_df(
                folder.spark, [(self.intercept, dict(self.weights))], _SCHEMA
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> LinearModel:
        return cls(*VersionedTable(folder, _SCHEMA).read().first())


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: str | None = None,
    non_negative: bool = False,
) -> LinearModel:
    """Fit a logistic regression on the labelled rows. Falls back to the smoothed base rate if a class is missing."""
    training_set = _build_training_set(examples, feature_cols, label_col, weight)
    positives = training_set["label_total"] or 0
    total = training_set["weight_total"] or 0
    if not 0 < positives < total:
        return LinearModel(math.log((positives + 1) / (total - positives + 1)), {})
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, tol=1e-4, family="binomial"
    )
    if non_negative:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(feature_cols), [0.0] * len(feature_cols))
        )
    return _fit(estimator, training_set, feature_cols)


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a linear regression on the labelled rows in a single pass. The model predicts 0 if there are none."""
    training_set = _build_training_set(examples, feature_cols, label_col, None)
    if training_set["lowest"] == training_set["highest"]:
        return LinearModel(training_set["lowest"] or 0.0, {})
    return _fit(
        LinearRegression(regParam=_REG_PARAM, solver="normal"),
        training_set,
        feature_cols,
    )


def as_vector(feature_cols: Sequence[Column | str]) -> Column:
    """Assemble the columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias("features")


def _build_training_set(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, weight: str | None
) -> MaterializedResult:
    labelled = examples.filter(col(label_col).isNotNull()).select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )
    return MaterializedResult(
        labelled,
        label_total=F.sum(col("label") * col("weight")),
        weight_total=F.sum("weight"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    training_set: MaterializedResult,
    feature_cols: Sequence[str],
) -> LinearModel:
    model = estimator.fit(
        training_set.rows.select(as_vector(feature_cols), "label", "weight")
    )
    training_set.discard()
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
