"""Shared training utilities: a time-based train/test split and linear models with feature hashing."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.columns import values_to_df, union_all
from civiclake.sources.scratch import materialize

# Models are trained on requests created before this date and evaluated on those created on or after it.
TRAINING_CUTOFF = date(2024, 1, 1)

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 2**15
# Convergence tolerance on the objective's relative improvement. Reaching MAX_ITERATIONS is an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 10_000


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def created_before(cutoff: date) -> Column:
    """Return whether a request was created before the cutoff, or null if ``created_at`` is null."""
    return F.col("created_at") < F.lit(cutoff.isoformat()).cast("date")


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    penalty: float,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Fit an L2-regularized model to convergence. Non-numeric features are treated as categorical.

    ``penalty`` is divided by the row count, so regularization weakens as the data grows. ``prior_labels``
    are added as featureless pseudo-observations, which dominate when there is little or no training data.
    """
    prior_df = values_to_df(df.sparkSession, "label", prior_labels)
    labeled = df.withColumns({**features, "label": label.cast("double")})
    train_df = materialize(union_all([labeled.select(*features, "label"), prior_df]))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        regParam=penalty / train_df.count(),
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"{type(estimator).__name__} did not converge in {MAX_ITERATIONS} iterations"
        )
    return PipelineModel([hasher, model])
