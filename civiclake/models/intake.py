"""SLA breach and resolution time models that use only features available at intake."""

import logging
from dataclasses import dataclass
from datetime import date
from math import log1p

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.inputs import load_normalized
from civiclake.models.training import TRAINING_CUTOFF, created_before, fit_linear
from civiclake.plans.measures import is_closed
from civiclake.sources import folders
from civiclake.sources.scratch import create_scratch_dir
from civiclake.sources.tables import write_table
from civiclake.vocabulary import SLA_HOURS

logger = logging.getLogger(__name__)

INTAKE_FIELDS = (
    "office_id",
    "category",
    "subcategory",
    "request_type",
    "priority",
    "channel",
)
BREACH_PENALTY = 2.0
HOURS_PENALTY = 5.0
PROMISE_QUANTILE = 0.9


def _intake_features() -> dict[str, Column]:
    weekday = F.dayofweek("created_at").cast("string")
    return {**{field: F.col(field) for field in INTAKE_FIELDS}, "weekday": weekday}


def _actual_hours() -> Column:
    """Return resolution hours for closed requests, and null for others as their hours are not final."""
    return F.when(is_closed(), F.col("resolution_hours"))


def _write_quality_report(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    logger.info("held-out quality: %s", metrics)
    folders.write_json(spark, f"{model_dir}/quality.json", metrics)


def train_breach_model(
    history: DataFrame, sla_hours: float = SLA_HOURS
) -> PipelineModel:
    """Train a logistic regression to predict whether a request will breach the SLA."""
    resolved = history.filter(_actual_hours().isNotNull())
    breached = _actual_hours() > sla_hours
    return fit_linear(
        LogisticRegression(),
        resolved,
        _intake_features(),
        breached,
        BREACH_PENALTY,
        [0.0, 1.0],
    )


def load_breach_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


def score_breaches(
    model: PipelineModel, requests: DataFrame, sla_hours: float = SLA_HOURS
) -> DataFrame:
    """Return each request's breach probability and, for closed requests, the actual outcome."""
    return model.transform(requests.withColumns(_intake_features())).select(
        "request_id",
        vector_to_array(F.col("probability"))[1].alias("breach_probability"),
        (_actual_hours() > sla_hours).alias("actual_breach"),
    )


def evaluate_breach_scores(scores: DataFrame) -> dict:
    """Compute log loss and ROC AUC over the scored requests that are closed."""
    probability = F.col("breach_probability")
    breached = F.col("actual_breach")
    labeled = scores.filter(breached.isNotNull()).withColumn(
        "label", breached.cast("double")
    )
    loss = -F.log(
        F.greatest(
            F.when(breached, probability).otherwise(1 - probability), F.lit(1e-15)
        )
    )
    count, log_loss = labeled.agg(F.count("*"), F.avg(loss)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="breach_probability")
    roc_auc = evaluator.evaluate(labeled) if count else None
    return {"requests": count, "log_loss": log_loss, "roc_auc": roc_auc}


def publish_breach_model(
    requests: DataFrame, model_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on requests before the cutoff, score the holdout set, and save the model, scores and metrics."""
    model = train_breach_model(requests.filter(created_before(cutoff)))
    model.write().overwrite().save(f"{model_dir}/model")
    held_out = requests.filter(~created_before(cutoff))
    scores = write_table(score_breaches(model, held_out), model_dir, "scores")
    _write_quality_report(
        requests.sparkSession, model_dir, evaluate_breach_scores(scores)
    )
    return scores


@dataclass(frozen=True)
class HoursModel:
    """A linear model of ``ln(1 + hours)``. ``margin`` is the p90 training residual, floored at 0."""

    regression: PipelineModel
    margin: float

    def predict(self, requests: DataFrame) -> DataFrame:
        log_hours = F.greatest("prediction", F.lit(0.0))
        return self.regression.transform(
            requests.withColumns(_intake_features())
        ).select(
            "request_id",
            F.expm1(log_hours).alias("typical_hours"),
            F.expm1(log_hours + self.margin).alias("p90_hours"),
            _actual_hours().alias("actual_hours"),
        )


def train_hours_model(history: DataFrame) -> HoursModel:
    resolved = history.filter(_actual_hours().isNotNull())
    features = _intake_features()
    log_hours = F.log1p("resolution_hours")
    estimator = LinearRegression(solver="l-bfgs")
    regression = fit_linear(
        estimator, resolved, features, log_hours, HOURS_PENALTY, [log1p(SLA_HOURS)]
    )
    fitted = regression.transform(resolved.withColumns(features))
    residual = log_hours - F.col("prediction")
    margin = fitted.agg(
        F.greatest(F.percentile_approx(residual, PROMISE_QUANTILE), F.lit(0.0))
    ).first()[0]
    return HoursModel(regression, margin)


def evaluate_hours(estimates: DataFrame) -> dict:
    """Compute log-scale RMSE and the fraction of closed requests resolved within their p90 estimate."""
    actual = F.col("actual_hours")
    metrics = estimates.agg(
        F.count(actual).alias("requests"),
        F.sqrt(F.avg((F.log1p("typical_hours") - F.log1p(actual)) ** 2)).alias(
            "log_rmse"
        ),
        F.avg((actual <= F.col("p90_hours")).cast("int")).alias("p90_coverage"),
    )
    return metrics.first().asDict()


def publish_hours_estimates(
    requests: DataFrame, model_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on requests before the cutoff, score the holdout set, and save the estimates and metrics."""
    model = train_hours_model(requests.filter(created_before(cutoff)))
    held_out = requests.filter(~created_before(cutoff))
    estimates = write_table(model.predict(held_out), model_dir, "estimates")
    _write_quality_report(requests.sparkSession, model_dir, evaluate_hours(estimates))
    return estimates


def sla_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the SLA breach probability for each recent stored request."""
    return publish_breach_model(
        load_normalized(spark, data_dir), create_scratch_dir(spark, "model")
    )


def resolution_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict typical and p90 resolution hours for each recent stored request."""
    return publish_hours_estimates(
        load_normalized(spark, data_dir), create_scratch_dir(spark, "model")
    )
