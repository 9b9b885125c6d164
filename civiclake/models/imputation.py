"""Imputation of missing ratings, districts and offices, so incomplete rows need not be dropped."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.geo import has_valid_coordinates, grid_cell
from civiclake.functions.text import null_if_token
from civiclake.inputs import load_normalized, load_offices
from civiclake.models.training import TRAINING_CUTOFF, created_before, fit_linear
from civiclake.operators.decision_list import predict_labels, fit_decision_list
from civiclake.operators.joins import join_lookup
from civiclake.plans.cleaning import clean
from civiclake.plans.measures import is_closed
from civiclake.sources.exports import read_raw_requests
from civiclake.vocabulary import NULL_TOKENS, RATING_RANGE, SLA_HOURS, UNKNOWN

RATING_PENALTY = 15.0
# Delays beyond this cap have no further effect on the rating.
MAX_DELAY_HOURS = 24 * 365.0

# Grid resolutions in cells per degree; cell sizes range from about 110 km to about 400 m.
DISTRICT_GRIDS = (1, 8, 16, 32, 64, 128, 256)
OFFICE_GRID = 8


def _null_if_unknown(field: str) -> Column:
    return null_if_token(F.col(field), (*NULL_TOKENS, UNKNOWN))


def _is_training_example(label: Column, cutoff: date) -> Column:
    return label.isNotNull() & F.coalesce(created_before(cutoff), F.lit(False))


def _rating_features() -> dict[str, Column]:
    days_open = F.datediff("closed_at", "created_at")
    hours = F.coalesce("resolution_hours", F.when(days_open >= 0, days_open * 24.0))
    capped_hours = F.least(F.coalesce(hours, F.lit(SLA_HOURS)), F.lit(MAX_DELAY_HOURS))
    delay = F.log2((capped_hours + 1) / (SLA_HOURS + 1))
    return {
        "delay": delay,
        # Log2 bins let the model fit non-linear effects, including a step at the SLA threshold.
        "delay_band": F.when(hours.isNull(), UNKNOWN).otherwise(
            F.ceil(delay).cast("string")
        ),
        **{
            field: F.col(field)
            for field in ("office_id", "category", "channel", "priority")
        },
    }


def impute_ratings(requests: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict ratings for closed requests outside the training set from delay and categorical features."""
    closed = requests.filter(is_closed())
    rating = F.col("satisfaction_rating")
    features = _rating_features()
    is_training = _is_training_example(rating, cutoff)
    min_rating, max_rating = RATING_RANGE
    model = fit_linear(
        LinearRegression(solver="l-bfgs"),
        closed.filter(is_training),
        features,
        rating,
        RATING_PENALTY,
        prior_labels=[(min_rating + max_rating) / 2],
    )
    clipped_rating = F.least(
        F.greatest("prediction", F.lit(min_rating)), F.lit(max_rating)
    )
    return model.transform(closed.filter(~is_training).withColumns(features)).select(
        "request_id",
        clipped_rating.alias("predicted_rating"),
        rating.alias("actual_rating"),
    )


def impute_districts(requests: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict districts for geolocated requests outside the training set from nearby requests."""
    geolocated = requests.filter(has_valid_coordinates()).withColumn(
        "actual_district", F.nullif("district", F.lit(UNKNOWN))
    )
    is_training = _is_training_example(F.col("actual_district"), cutoff)
    contexts = [
        [_null_if_unknown("province")],
        *([grid_cell(grid)] for grid in DISTRICT_GRIDS),
    ]
    model = fit_decision_list(geolocated.filter(is_training), contexts, "district")
    id_cols = ["request_id", "actual_district"]
    predictions = predict_labels(
        geolocated.filter(~is_training), model, contexts, id_cols, "predicted_district"
    )
    return predictions.select("request_id", "predicted_district", "actual_district")


def suggest_offices(
    history: DataFrame, raw: DataFrame, offices: DataFrame
) -> DataFrame:
    """Suggest the directory office that usually handled each raw row's category and location."""
    categories = [_null_if_unknown("category"), _null_if_unknown("subcategory")]
    locations = [
        _null_if_unknown("province"),
        _null_if_unknown("district"),
        grid_cell(OFFICE_GRID),
    ]
    contexts = [
        *([category, location] for category in categories for location in locations),
        [_null_if_unknown("category"), _null_if_unknown("department")],
        [_null_if_unknown("category")],
        [_null_if_unknown("province")],
    ]
    train_df = join_lookup(history, offices, ["office_id"], ["request_id"], "left_semi")
    model = fit_decision_list(train_df, contexts, "office_id")
    cleaned = clean(raw, offices).withColumnRenamed("office_id", "actual_office_id")
    predictions = predict_labels(
        cleaned, model, contexts, ["row_id", "actual_office_id"], "suggested_office_id"
    )
    return predictions.select("row_id", "suggested_office_id", "actual_office_id")


def satisfaction_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated or recent closed requests, with actual ratings where known."""
    return impute_ratings(load_normalized(spark, data_dir))


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict districts for unlabeled or recent requests, with actual districts where known."""
    return impute_districts(load_normalized(spark, data_dir))


def office_routing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an office for every raw row, alongside its actual office if that is in the directory."""
    raw = read_raw_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    return suggest_offices(load_normalized(spark, data_dir), raw, offices)
