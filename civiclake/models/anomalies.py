"""Anomaly detection for requests whose values are individually valid but unusual in combination.

Each aspect scores a value given its context, such as the office given the category and province.
Its surprise is the log ratio of the mode's count to the observed value's count in that context,
so the most frequent value scores 0 and sparse contexts cannot produce a high score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.geo import grid_cell
from civiclake.functions.numbers import total
from civiclake.inputs import load_normalized
from civiclake.operators.columns import map_columns
from civiclake.operators.joins import join_lookup
from civiclake.operators.rules import apply_rules
from civiclake.plans.validation import record_rules
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import CATEGORICAL_FIELDS, UNKNOWN

POSITION_GRID = 8

# Maps each aspect to its value column and the context columns it is conditioned on.
ASPECTS = {
    "hours": ("hours_band", ("category", "priority", "request_type")),
    "cost": ("cost_band", ("category", "request_type")),
    "rating": ("stars", ("hours_band",)),
    "place": ("province", ("district",)),
    "position": ("cell", ("province", "district")),
    "office": ("office_id", ("category", "province")),
}


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests that pass every validation rule that does not need the office directory."""
    rules = [rule for rule in record_rules() if rule.name != "category_in_oficinas"]
    df = map_columns(
        requests, CATEGORICAL_FIELDS, lambda column: F.nullif(column, F.lit(UNKNOWN))
    )
    return apply_rules(df, rules).filter("is_valid")


def _build_observations(requests: DataFrame) -> DataFrame:
    """Return one row per request and aspect, with hashed ``context`` and ``value`` (null if missing)."""
    binned = requests.withColumns(
        {
            "hours_band": F.floor(F.log2(F.col("resolution_hours") + 1)),
            "cost_band": F.floor(F.log2(F.col("cost_soles") + 1)),
            "stars": F.round("satisfaction_rating"),
            "cell": grid_cell(POSITION_GRID),
        }
    )
    aspect_structs = (
        F.struct(
            F.lit(aspect).alias("aspect"),
            F.xxhash64(F.lit(aspect), *context_cols).alias("context"),
            F.when(F.isnotnull(value_col), F.xxhash64(value_col)).alias("value"),
        )
        for aspect, (value_col, context_cols) in ASPECTS.items()
    )
    return binned.select("request_id", F.inline(F.array(*aspect_structs)))


def score_anomalies(requests: DataFrame) -> DataFrame:
    """Return each valid request's ``anomaly_score``, per-aspect surprise and top-scoring aspect."""
    observations = materialize(_build_observations(_filter_valid_requests(requests)))
    counts = materialize(observations.dropna().groupBy("context", "value").count())
    mode_counts = counts.groupBy("context").agg(F.max("count").alias("commonest"))
    surprises = join_lookup(
        counts, mode_counts, ["context"], spread_by=["value"]
    ).select(
        "context", "value", F.log(F.col("commonest") / F.col("count")).alias("surprise")
    )
    surprise_by_aspect = {
        aspect: total(F.when(F.col("aspect") == aspect, F.col("surprise")))
        for aspect in ASPECTS
    }
    scored_aspects = (
        F.struct(surprise.alias("surprise"), F.lit(aspect).alias("aspect"))
        for aspect, surprise in surprise_by_aspect.items()
    )
    return (
        join_lookup(
            observations, surprises, ["context", "value"], spread_by=["request_id"]
        )
        .groupBy("request_id")
        .agg(
            total("surprise").alias("anomaly_score"),
            F.when(F.max("surprise") > 0, F.greatest(*scored_aspects)["aspect"]).alias(
                "main_reason"
            ),
            *(
                surprise.alias(f"{aspect}_surprise")
                for aspect, surprise in surprise_by_aspect.items()
            ),
        )
    )


def request_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid stored requests for unusual combinations of hours, cost, rating, location and office."""
    return score_anomalies(load_normalized(spark, data_dir))
