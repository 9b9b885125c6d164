"""Office segmentation using k-means on request volume and service rates."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.inputs import load_normalized
from civiclake.plans.measures import service_measures
from civiclake.sources.scratch import materialize

SEGMENT_RATES = (
    "closure_rate",
    "sla_breach_rate",
    "high_satisfaction_rate",
    "high_priority_rate",
)
NUM_SEGMENTS = 4
# K-means converges to a local optimum, so keep the best of several initializations.
NUM_STARTS = 3
MAX_STARTS = 30


def _with_feature_vectors(offices: DataFrame) -> DataFrame:
    """Add ``point``, an array of standardized log volume and rates. Constant features are set to 0."""
    features = [F.log("total_requests"), *map(F.col, SEGMENT_RATES)]
    feature_stats = offices.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    ).first()
    z_scores = (
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
    )
    return offices.withColumn("point", F.array(*z_scores))


def _fit_best_kmeans(df: DataFrame, num_segments: int, starts: int) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, skipping runs with an empty cluster."""
    models = []
    for seed in range(MAX_STARTS):
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.0).fit(df)
        if min(model.summary.clusterSizes) > 0:
            models.append(model)
        if len(models) == starts:
            break
    if not models:
        raise RuntimeError(f"k-means found no {num_segments} non-empty segments")
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_offices(
    requests: DataFrame, num_segments: int = NUM_SEGMENTS, starts: int = NUM_STARTS
) -> DataFrame:
    """Return each office's service measures and 1-based ``segment_no``."""
    measures = ["total_requests", *SEGMENT_RATES]
    assigned = requests.filter(F.isnotnull("office_id"))
    profiles = _with_feature_vectors(
        materialize(service_measures(assigned, ["office_id"], measures))
    )
    num_segments = min(num_segments, profiles.select("point").distinct().count())
    if num_segments > 1:
        vectors = profiles.withColumn("features", array_to_vector(F.col("point")))
        profiles = _fit_best_kmeans(vectors, num_segments, starts).transform(vectors)
    else:
        profiles = profiles.withColumn("prediction", F.lit(0))
    return profiles.select(
        "office_id", *measures, (F.col("prediction") + 1).alias("segment_no")
    )


def office_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the offices in the stored requests into up to four segments."""
    return segment_offices(load_normalized(spark, data_dir))
