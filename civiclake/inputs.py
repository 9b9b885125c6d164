"""Load common report inputs from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.cleaning import clean_offices
from civiclake.plans.gold import normalize
from civiclake.plans.silver import build_silver
from civiclake.plans.validation import check_requests
from civiclake.policy import DEFAULT_SILVER, SilverPolicy
from civiclake.sources.exports import read_raw_offices, read_raw_requests
from civiclake.sources.tables import read_silver_requests


def load_offices(
    spark: SparkSession, data_dir: str, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Load and clean the office lookup table."""
    return clean_offices(read_raw_offices(spark, data_dir), policy)


def load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw requests, adding their validation results."""
    return check_requests(
        read_raw_requests(spark, data_dir), load_offices(spark, data_dir)
    )


def load_silver(
    spark: SparkSession, data_dir: str, policy: SilverPolicy = DEFAULT_SILVER
) -> DataFrame:
    """Build the Silver DataFrame from the raw requests without writing it."""
    offices = load_offices(spark, data_dir, policy)
    return build_silver(read_raw_requests(spark, data_dir), offices, policy)


def load_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored Silver requests and normalize them for reporting."""
    return normalize(read_silver_requests(spark, data_dir))
