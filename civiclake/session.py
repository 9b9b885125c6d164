"""Spark session setup for the CLI, and size thresholds configurable on any session."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A size setting that controls execution strategy or table layout without affecting results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Groups above this row count are split across multiple tasks.
MAX_GROUP_ROWS = Limit("spark.civiclake.maxGroupRows", 100_000)
# Lookup tables above this decoded size are shuffled instead of broadcast.
MAX_BROADCAST_BYTES = Limit("spark.civiclake.maxBroadcastBytes", 8 * 2**20)
# CSV deliveries above this size are parsed block by block.
MAX_WHOLE_FILE_BYTES = Limit("spark.civiclake.maxWholeFileBytes", 8 * 2**20)
# Bucket counts for new tables that are updated in place, and for the lifetime data of new Gold tables.
TABLE_BUCKETS = Limit("spark.civiclake.tableBuckets", 1024)
LIFETIME_BUCKETS = Limit("spark.civiclake.lifetimeBuckets", 48)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so cap whole-stage codegen at this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs repeat the same wide plans; caching the generated classes also retains their JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "civiclake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources come from ``settings`` or spark-submit."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
