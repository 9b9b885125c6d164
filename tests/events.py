"""Capture query plans and shuffle metrics from the Spark event log, including eagerly run jobs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    # The physical plan of each query, and the total shuffle rows and bytes written.
    plans: list[str] = field(default_factory=list)
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def watching(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log the block's Spark events to a new directory and populate the yielded metrics on exit."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "watched",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "watched").read_bytes().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        elif event["Event"] == "SparkListenerTaskEnd":
            metrics.shuffled_rows += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
