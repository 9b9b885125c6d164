"""Backfill a streaming job by replaying a stored table in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.sources import folders
from civiclake.sources.scratch import create_scratch_dir

REPLAY_BATCHES = 3
# Each row group is read by one task, so small row groups let every batch use all cores.
ROW_GROUP_BYTES = 4 * 2**20


def _stage_batches(df: DataFrame, batches: int, staging_dir: str) -> list[str]:
    """Range-partition the rows by ``received_at`` into similarly sized directories and return their paths."""
    quantiles = [(index + 1) / batches for index in range(batches)]
    upper_bounds = df.agg(
        F.percentile_approx("received_at", quantiles).cast("array<string>")
    ).first()[0]
    if upper_bounds is None:
        # For empty input, stage one empty batch so the job still creates its outputs.
        df.write.parquet(staging_dir)
        return [staging_dir]
    exceeds_bounds = (
        F.col("received_at") > F.lit(bound).cast("timestamp_ntz")
        for bound in upper_bounds[:-1]
    )
    batch_index = sum(
        (exceeds_bound.cast("int") for exceeds_bound in exceeds_bounds), F.lit(0)
    )
    writer = df.withColumn("replay", batch_index).write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.partitionBy("replay").parquet(staging_dir)
    paths = (f"{staging_dir}/replay={index}" for index in range(batches))
    return [path for path in paths if folders.exists(df.sparkSession, path)]


def replay(
    df: DataFrame,
    job: Callable[[DataFrame, str], DataStreamWriter],
    batches: int = REPLAY_BATCHES,
) -> str:
    """Replay the DataFrame through a job as a file stream and return the job's scratch output directory.

    The job is started once per batch and resumes from its checkpoint, like a scheduled run.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    input_dir = f"{scratch_dir}/inbox"
    out_dir = f"{scratch_dir}/out"
    folders.create(spark, input_dir)
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    writer = job(stream_df, out_dir).trigger(availableNow=True)
    for index, path in enumerate(_stage_batches(df, batches, f"{scratch_dir}/staged")):
        folders.move(spark, path, f"{input_dir}/{index}")
        writer.start().awaitTermination()
    return out_dir
