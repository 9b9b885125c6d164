"""Checkpointed sinks for restartable streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civiclake.sources.scratch import scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _RocksDbWriter(DataStreamWriter):
    """A writer that starts its query with the RocksDB state store, then restores the session's provider."""

    def start(self, *args: object, **options: object) -> StreamingQuery:
        conf = self._spark.conf
        original_provider = conf.get(STATE_STORE_SETTING)
        conf.set(STATE_STORE_SETTING, ROCKSDB)
        try:
            return super().start(*args, **options)
        finally:
            conf.set(STATE_STORE_SETTING, original_provider)


def for_each_batch(
    stream: DataFrame,
    out_dir: str,
    write: Callable[[DataFrame, int], object],
    mode: str = "append",
    large_state: bool = False,
) -> DataStreamWriter:
    """Build a writer that calls ``write`` with each micro-batch and its ID, checkpointing under ``out_dir``.

    If ``large_state`` is true, state is stored in RocksDB on executor disks instead of on the JVM heap.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write(batch_df, batch_id)

    writer = _RocksDbWriter(stream) if large_state else stream.writeStream
    return (
        writer.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
