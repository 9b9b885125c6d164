"""Parquet tables written incrementally in numbered batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources import folders

_BATCH_PREFIX = "batch="
# Committed batches are identified by the _SUCCESS marker, which some clusters disable.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class BatchStore:
    """A directory with one Parquet subdirectory per batch.

    A batch is visible only after its write commits, and rewriting a batch number overwrites only that
    batch. A failed job therefore leaves earlier batches readable, and retries are idempotent. Read
    all batches if they are incremental, or only the latest if each is a full snapshot.
    """

    spark: SparkSession
    path: str

    def _batch_path(self, batch_number: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_number}"

    def _started(self, before: int | None) -> list[int]:
        names = folders.list_entry_names(self.spark, self.path)
        batch_numbers = (
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        return sorted(
            number for number in batch_numbers if before is None or number < before
        )

    def has(self, batch_number: int) -> bool:
        return folders.is_committed(self.spark, self._batch_path(batch_number))

    def numbers(self, before: int | None = None, after: int | None = None) -> list[int]:
        """Return committed batch numbers in ascending order, optionally within exclusive bounds.

        A batch starts only after all earlier ones commit, so only trailing batches need checking.
        """
        batch_numbers = [
            number
            for number in self._started(before)
            if after is None or number > after
        ]
        while batch_numbers and not self.has(batch_numbers[-1]):
            batch_numbers.pop()
        return batch_numbers

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        return max(self.numbers(before), default=None)

    def next_number(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def write(self, df: DataFrame, batch_number: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True).parquet(
            self._batch_path(batch_number)
        )
        return self.spark.read.schema(df.schema).parquet(self._batch_path(batch_number))

    def read(self, batch_numbers: Sequence[int]) -> DataFrame:
        if not batch_numbers:
            raise FileNotFoundError(f"{self.path} holds no committed batch")
        return self.spark.read.parquet(*map(self._batch_path, batch_numbers))

    def read_all(self) -> DataFrame:
        return self.read(self.numbers())

    def read_latest(self) -> DataFrame:
        latest = self.latest()
        return self.read([] if latest is None else [latest])
