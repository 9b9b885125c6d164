"""Parquet tables bucketed by key, so that updates read and rewrite only the affected buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.session import TABLE_BUCKETS
from civiclake.sources import folders
from civiclake.sources.publishing import Release, finish_publishing
from civiclake.sources.tables import (
    HIGH_COMPRESSION_CODEC,
    read_with_schema,
    read_partitions,
    table_path,
)

BUCKET_COLUMN = "bucket"
# Keys are mostly sequential and loads mostly contain recent ones, so consecutive keys share a bucket.
KEY_RANGE_SIZE = 1024
# Each update may add a file to a bucket. Affected buckets are compacted above this average file count.
MAX_FILES_PER_BUCKET = 4

_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class BucketedTable:
    """The table ``name`` under ``folder``, readable as plain Parquet with a ``bucket`` partition column."""

    spark: SparkSession
    folder: str
    name: str
    key: str

    def _description(self) -> dict | None:
        finish_publishing(self.spark, self.folder)
        path = f"{table_path(self.folder, self.name)}/{_METADATA_FILE}"
        return (
            folders.read_json(self.spark, path)
            if folders.exists(self.spark, path)
            else None
        )

    def _bucket_count(self) -> int:
        metadata = self._description()
        return metadata["buckets"] if metadata else TABLE_BUCKETS.of(self.spark)

    def _bucket(self, num_buckets: int) -> Column:
        numeric_suffix = F.regexp_extract(
            F.col(self.key).cast("string"), r"([0-9]{1,18})\z", 1
        ).try_cast("long")
        return F.pmod(
            F.coalesce(F.floor(numeric_suffix / KEY_RANGE_SIZE), F.xxhash64(self.key)),
            F.lit(num_buckets),
        )

    def version(self) -> int | None:
        """Return the latest published version, or None if the table has never been published."""
        metadata = self._description()
        return metadata and metadata["version"]

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in ``rows``. The collect is bounded by the bucket count."""
        return sorted(
            bucket
            for (bucket,) in rows.select(self._bucket(self._bucket_count()))
            .distinct()
            .collect()
        )

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the full table, or only the given buckets without listing files in the others."""
        path = table_path(self.folder, self.name)
        metadata = self._description()
        if not metadata:
            raise FileNotFoundError(f"{path} has not been published yet")
        schema = StructType.fromDDL(metadata["columns"])
        if buckets is None:
            return read_with_schema(self.spark, path, schema)
        partitions = {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets}.intersection(
            folders.list_entry_names(self.spark, path)
        )
        return read_partitions(self.spark, path, sorted(partitions), schema)

    def read_before(self, release: Release, buckets: Sequence[int]) -> DataFrame:
        """Read the full table as it was before the latest release, which replaced ``buckets``."""
        unchanged_df = self.read(
            sorted(set(range(self._bucket_count())) - set(buckets))
        )
        partitions = [f"{BUCKET_COLUMN}={bucket}" for bucket in buckets]
        return unchanged_df.union(
            read_partitions(
                self.spark,
                table_path(release.replaced, self.name),
                partitions,
                unchanged_df.schema,
            )
        )

    def stage(
        self,
        release: Release,
        rows: DataFrame,
        version: int,
        buckets: Sequence[int] | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Stage an overwrite of the full table, or of the given buckets, in a release of its directory.

        ``unchanged_df`` holds additional rows read directly from those buckets, which need no shuffle.
        """
        num_buckets = self._bucket_count()
        path = table_path(release.staging, self.name)
        if unchanged_df is not None:
            num_files = sum(
                f"/{BUCKET_COLUMN}=" in file for file in unchanged_df.inputFiles()
            )
            if num_files > MAX_FILES_PER_BUCKET * len(buckets):
                rows, unchanged_df = rows.unionByName(unchanged_df), None
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self._bucket(num_buckets)).hint(
            "rebalance", BUCKET_COLUMN
        )
        if unchanged_df is not None:
            bucketed_df = bucketed_df.unionByName(
                unchanged_df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets))
            )
        bucketed_df.write.partitionBy(BUCKET_COLUMN).parquet(
            path, compression=HIGH_COMPRESSION_CODEC
        )
        metadata = {
            "version": version,
            "buckets": num_buckets,
            "columns": rows.schema.toNullable().toDDL(),
        }
        folders.write_json(self.spark, f"{path}/{_METADATA_FILE}", metadata)
        rel_path = path.removeprefix(f"{release.staging}/")
        if buckets is None:
            release.parts.append(rel_path)
        else:
            release.parts.extend(
                [
                    *(f"{rel_path}/{BUCKET_COLUMN}={bucket}" for bucket in buckets),
                    f"{rel_path}/{_METADATA_FILE}",
                ]
            )
