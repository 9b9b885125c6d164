"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    local_root = Path(tempfile.gettempdir(), f"civiclake-{uuid.uuid4().hex}").as_uri()
    folders.create_temp_dir(spark, local_root)
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir()


def create_application_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/civiclake-{purpose}-{uuid.uuid4().hex}"
    folders.create_temp_dir(spark, path)
    return path


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the scratch scope or application exits."""
    path = create_application_dir(spark, purpose)
    _scoped_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs do not accumulate them."""
    created_dirs = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in created_dirs:
            folders.remove_temp_dir(spark, path)


def _materialize_to_dir(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    Besides truncating the lineage, a Parquet copy enables downstream column pruning and gives the
    join planner accurate size statistics.
    """
    return _materialize_to_dir(rows, create_scratch_dir(rows.sparkSession, "step"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the scratch directories it created."""
    scratch_dir = create_scratch_dir(spark, "step")
    with scratch_scope(spark):
        return _materialize_to_dir(compute(), scratch_dir)


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards."""
    for df in dfs:
        if df in _materialized_paths:
            folders.remove_temp_dir(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for several writes. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
