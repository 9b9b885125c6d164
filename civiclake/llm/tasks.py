"""Helpers for running NumPy text processing inside Spark tasks, in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import civiclake
from civiclake.sources import folders
from civiclake.sources.scratch import create_application_dir

CHUNK_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts: WeakSet[SparkContext] = WeakSet()
_init_lock = Lock()


def _zip_package() -> bytes:
    package_dir = Path(civiclake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application and limit the Arrow batch size.

    Each batch is copied several times, off-heap in the JVM and in Python, while tasks need only one
    chunk at a time. A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * CHUNK_BYTES))
    with _init_lock:
        if spark.sparkContext not in _initialized_contexts:
            path = f"{create_application_dir(spark, 'package')}/civiclake-tasks.zip"
            folders.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
            _initialized_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive whole texts, each at most ``max_bytes`` excluding its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by the byte size of their ``text`` column, which must not contain nulls."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], max_bytes)
    )
    # Python workers are reused across tasks, and would otherwise retain each allocator's peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a batch function that returns one value per text as an Arrow UDF."""
    prepare_executors(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[rows].to_pylist()) for rows in chunk_slices(texts)]
        )

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(sanitize_text(text))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of the rows of ``values`` between consecutive bounds."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(np.asarray(bounds, np.int64) * row_bytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
