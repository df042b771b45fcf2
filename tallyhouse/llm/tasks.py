"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from contextlib import suppress
from pathlib import Path
from typing import Iterator, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.buffers import SLICE_BYTES, split_into_slices
from tallyhouse.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]
Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

_ARCHIVE = "tallyhouse.zip"
_ADD_PY_FILE_LOCK = threading.Lock()
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = SLICE_BYTES * 19 // 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed.

    Also set a small Arrow batch size unless one is configured, since both the JVM and Python hold each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    sc = spark.sparkContext
    with _ADD_PY_FILE_LOCK:
        if any(path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles):
            return
        package_dir = Path(tallyhouse.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = get_shared_folder(spark).unique_child("code")
        folder.write_file(_ARCHIVE, buffer.getvalue())
        sc.addPyFile((folder / _ARCHIVE).absolute_path())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], ddl: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors first."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_with_memory_cleanup(batches)), ddl)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_text_batches(batches: Batches, column: str = "text") -> Batches:
    """Split batches so that each holds a few megabytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in split_into_slices(batch[column])
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a non-null string or binary column, a few megabytes at a time.

    ``func`` may hold a fixed-size model. It is broadcast, so each worker deserialises it once and retains
    any cached state across tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(ddl)
    def apply_func(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _with_memory_cleanup(batches):
            yield pa.concat_arrays(
                [
                    broadcast_func.value(values[row_slice])
                    for row_slice in split_into_slices(values)
                ]
            )

    return apply_func


def _with_memory_cleanup(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield batches unchanged, releasing memory left over from earlier tasks before the first large batch.

    Spark reuses workers across jobs, and Python's allocators would otherwise retain each job's peak memory.
    """
    for batch in batches:
        if batch.nbytes > SLICE_BYTES // 4:
            gc.collect()
            pa.default_memory_pool().release_unused()
            with suppress(AttributeError, OSError, TypeError):
                ctypes.CDLL(None).malloc_trim(0)
            yield batch
            break
        yield batch
    yield from batches
