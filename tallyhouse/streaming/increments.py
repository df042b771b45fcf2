"""Read a Parquet table as a stream and process the available data in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import Folder

MAX_BYTES_PER_MICRO_BATCH = 256 * 1024**3


def read_table_stream(
    location: Folder, ddl: str, bytes_per_increment: int = MAX_BYTES_PER_MICRO_BATCH
) -> DataFrame:
    """Read a Parquet file or directory as a stream, splitting any backlog into micro-batches of whole files."""
    reader = location.spark.readStream.schema(ddl).option(
        "maxBytesPerTrigger", bytes_per_increment
    )
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    parent, separator, name = location.path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def delivered_ms() -> Column:
    """Return the source file's modification time, which distinguishes a corrected batch from the original."""
    return F.unix_millis("_metadata.file_modification_time").alias("delivered_ms")


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: Folder,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch not yet committed in ``checkpoint_dir``, then stop.

    After a failure Spark replays the uncommitted micro-batch with the same rows and batch ID,
    so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir.path
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
