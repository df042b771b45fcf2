"""Helpers for writing files directly from tasks, in formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns one row per file. Spark commits the rows of one
successful attempt to the folder's manifest, and readers only open files listed there. Orphaned files from failed
or speculative attempts are therefore never read, and no file needs renaming.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.filesystem import Folder

MANIFEST = "manifest"


def require_empty_folder(folder: Folder) -> str:
    """Return the absolute path of an output folder, which must be missing or empty to prevent overwrites."""
    if folder.exists() and folder.children():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.absolute_path()


def new_file_name(file_index: int, suffix: str) -> str:
    """Generate a unique file name for the current task, relative to the output folder."""
    return f"data/{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing without compression."""
    filesystem, path = _resolve(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing. The rows are so small that Spark would otherwise process them in a single task."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession))


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
