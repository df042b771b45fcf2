"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_single_process
from tallyhouse.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "tallyhouse.run.folder"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder set in ``spark.checkpoint.dir``, falling back to the context's checkpoint directory.

    Both may be unset only in local mode, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return the output folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else new_scratch_folder(spark, label)


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named scratch folder under the shared folder."""
    parent = get_shared_folder(spark)
    run_name = spark.conf.get(_RUN_FOLDER_SETTING, None)
    return (parent / run_name if run_name else parent).unique_child(label)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch folders under a new run folder, which is deleted if the block succeeds.

    DataFrames created in the block may read from that folder, so write or show them before it exits.
    """
    with get_shared_folder(spark).temporary_child("run") as folder:
        spark.conf.set(_RUN_FOLDER_SETTING, folder.name)
        try:
            yield
        finally:
            spark.conf.unset(_RUN_FOLDER_SETTING)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so downstream plans get accurate sizes and pruned scans."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
