"""Tests for stored tables, the staging reader, the shared folder and databases."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import scratch
from tallyhouse.schema import ORDERS, SELLERS
from tallyhouse.sources.stored_table import SINGLE_PARTITION, Partitioning, StoredTable
from tests.tables import DAY_1, DAY_2, DAY_3, batch, rows


def sellers(spark, *ids_and_dates):
    return batch(spark, SELLERS, "seller_id ingest_date", *ids_and_dates)


def read_seller_ids(table: StoredTable) -> list[str]:
    return sorted(row.seller_id for row in table.read().collect())


def test_replace_overwrites_only_target_partition_and_empty_input_clears_it(
    spark, warehouse
):
    table = warehouse.staged_table(SELLERS)
    table.replace(
        sellers(spark, ("a", DAY_1), ("b", DAY_2), ("c", DAY_2), ("d", DAY_3))
    )
    table.replace(sellers(spark, ("e", DAY_2)), [DAY_2])
    assert read_seller_ids(table) == ["a", "d", "e"]

    table.replace(sellers(spark), [DAY_3])
    assert read_seller_ids(table) == ["a", "e"]
    assert warehouse.staging().newest_date(SELLERS) == DAY_2
    assert warehouse.staging().as_of(DAY_1).newest_date(SELLERS) == DAY_1
    assert warehouse.staging().batch_dates(SELLERS) == [DAY_1, DAY_2]


def test_reads_list_files_only_from_requested_partitions(spark, warehouse):
    table = warehouse.staged_table(SELLERS)
    staging = warehouse.staging()
    table.replace(sellers(spark, ("a", DAY_1), ("b", DAY_2), ("c", DAY_3)))
    bounded_staging = staging.after(DAY_1).as_of(DAY_2)
    for df in (
        table.read([DAY_2]),
        staging.batch(SELLERS, DAY_2),
        bounded_staging.table(SELLERS),
    ):
        assert [Path(file).parent.name for file in df.inputFiles()] == [
            f"ingest_date={DAY_2}"
        ]
    assert staging.as_of(DAY_1).batch(SELLERS, DAY_2).isEmpty()


@pytest.mark.parametrize(
    "partitioning",
    [SINGLE_PARTITION, Partitioning("bucket", "int", "pmod(hash(seller_id), 4)", True)],
)
def test_full_overwrite_removes_old_rows_and_leaves_table_unchanged_on_failure(
    spark, folder, partitioning
):
    table = StoredTable(folder, SELLERS.staged, partitioning).create()
    table.replace(sellers(spark, *[(seller_id, DAY_1) for seller_id in "abcdefgh"]))
    table.replace(sellers(spark, ("z", DAY_2)))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            table.read().withColumn("seller_city", F.raise_error("disk on fire"))
        )
    assert read_seller_ids(table) == ["z"]


def test_merge_interrupted_during_swap_is_recovered_by_next_merge(
    spark, folder, monkeypatch
):
    table = StoredTable(folder, SELLERS.staged).create()
    table.replace(sellers(spark, ("a", DAY_1)))
    original_replace = StoredTable.replace

    def truncate_and_fail(self, df, partitions):
        original_replace(self, df.limit(0), partitions)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "replace", truncate_and_fail)
        table.merge(lambda existing_df: existing_df.union(sellers(spark, ("b", DAY_2))))
    assert read_seller_ids(table) == []

    table.merge(lambda existing_df: existing_df.union(sellers(spark, ("c", DAY_3))))
    assert read_seller_ids(table) == ["a", "b", "c"]


def test_partially_written_json_file_is_treated_as_missing(folder):
    folder.write_note("note.json", {"text": "\ufeffé"})
    assert folder.read_note("note.json") == {"text": "\ufeffé"}
    Path(folder.path, "torn.json").write_text('{"text": ')
    assert folder.read_note("torn.json") is None
    assert folder.read_note("absent.json") is None


def test_temporary_folder_cleanup_preserves_sibling_files(folder):
    folder.write_note("kept.json", {})
    with folder.temporary_child("work") as temp_folder:
        temp_folder.write_note("gone.json", {})
    assert (folder / "kept.json").exists()
    assert not temp_folder.exists()


def test_scratch_folder_uses_configured_shared_folder(spark, tmp_path):
    session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert Path(scratch.new_scratch_folder(session, "rows").path).parent == tmp_path


def test_run_cleans_up_its_own_scratch_data_only_on_success(spark):
    session = spark.newSession()
    existing_df = scratch.materialize(session.range(3))
    with scratch.tidy_run(session):
        successful_run_folder = scratch.new_scratch_folder(session, "rows")
        successful_run_folder.create()
    with pytest.raises(OSError, match="stopped"), scratch.tidy_run(session):
        failed_run_df = scratch.materialize(session.range(2))
        raise OSError("stopped")
    assert (
        existing_df.count(),
        successful_run_folder.exists(),
        failed_run_df.count(),
    ) == (3, False, 2)


def test_shared_folder_must_be_configured_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(session)


@pytest.fixture
def jvm_with_daylight_saving(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield timezone_class
    timezone_class.setDefault(original_timezone)
