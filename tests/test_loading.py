"""Tests for staging loads, quarantine and restarts. All records, including the invalid ones, are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.ingest import reports
from tallyhouse.ingest.landing import land_deliveries
from tallyhouse.plans.staging_rebuild import StagingRebuild
from tallyhouse.schema import PAYMENTS, SELLERS
from tallyhouse.sources.filesystem import Folder
from tests.comparison import collect_sorted_tuples
from tests.tables import DAY_1, DAY_2, DAY_3, File, create_deliveries

INVALID_PAYMENTS = {
    "a,1,card,1": ("malformed", None),
    'b,1,"card,1,2': ("malformed", None),
    ',x,card,1,"1,5"': ("bad_value", "payment_sequential"),
    "c,,card,1,2": ("null_key", "payment_sequential"),
    "d,1,card,1,2": ("duplicate_key", None),
    '"d", 01 ,cash,1,2': ("duplicate_key", None),
    "e,1,card,1,oops": ("bad_value", "payment_value"),
}


def test_quarantine_records_reasons_is_idempotent_and_clears_after_correction(
    spark, warehouse, tmp_path
):
    invalid_deliveries = create_deliveries(
        spark,
        tmp_path / "faulty",
        File("payments.csv", DAY_1, [*INVALID_PAYMENTS, "e,1,card,1,2"]),
    )
    reports.quarantine(invalid_deliveries, warehouse)
    quarantined_df = (
        reports.quarantine(invalid_deliveries, warehouse)
        .read()
        .select("record_text", "fault", "column_name")
    )
    assert collect_sorted_tuples(quarantined_df) == sorted(
        (text, *reason) for text, reason in INVALID_PAYMENTS.items()
    )

    corrected_deliveries = create_deliveries(
        spark, tmp_path / "corrected", File("payments.csv", DAY_1, ["e,1,card,1,2"])
    )
    assert reports.quarantine(corrected_deliveries, warehouse).read().isEmpty()


@pytest.fixture
def landed(spark, warehouse, tmp_path):
    records_by_date = {
        DAY_1: ["a,1,x,y", "b,1,x,y"],
        DAY_2: ["broken"],
        DAY_3: ["c,1,x,y"],
    }
    files = [
        File("sellers.csv", day, records) for day, records in records_by_date.items()
    ]
    land_deliveries(
        create_deliveries(spark, tmp_path / "delivered", *files),
        warehouse.raw,
        records_by_date,
    )
    return warehouse


EXPECTED_REBUILT_LOADS = [
    ("sellers", DAY_1, "loaded", 2, 2),
    ("sellers", DAY_2, "rejected", 1, 0),
    ("sellers", DAY_3, "loaded", 1, 1),
]


@pytest.mark.parametrize("stop_after", [0, 2, 3])
def test_restarted_rebuild_processes_only_pending_batches(landed, stop_after):
    StagingRebuild(landed, "repair").run(stop_after)
    restarted = StagingRebuild(landed, "repair")
    assert [batch.file.ingest_date for batch in restarted.run()] == [
        DAY_1,
        DAY_2,
        DAY_3,
    ][stop_after:]
    assert collect_sorted_tuples(restarted.report()) == EXPECTED_REBUILT_LOADS


def test_failure_between_load_and_checkpoint_creates_no_duplicates(landed, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_note", fail_write)
        StagingRebuild(landed, "repair").run()
    restarted = StagingRebuild(landed, "repair")
    assert len(restarted.run()) == 3
    assert collect_sorted_tuples(restarted.report()) == EXPECTED_REBUILT_LOADS


def test_redelivered_batch_becomes_pending_again(spark, landed, tmp_path):
    rebuild = StagingRebuild(landed, "repair")
    rebuild.run()
    corrected_deliveries = create_deliveries(
        spark, tmp_path / "later", File("sellers.csv", DAY_2, ["d,1,x,y"])
    )
    land_deliveries(corrected_deliveries, landed.raw, DAY_2)
    assert [batch.file.ingest_date for batch in rebuild.pending()] == [DAY_2]
