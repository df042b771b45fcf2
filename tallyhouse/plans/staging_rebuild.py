"""Resumable rebuild of the staging tables using only the RAW layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.ingest.loading import load_batches
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.quality.volumes import collect_batch_row_counts
from tallyhouse.schema import STAGED_FEEDS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import DeliveredFile
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.raw import RawBatch
from tallyhouse.sources.warehouse import Warehouse

# Maximum number of batches loaded together per feed, which bounds the work repeated after an interruption.
_BATCHES_PER_STEP = 8


@dataclass(frozen=True)
class StagingRebuild:
    """A rebuild that tracks progress in a ledger in the warehouse, so any process can resume it by name.

    A batch is recorded in the ledger only after it is loaded. If the run stops between the two steps,
    the next run reloads it. This is safe because loads are idempotent: each overwrites its batch.
    """

    warehouse: Warehouse
    name: str

    def run(self, stop_after: int | None = None) -> list[RawBatch]:
        """Load the pending batches, at most ``stop_after`` if given, and return those processed."""
        pending_batches = self.pending()[:stop_after]
        run_concurrently(
            self.warehouse.spark,
            lambda feed: self._finish(feed, pending_batches),
            STAGED_FEEDS,
        )
        return pending_batches

    def pending(self) -> list[RawBatch]:
        """Return the RAW batches that have no ledger entry or were landed again since it was written."""
        return [batch for batch in self._batches() if self._entry(batch) is None]

    def report(self) -> DataFrame:
        """Return each completed batch's outcome and record count, and the current staging row count for its date."""
        entries = {
            (batch.file.feed, batch.file.ingest_date): self._entry(batch)
            for batch in self._batches()
        }
        row_counts = collect_batch_row_counts(
            self.warehouse.staging(), {ingest_date for _, ingest_date in entries}
        )
        rows = [
            (
                feed.name,
                ingest_date,
                entry["outcome"],
                entry["records_cnt"],
                row_counts[feed, ingest_date],
            )
            for (feed, ingest_date), entry in entries.items()
            if entry
        ]
        ddl = "feed string, ingest_date date, outcome string, records_cnt bigint, stored_rows bigint"
        return create_local_dataframe(self.warehouse.spark, rows, ddl)

    @property
    def _ledger(self) -> Folder:
        return self.warehouse.root / "rebuilds" / self.name

    def _batches(self) -> list[RawBatch]:
        return self.warehouse.raw.batches(STAGED_FEEDS)

    def _finish(self, feed: Feed, pending_batches: Sequence[RawBatch]) -> None:
        batches = [batch for batch in pending_batches if batch.file.feed is feed]
        for start in range(0, len(batches), _BATCHES_PER_STEP):
            for result in load_batches(
                self.warehouse, feed, batches[start : start + _BATCHES_PER_STEP]
            ):
                file = result.file
                entry = {
                    "file_id": file.file_id,
                    "outcome": result.outcome,
                    "records_cnt": result.records_cnt,
                }
                self._ledger.write_note(_ledger_entry_name(file), entry)

    def _entry(self, batch: RawBatch) -> dict | None:
        entry = self._ledger.read_note(_ledger_entry_name(batch.file))
        return entry if entry and entry["file_id"] == batch.file.file_id else None


def _ledger_entry_name(file: DeliveredFile) -> str:
    return f"{file.feed.name}-{file.ingest_date}.json"
