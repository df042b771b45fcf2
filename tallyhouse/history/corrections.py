"""Detect batches that were reloaded after being merged into a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from tallyhouse.schema import Feed
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.stored_table import StoredTable

_BATCH_VERSIONS_FILE = "_batches.json"


def apply_corrections(
    table: StoredTable,
    staging: Staging,
    feed: Feed,
    high_watermark: date | None,
    restate: Callable[[], object],
) -> bool:
    """Call ``restate`` if a batch up to ``high_watermark`` changed, was deleted or arrived late. Return whether it ran.

    Call this before merging further batches. Their versions are recorded here, after any restatement and before
    the merge, so an interruption at any point cannot cause a correction to be missed.
    """
    metadata = table.folder.read_note(_BATCH_VERSIONS_FILE) or {}
    recorded = {date.fromisoformat(day): version for day, version in metadata.items()}
    current = {
        day: recorded[day] for day in recorded if not staging.is_visible(day)
    } | staging.batch_versions(feed)
    merged_dates = [
        day for day in recorded | current if high_watermark and day <= high_watermark
    ]
    if is_stale := any(recorded.get(day) != current.get(day) for day in merged_dates):
        restate()
    write_batch_versions(table, current)
    return is_stale


def write_batch_versions(table: StoredTable, versions: Mapping[date, str]) -> None:
    """Record the version of each of the table's source batches in a sidecar file."""
    table.folder.write_note(
        _BATCH_VERSIONS_FILE,
        {day.isoformat(): version for day, version in versions.items()},
    )
