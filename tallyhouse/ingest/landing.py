"""Land deliveries in the RAW layer and inspect its batches."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import count_or_zero
from tallyhouse.ingest.records import count_unparseable, parse_records
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import FEEDS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import DeliveredFile, Deliveries
from tallyhouse.sources.raw import RawBatch, RawLayer

log = logging.getLogger(__name__)

LoadDates = date | str | Iterable[date | str] | None


def parse_load_date(value: date | str) -> date:
    """Parse a load date from a date object or a valid date string in strict ``YYYY-MM-DD`` format."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if (
        isinstance(value, str)
        and (parsed := date.fromisoformat(value)).isoformat() == value
    ):
        return parsed
    raise ValueError(f"a load date must be YYYY-MM-DD, not {value!r}")


def parse_load_dates(load_dates: LoadDates) -> list[date]:
    """Parse one date, or several for a backfill, into a sorted list of distinct dates. None means today."""
    if load_dates is None:
        return [date.today()]
    values = [load_dates] if isinstance(load_dates, date | str) else load_dates
    return sorted({parse_load_date(value) for value in values})


def list_delivered_files(
    deliveries: Deliveries, load_dates: Sequence[date], feeds: Sequence[Feed]
) -> list[list[DeliveredFile]]:
    """List files grouped by feed and date, in arrival order. Logs a warning for missing feeds."""
    files_by_batch = defaultdict(list)
    for file in deliveries.for_dates(load_dates).listing(feeds):
        files_by_batch[file.feed, file.ingest_date].append(file)
    for load_date in load_dates:
        if missing := [
            feed.file_name for feed in feeds if (feed, load_date) not in files_by_batch
        ]:
            log.warning("not delivered for %s: %s", load_date, ", ".join(missing))
    return list(files_by_batch.values())


def land_deliveries(
    deliveries: Deliveries,
    raw: RawLayer,
    load_dates: LoadDates = None,
    feeds: Sequence[Feed] = FEEDS,
) -> list[RawBatch]:
    """Land the latest file for each feed and load date (today by default). Other batches are left unchanged."""
    latest_files = [
        files[-1]
        for files in list_delivered_files(
            deliveries, parse_load_dates(load_dates), feeds
        )
    ]
    with deliveries.separated(latest_files) as source:
        return land_files(source, raw, latest_files)


def land_files(
    deliveries: Deliveries, raw: RawLayer, files: Sequence[DeliveredFile]
) -> list[RawBatch]:
    """Land files concurrently, with one write per feed. Files must be unique by feed and date."""

    def land_feed(feed: Feed) -> list[RawBatch]:
        return raw.land_together(
            {file: deliveries.records_of(file) for file in files if file.feed is feed}
        )

    batches_per_feed = run_concurrently(
        deliveries.spark, land_feed, dict.fromkeys(file.feed for file in files)
    )
    return [batch for batches in batches_per_feed for batch in batches]


def inventory(raw: RawLayer) -> DataFrame:
    """List the batches in the RAW folders, with record counts computed from their files."""
    batches = raw.batches()
    batches_df = create_local_dataframe(
        raw.root.spark,
        [
            (batch.file.feed.name, batch.file.ingest_date, batch.relative_path)
            for batch in batches
        ],
        "feed string, ingest_date date, batch_folder string",
    )
    counts_df = (
        raw.records(*batches)
        .groupBy("feed", "ingest_date")
        .agg(F.count("*").alias("records_cnt"))
    )
    return batches_df.join(counts_df, ["feed", "ingest_date"], "left").select(
        *batches_df.columns, count_or_zero("records_cnt")
    )


def scan_batch(raw: RawLayer, feed: Feed, ingest_date: date) -> DataFrame:
    """Read a RAW batch using the feed's schema. Logs a warning and returns no rows if it is missing or unparseable."""
    empty_df = create_local_dataframe(
        raw.root.spark, [], f"{feed.ddl}, ingest_date date"
    )
    batch = raw.batch(feed, ingest_date)
    if batch is None:
        log.warning("RAW has no %s batch for %s", feed.name, ingest_date)
        return empty_df
    records_df = raw.records(batch)
    if unparseable_count := count_unparseable(records_df, feed):
        log.warning(
            "%s has %d unreadable records", batch.relative_path, unparseable_count
        )
        return empty_df
    return parse_records(records_df, feed)
