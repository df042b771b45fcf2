"""Read the STG layer, where each load date holds a full snapshot of its feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import DATE, ORDERS, Feed
from tallyhouse.sources.filesystem import Folder


class Staging:
    """The staged tables in a folder, each a Parquet file or folder named like ``stg_orders.parquet``.

    The tables look as if nothing had been loaded after ``cutoff`` or before ``since``. A table's newest
    date is looked up once, so that all steps of a job work on the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cutoff: date | None = None,
        since: date | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self.cutoff = cutoff
        self.since = since
        self._newest_dates: dict[Feed, date | None] = {}

    def as_of(self, cutoff: date) -> Staging:
        """Return a reader that excludes batches loaded after ``cutoff``."""
        return Staging(self.spark, self.folder.path, cutoff, self.since)

    def after(self, load_date: date) -> Staging:
        """Return a reader limited to batches loaded after ``load_date``."""
        return Staging(
            self.spark, self.folder.path, self.cutoff, load_date + timedelta(days=1)
        )

    def between(self, start: date, end: date) -> Staging:
        """Return a reader further restricted to load dates from ``start`` to ``end``, inclusive."""
        return Staging(
            self.spark,
            self.folder.path,
            min(end, self.cutoff or end),
            max(start, self.since or start),
        )

    def location(self, feed: Feed) -> Folder:
        """Return the location of the feed's staged table."""
        return self.folder / f"{feed.staged.name}.parquet"

    def table(self, feed: Feed) -> DataFrame:
        """Read all visible batches. Most rows repeat in every snapshot."""
        return self._read(feed, self.is_visible)

    def batch(self, feed: Feed, ingest_date: date | None) -> DataFrame:
        """Read the batch for one load date, returning an empty DataFrame if there is none."""
        df = self._read(feed, lambda day: day == ingest_date)
        return df.filter(F.col("ingest_date") == F.lit(ingest_date).cast(DATE))

    def newest(self, feed: Feed) -> DataFrame:
        """Read the feed's latest batch."""
        return self.batch(feed, self.newest_date(feed))

    def orders_with(self, *feeds: Feed) -> list[DataFrame]:
        """Return the latest orders batch, then each feed's batch for the same date so the snapshots are consistent."""
        return [self.batch(feed, self.newest_date(ORDERS)) for feed in (ORDERS, *feeds)]

    def newest_date(self, feed: Feed) -> date | None:
        """Return the load date of the latest non-empty batch, or None if there is none."""
        if feed not in self._newest_dates:
            self._newest_dates[feed] = next(self._dates_from_newest(feed), None)
        return self._newest_dates[feed]

    def batch_dates(self, feed: Feed) -> list[date]:
        """Return the load dates of non-empty batches in ascending order."""
        return sorted(
            row.ingest_date
            for row in self.table(feed).select("ingest_date").distinct().collect()
        )

    def batch_versions(self, feed: Feed) -> dict[date, str]:
        """Return a change-detection hash per load date, from file names if partitioned and from rows otherwise."""
        location = self.location(feed)
        if partitions := location.partition_values("ingest_date"):
            visible_dates = filter(self.is_visible, map(date.fromisoformat, partitions))
            listings = {
                day: " ".join((location / f"ingest_date={day}").children())
                for day in visible_dates
            }
            return {
                day: sha256(listing.encode()).hexdigest()
                for day, listing in listings.items()
            }
        digest = F.bit_xor(F.xxhash64(*map(F.xxhash64, feed.columns)))
        return dict(
            self.table(feed).groupBy("ingest_date").agg(F.hex(digest)).collect()
        )

    def is_visible(self, load_date: date) -> bool:
        """Return whether a load date is between ``since`` and ``cutoff``, inclusive."""
        return (self.since or load_date) <= load_date <= (self.cutoff or load_date)

    def _dates_from_newest(self, feed: Feed) -> Iterator[date]:
        """Iterate over non-empty load dates, latest first, checking partitions lazily to avoid reading old batches."""
        partitions = self.location(feed).partition_values("ingest_date")
        if not partitions:
            return reversed(self.batch_dates(feed))
        visible_dates = filter(
            self.is_visible, map(date.fromisoformat, reversed(partitions))
        )
        return (day for day in visible_dates if not self.batch(feed, day).isEmpty())

    def _read(self, feed: Feed, date_filter: Callable[[date], bool]) -> DataFrame:
        df = self.location(feed).read_parquet(
            feed.staged.ddl,
            "ingest_date",
            lambda value: date_filter(date.fromisoformat(value)),
        )
        if self.since is not None:
            df = df.filter(F.col("ingest_date") >= self.since)
        return (
            df
            if self.cutoff is None
            else df.filter(F.col("ingest_date") <= self.cutoff)
        )
