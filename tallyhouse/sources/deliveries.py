"""Files delivered by the marketplace that are waiting to be landed."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join_broadcast_if_small
from tallyhouse.operators.sizes import rebalance_if_skewed
from tallyhouse.schema import FEED_BY_NAME, FEEDS, Feed
from tallyhouse.scratch import get_shared_folder
from tallyhouse.sources.filesystem import Folder

FILES_TABLE = "feed_files.parquet"
FILES_DDL = "file_id bigint, file_name string, ingest_date date, received_at timestamp_ntz, header_text string"
RECORDS_TABLE = "feed_records.parquet"
RECORDS_DDL = "file_id bigint, record_text string"


@dataclass(frozen=True)
class DeliveredFile:
    """Metadata for one file of a known feed. A higher ``file_id`` means a later arrival."""

    file_id: int
    feed: Feed
    ingest_date: date
    header_text: str


@dataclass(frozen=True)
class Deliveries:
    """Delivered data: ``files`` has one row per file and ``records`` one row per CSV record, excluding headers.

    ``mingled`` is false if one file's records can be read without scanning those of the other files.
    """

    files: DataFrame
    records: DataFrame
    mingled: bool = True

    @classmethod
    def from_tables(cls, spark: SparkSession, path: str) -> Deliveries:
        """The deliveries kept in a folder as ``feed_files.parquet`` and ``feed_records.parquet``."""
        return cls(
            spark.read.schema(FILES_DDL).parquet(f"{path}/{FILES_TABLE}"),
            spark.read.schema(RECORDS_DDL).parquet(f"{path}/{RECORDS_TABLE}"),
            mingled=not Folder(spark, f"{path}/{RECORDS_TABLE}").partition_values(
                "file_id"
            ),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the deliveries."""
        return self.files.sparkSession

    def for_dates(self, load_dates: Collection[date]) -> Deliveries:
        """Filter to the files for the given load dates."""
        return replace(
            self, files=self.files.filter(F.col("ingest_date").isin(list(load_dates)))
        )

    def among(self, file_ids_df: DataFrame) -> Deliveries:
        """Filter to the files whose ``file_id`` appears in ``file_ids_df``."""
        file_ids = [
            row.file_id for row in file_ids_df.select("file_id").distinct().collect()
        ]
        return replace(self, files=self.files.filter(F.col("file_id").isin(file_ids)))

    def load_dates(self) -> list[date]:
        """Return the distinct load dates of all files, including unrecognized ones, in ascending order."""
        return sorted(
            row.ingest_date
            for row in self.files.select("ingest_date").distinct().collect()
        )

    def feed_files(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the files whose name exactly matches the file name of one of ``feeds``, adding a ``feed`` column."""
        matched_files = self.files.filter(
            F.col("file_name").isin([feed.file_name for feed in feeds])
        )
        return matched_files.withColumn("feed", F.substring_index("file_name", ".", 1))

    def listing(self, feeds: Sequence[Feed] = FEEDS) -> list[DeliveredFile]:
        """List the files of the given feeds in arrival order."""
        rows = (
            self.feed_files(feeds)
            .select("file_id", "feed", "ingest_date", "header_text")
            .collect()
        )
        return [
            DeliveredFile(file_id, FEED_BY_NAME[feed], ingest_date, header)
            for file_id, feed, ingest_date, header in sorted(rows)
        ]

    def records_of(self, *files: DeliveredFile) -> DataFrame:
        """Return the records of the given files. Predicate pushdown skips data with no matching records."""
        return self.records.filter(
            F.col("file_id").isin([file.file_id for file in files])
        )

    def feed_records(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return all records of the given feeds, each with its ``feed`` and ``ingest_date``."""
        files = self.feed_files(feeds).select("file_id", "feed", "ingest_date")
        return lookup_join_broadcast_if_small(
            rebalance_if_skewed(self.records_of(*self.listing(feeds))),
            files,
            "file_id",
            "inner",
        )

    @contextmanager
    def separated(self, files: Sequence[DeliveredFile]) -> Iterator[Deliveries]:
        """Yield these deliveries with the records of ``files`` temporarily partitioned by ``file_id``.

        This avoids a full scan per file. It is skipped if ``mingled`` is false or there are at most two files.
        """
        if not self.mingled or len(files) <= 2:
            yield self
            return
        with get_shared_folder(self.spark).temporary_child("records") as folder:
            self.records_of(*files).write.partitionBy("file_id").mode("append").parquet(
                folder.path
            )
            yield Deliveries(
                self.files,
                self.spark.read.schema(RECORDS_DDL).parquet(folder.path),
                mingled=False,
            )
