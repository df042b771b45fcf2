"""Read deliveries from a folder of CSV files, and write batches in the same format.

A feed is either a single file or a folder of part files that each start with the header.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import join_record
from tallyhouse.operators.frames import create_local_dataframe, union_all
from tallyhouse.operators.ordering import row_index_in_partition
from tallyhouse.schema import FEEDS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_lines import read_csv_records
from tallyhouse.sources.deliveries import FILES_DDL, RECORDS_DDL, Deliveries
from tallyhouse.sources.filesystem import Folder


def read_csv_folder(
    folder: Folder, load_date: date, file_names: Mapping[str, str] | None = None
) -> Deliveries:
    """Read the feeds in ``folder`` as a delivery for ``load_date``, without modifying the files.

    Each feed is read from ``<feed>.csv`` unless ``file_names`` overrides the name.
    """
    if not folder.exists():
        raise FileNotFoundError(f"there is no delivery folder {folder.path}")
    spark = folder.spark
    paths = {
        feed: folder / (file_names or {}).get(feed.name, feed.file_name)
        for feed in FEEDS
    }

    def read_feed(feed_index: int) -> tuple[tuple, DataFrame]:
        feed = FEEDS[feed_index]
        modified_ms = paths[feed].modified_ms()
        file_id = modified_ms * len(FEEDS) + feed_index
        header, records = read_csv_records(paths[feed])
        received_at = datetime.fromtimestamp(modified_ms / 1000, UTC).replace(
            tzinfo=None
        )
        file_metadata = (file_id, feed.file_name, load_date, received_at, header)
        return file_metadata, records.select(
            F.lit(file_id).cast("bigint").alias("file_id"), "record_text"
        )

    results = run_concurrently(
        spark,
        read_feed,
        [index for index, feed in enumerate(FEEDS) if paths[feed].exists()],
    )
    return Deliveries(
        create_local_dataframe(
            spark, [file_metadata for file_metadata, _ in results], FILES_DDL
        ),
        union_all(
            [
                create_local_dataframe(spark, [], RECORDS_DDL),
                *[records for _, records in results],
            ]
        ),
        mingled=False,
    )


def write_csv_feed(batch: DataFrame, feed: Feed, folder: Folder) -> None:
    """Write typed rows as part files in a new ``<feed>.csv`` subfolder. The rows round-trip unchanged on load."""
    records = batch.select(join_record(map(F.col, feed.columns)).alias("record_text"))
    lines = prepend_header(records, ",".join(feed.columns) + "\n")
    lines.write.option("maxRecordsPerFile", 0).text(
        (folder / feed.file_name).path, lineSep="\n"
    )


def prepend_header(records: DataFrame, header_line: str) -> DataFrame:
    """Prepend a newline-terminated header to the first ``record_text`` of each partition, and so of each part file."""
    prefix = F.when(row_index_in_partition() == 0, header_line).otherwise("")
    return records.select(F.concat(prefix, "record_text").alias("value"))
