"""Helpers for writing small test input tables. Rows are dicts, and omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema
from tallyhouse.sources.deliveries import FILES_DDL, RECORDS_DDL, Deliveries

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2025, 12, day) for day in (1, 2, 3, 4))

FILES, RECORDS = (
    dict(column.split() for column in ddl.split(", "))
    for ddl in (FILES_DDL, RECORDS_DDL)
)

_ARROW_TYPES = {
    schema.STRING: pa.string(),
    schema.INT: pa.int32(),
    schema.BIGINT: pa.int64(),
    schema.DATE: pa.date32(),
    schema.TIMESTAMP_NTZ: pa.timestamp("us"),
    schema.MONEY: pa.decimal128(12, 2),
}


class File(NamedTuple):
    """A delivered file. File IDs are assigned sequentially in list order, starting at 1."""

    name: str
    ingest_date: date
    records: Sequence[str]
    header: str = "header"


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def write_tables(
    folder: Path, files: Sequence[File] = (), **rows_by_feed: Iterable[Mapping]
) -> str:
    """Write the delivery and staging tables as Parquet. Feeds missing from ``rows_by_feed`` get empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in schema.STAGED_FEEDS:
        table = create_arrow_table(feed.staged.columns, rows_by_feed.get(feed.name, []))
        pq.write_table(table, folder / f"{feed.staged_as}.parquet")
    file_rows = [
        dict(
            zip(
                FILES,
                (
                    file_id,
                    file.name,
                    file.ingest_date,
                    datetime(2025, 12, 6, file_id % 24),
                    file.header,
                ),
                strict=True,
            )
        )
        for file_id, file in enumerate(files, 1)
    ]
    record_rows = [
        {"file_id": file_id, "record_text": text}
        for file_id, file in enumerate(files, 1)
        for text in file.records
    ]
    pq.write_table(create_arrow_table(FILES, file_rows), folder / "feed_files.parquet")
    pq.write_table(
        create_arrow_table(RECORDS, record_rows), folder / "feed_records.parquet"
    )
    return str(folder)


def create_deliveries(spark: SparkSession, folder: Path, *files: File) -> Deliveries:
    return Deliveries.from_tables(spark, write_tables(folder, files))


def rows(columns: str, *values: Sequence, **constants: object) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row, adding ``constants`` to each."""
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


def batch(
    spark: SparkSession, feed: schema.Feed, columns: str, *values: Sequence
) -> DataFrame:
    """Create a DataFrame with the feed's staging schema. ``ingest_date`` defaults to ``DAY_1``."""
    staged_rows = [{"ingest_date": DAY_1} | row for row in rows(columns, *values)]
    return spark.createDataFrame(
        create_arrow_table(feed.staged.columns, staged_rows), feed.staged.ddl
    )
