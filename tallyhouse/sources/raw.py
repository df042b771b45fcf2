"""The RAW layer: delivered records, unchanged, under ``<feed>/ingest_date=YYYY-MM-DD``.

A batch is a set of UTF-8 CSV part files that each start with the header, plus a manifest. Records
end in CRLF. Any CSV reader can read a batch, and Spark can cut it at any point and recover every
record exactly. Only where CSV itself could not tell the records apart, because a batch has both
broken quoting and a CRLF inside a record, are they followed by enough blank lines to mark their ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import split_record
from tallyhouse.operators.frames import create_local_dataframe, union_all
from tallyhouse.schema import FEEDS, Feed
from tallyhouse.sources.csv_folder import prepend_header
from tallyhouse.sources.csv_lines import read_csv_records
from tallyhouse.sources.deliveries import DeliveredFile
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import DYNAMIC_OVERWRITE_OPTIONS

_MANIFEST = "_manifest.json"
_CRLF = "\r\n"
_EMBEDDED_LINE_ENDINGS_SQL = r"if(contains(record_text, '\r\n'), regexp_extract_all(record_text, '\r\n+', 0), NULL)"
_RECORDS_DDL = "feed string, ingest_date date, record_text string"


@dataclass(frozen=True)
class RawBatch:
    """Metadata for a landed file. ``header_repeats`` counts the records identical to its header.

    ``has_quoted_ends`` is true if the ``record_end`` delimiter also occurs inside quoted fields.
    """

    file: DeliveredFile
    record_end: str
    header_repeats: int
    has_quoted_ends: bool = False

    @property
    def relative_path(self) -> str:
        """The batch directory, relative to the RAW root."""
        return _relative_path(self.file.feed, self.file.ingest_date)


@dataclass(frozen=True)
class RawLayer:
    """Storage for the latest delivery of each feed and load date."""

    root: Folder

    def land(self, file: DeliveredFile, records_df: DataFrame) -> RawBatch:
        """Write a file as the batch for its feed and load date, without validation or a shuffle."""
        return self.land_together({file: records_df})[0]

    def land_together(
        self, records_by_file: Mapping[DeliveredFile, DataFrame]
    ) -> list[RawBatch]:
        """Land files from one feed, each with a distinct load date, in a single write.

        Manifests are written last as commit markers: a batch without one was interrupted and is ignored.
        """
        observations = {file: Observation() for file in records_by_file}

        def build_observed_lines(file: DeliveredFile) -> DataFrame:
            observed_df = records_by_file[file].observe(
                observations[file],
                F.expr("count(*) AS records_cnt"),
                F.count_if(F.col("record_text") == _strip_header_bom(file)).alias(
                    "header_repeats"
                ),
                F.expr(
                    f"max(array_max({_EMBEDDED_LINE_ENDINGS_SQL})) AS longest_ending"
                ),
            )
            return prepend_header(observed_df, file.header_text + _CRLF)

        self._write({file: build_observed_lines(file) for file in observations}, _CRLF)
        return [
            self._complete(file, df, observations[file].get)
            for file, df in records_by_file.items()
        ]

    def batch(self, feed: Feed, ingest_date: date) -> RawBatch | None:
        """Return the batch for a feed and load date, or None if it has not been landed."""
        manifest = (self.root / _relative_path(feed, ingest_date)).read_note(_MANIFEST)
        if manifest is None:
            return None
        file = DeliveredFile(
            manifest.pop("file_id"), feed, ingest_date, manifest.pop("header_text")
        )
        return RawBatch(file, **manifest)

    def batches(self, feeds: Sequence[Feed] = FEEDS) -> list[RawBatch]:
        """List the landed batches, grouped by feed and in ascending load date order."""
        partitions = [
            (feed, day)
            for feed in feeds
            for day in (self.root / feed.name).partition_values("ingest_date")
        ]
        return [
            batch
            for feed, day in partitions
            if (batch := self.batch(feed, date.fromisoformat(day)))
        ]

    def records(self, *batches: RawBatch) -> DataFrame:
        """Read ``feed``, ``ingest_date`` and ``record_text`` from the given batches, excluding headers.

        A task cannot tell whether a line is the first in its part file, so all lines equal to the header
        are filtered out and those delivered as records are restored. Quote-aware parsing is used only
        for batches that need it.
        """
        paths_by_layout = defaultdict(list)
        plain_batches = [batch for batch in batches if not batch.has_quoted_ends]
        for batch in plain_batches:
            paths_by_layout[
                batch.file.feed, _strip_header_bom(batch.file), batch.record_end
            ].append(batch.relative_path)
        dfs = [self._scan(*layout, paths) for layout, paths in paths_by_layout.items()]
        dfs += [
            self._header_repeats(batch)
            for batch in plain_batches
            if batch.header_repeats
        ]
        dfs += [self._parsed(batch) for batch in batches if batch.has_quoted_ends]
        return (
            union_all(dfs)
            if dfs
            else create_local_dataframe(self.root.spark, [], _RECORDS_DDL)
        )

    def _scan(
        self, feed: Feed, header: str, line_sep: str, relative_paths: Sequence[str]
    ) -> DataFrame:
        """Read only the given batch directories, which share a header and record delimiter, in one scan."""
        return (
            self.root.spark.read.schema("value string, ingest_date date")
            .option("basePath", (self.root / feed.name).path)
            .text(
                [(self.root / path).path for path in relative_paths], lineSep=line_sep
            )
            .filter(F.col("value") != header)
            .selectExpr(f"'{feed.name}' AS feed", "ingest_date", "value AS record_text")
        )

    def _header_repeats(self, batch: RawBatch) -> DataFrame:
        return _with_file_metadata(
            batch.file,
            self._repeated(_strip_header_bom(batch.file), batch.header_repeats),
        )

    def _parsed(self, batch: RawBatch) -> DataFrame:
        _, records_df = read_csv_records(self.root / batch.relative_path)
        return _with_file_metadata(batch.file, records_df)

    def _complete(
        self, file: DeliveredFile, records_df: DataFrame, metrics: Mapping[str, Any]
    ) -> RawBatch:
        """Write the manifest, first rewriting the batch if it is empty or CRLF is an ambiguous delimiter."""
        line_sep, has_quoted_line_sep = _CRLF, False
        if not metrics["records_cnt"]:
            self._write({file: self._repeated(file.header_text, 1)}, line_sep)
        elif (
            metrics["longest_ending"]
            and records_df.filter(split_record(F.col("record_text")).isNull()).isEmpty()
        ):
            has_quoted_line_sep = True
        elif metrics["longest_ending"]:
            line_sep = metrics["longest_ending"] + "\n"
            self._write(
                {file: prepend_header(records_df, file.header_text + line_sep)},
                line_sep,
            )

        batch = RawBatch(file, line_sep, metrics["header_repeats"], has_quoted_line_sep)
        manifest = {
            "file_id": file.file_id,
            "header_text": file.header_text,
            "record_end": batch.record_end,
            "header_repeats": batch.header_repeats,
            "has_quoted_ends": batch.has_quoted_ends,
        }
        (self.root / batch.relative_path).write_note(_MANIFEST, manifest)
        return batch

    def _write(
        self, lines_by_file: Mapping[DeliveredFile, DataFrame], line_sep: str
    ) -> None:
        (feed,) = {file.feed for file in lines_by_file}
        lines_df = union_all(
            df.withColumn("ingest_date", F.lit(file.ingest_date.isoformat()))
            for file, df in lines_by_file.items()
        )
        if len(lines_by_file) > 1:
            # Sort explicitly: the writer's implicit sort by date could move a header off its part file's first line.
            numbered_df = lines_df.withColumn(
                "line_no", F.monotonically_increasing_id()
            )
            lines_df = numbered_df.sortWithinPartitions("ingest_date", "line_no").drop(
                "line_no"
            )
        (
            lines_df.write.partitionBy("ingest_date")
            .options(**DYNAMIC_OVERWRITE_OPTIONS, maxRecordsPerFile=0)
            .mode("overwrite")
            .text((self.root / feed.name).path, compression="none", lineSep=line_sep)
        )

    def _repeated(self, line: str, num_rows: int) -> DataFrame:
        range_df = self.root.spark.range(
            num_rows, numPartitions=1 + num_rows // 1_000_000
        )
        return range_df.select(F.lit(line).alias("value"))


def _with_file_metadata(file: DeliveredFile, df: DataFrame) -> DataFrame:
    return df.select(F.lit(file.feed.name), F.lit(file.ingest_date), "*").toDF(
        "feed", "ingest_date", "record_text"
    )


def _relative_path(feed: Feed, ingest_date: date) -> str:
    return f"{feed.name}/ingest_date={ingest_date.isoformat()}"


def _strip_header_bom(file: DeliveredFile) -> str:
    """Return the header without a leading byte order mark, which Spark drops when reading a file."""
    return file.header_text.removeprefix("\ufeff")
