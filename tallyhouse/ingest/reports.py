"""Data quality reports that tell senders what to correct in their deliveries. No deliveries are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import count_or_zero
from tallyhouse.ingest.records import (
    ERROR_TYPES,
    KEY_COLUMNS,
    count_errors,
    validate_records,
    compute_row_digests,
    get_max_field_count,
)
from tallyhouse.operators.frames import create_local_dataframe, union_all
from tallyhouse.operators.joins import lookup_join_broadcast_if_small
from tallyhouse.schema import BIGINT, DATE, FEEDS, STAGED_FEEDS, STRING, TableSpec
from tallyhouse.scratch import materialize
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.stored_table import BY_LOAD_DATE, StoredTable
from tallyhouse.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "quarantine",
    {
        "file_id": BIGINT,
        "feed": STRING,
        "ingest_date": DATE,
        "record_text": STRING,
        "fault": STRING,
        "column_name": STRING,
    },
)

_FILE_AND_KEY = ("file_id", *KEY_COLUMNS)
_FIELD_POSITIONS = range(get_max_field_count(STAGED_FEEDS))


def check_deliveries(deliveries: Deliveries) -> DataFrame:
    """Report the arrival status, file count and latest file for each load date and expected feed."""
    feed_col = F.explode(F.lit([feed.name for feed in FEEDS])).alias("feed")
    expected_df = (
        deliveries.files.select("ingest_date")
        .distinct()
        .select("ingest_date", feed_col)
    )
    received_df = (
        deliveries.feed_files()
        .groupBy("ingest_date", "feed")
        .agg(
            F.count("*").alias("files_cnt"),
            F.max("file_id").alias("last_file_id"),
            F.max_by("received_at", "file_id").alias("last_received_at"),
        )
    )
    return expected_df.join(received_df, ["ingest_date", "feed"], "left").select(
        "ingest_date",
        "feed",
        F.col("files_cnt").isNotNull().alias("arrived"),
        count_or_zero("files_cnt"),
        "last_file_id",
        "last_received_at",
    )


def validate_files(deliveries: Deliveries) -> DataFrame:
    """Report record counts by error type for each file of a staged feed, and whether the file is valid."""
    error_count_cols = [f"{error_type}_cnt" for error_type in ERROR_TYPES]
    return (
        _list_feed_files(deliveries)
        .join(
            count_errors(_validate_feed_records(deliveries), ["file_id"]),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "feed",
            "ingest_date",
            *map(count_or_zero, ["records_cnt", *error_count_cols]),
        )
        .withColumn("sound", F.greatest(*error_count_cols) == 0)
    )


def find_duplicate_keys(deliveries: Deliveries) -> DataFrame:
    """Find duplicate keys within each file. ``versions`` is 1 for exact duplicates and higher for conflicting rows."""
    duplicate_keys_df = _find_invalid_record_keys(deliveries).filter("repeated")
    parsed_df = (
        _validate_feed_records(deliveries.among(duplicate_keys_df))
        .filter(F.isnull("fault"))
        .select("feed", *_FILE_AND_KEY, "values")
    )
    return (
        lookup_join_broadcast_if_small(
            parsed_df, duplicate_keys_df, _FILE_AND_KEY, "left_semi"
        )
        .groupBy("file_id", "feed", *KEY_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_distinct("values").alias("versions"))
    )


def check_columns(deliveries: Deliveries) -> DataFrame:
    """Count nulls and values that fail to cast, per file and column. Malformed records are excluded."""
    is_well_formed = ~F.col("fault").eqNullSafe("malformed")
    counts_df = (
        _validate_feed_records(deliveries)
        .groupBy("file_id")
        .agg(
            F.count_if(is_well_formed).alias("checked_cnt"),
            F.array(
                *[
                    F.count_if(F.isnull(f"field_{i}") & is_well_formed)
                    for i in _FIELD_POSITIONS
                ]
            ).alias("nulls"),
            F.array(
                *[
                    F.count_if(F.get("invalid", i) & is_well_formed)
                    for i in _FIELD_POSITIONS
                ]
            ).alias("invalids"),
        )
    )
    column_specs_df = create_local_dataframe(
        deliveries.spark,
        [
            (feed.name, i, name, name in feed.key)
            for feed in STAGED_FEEDS
            for i, name in enumerate(feed.columns)
        ],
        "feed string, position int, column_name string, required boolean",
    )
    count_cols = map(count_or_zero, ["checked_cnt", "null_cnt", "invalid_cnt"])
    return (
        _list_feed_files(deliveries)
        .join(column_specs_df, "feed")
        .join(counts_df, "file_id", "left")
        .withColumns(
            {
                "null_cnt": F.get("nulls", "position"),
                "invalid_cnt": F.get("invalids", "position"),
            }
        )
        .select("file_id", "feed", "column_name", "required", *count_cols)
        .withColumn(
            "passed",
            (F.col("invalid_cnt") == 0)
            & ~(F.col("required") & (F.col("null_cnt") > 0)),
        )
    )


def find_invalid_records(deliveries: Deliveries) -> DataFrame:
    """Return each invalid record unchanged, along with its error type and failing column."""
    invalid_keys_df = _find_invalid_record_keys(deliveries)
    validated_df = _validate_feed_records(deliveries.among(invalid_keys_df)).select(
        *QUARANTINE.columns, *KEY_COLUMNS
    )
    return (
        lookup_join_broadcast_if_small(
            validated_df, invalid_keys_df.filter("repeated"), _FILE_AND_KEY
        )
        .withColumn(
            "fault", F.coalesce("fault", F.when(F.col("repeated"), "duplicate_key"))
        )
        .dropna(subset="fault")
        .select(*QUARANTINE.columns)
    )


def quarantine(deliveries: Deliveries, warehouse: Warehouse) -> StoredTable:
    """Write invalid records to the quarantine table, overwriting existing rows for the same load dates."""
    table = StoredTable(
        warehouse.root / QUARANTINE.name, QUARANTINE, BY_LOAD_DATE
    ).create()
    table.replace(find_invalid_records(deliveries), deliveries.load_dates())
    return table


def diff_redeliveries(deliveries: Deliveries, staging: Staging) -> DataFrame:
    """Count the keys that loading each valid file would add, remove or change in its staged batch.

    A single aggregation by key both compares files with staged batches and detects invalid files.
    """
    files_df = _list_feed_files(deliveries)
    digests_df = union_all(
        compute_row_digests(staging.table(feed), feed) for feed in STAGED_FEEDS
    )
    affected_digests_df = digests_df.filter(
        F.col("ingest_date").isin(deliveries.load_dates())
    )
    existing_df = lookup_join_broadcast_if_small(
        affected_digests_df, files_df, ["feed", "ingest_date"], "inner"
    )
    existing_df = existing_df.withColumnRenamed("digest", "old")
    incoming_df = _validate_feed_records(deliveries).select(
        *_FILE_AND_KEY, "fault", F.col("digest").alias("new")
    )

    new_digest = F.col("new")
    old_digest = F.col("old")
    has_errors = (F.count("fault") > 0) | (F.count(new_digest) > 1)
    diff_conditions = {
        "added_cnt": old_digest.isNull(),
        "removed_cnt": new_digest.isNull(),
        "changed_cnt": new_digest != old_digest,
        "same_cnt": new_digest == old_digest,
    }
    file_diffs_df = (
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*_FILE_AND_KEY)
        .agg(
            has_errors.alias("faulty"),
            F.max(new_digest).alias("new"),
            F.max(old_digest).alias("old"),
        )
        .groupBy("file_id")
        .agg(
            F.bool_or("faulty").alias("faulty"),
            *[F.count_if(cond).alias(name) for name, cond in diff_conditions.items()],
        )
    )
    return (
        files_df.join(file_diffs_df, "file_id", "left")
        .filter(~F.col("faulty").eqNullSafe(True))
        .select("file_id", "feed", "ingest_date", *map(count_or_zero, diff_conditions))
    )


def _list_feed_files(deliveries: Deliveries) -> DataFrame:
    return deliveries.feed_files(STAGED_FEEDS).select("file_id", "feed", "ingest_date")


def _validate_feed_records(deliveries: Deliveries) -> DataFrame:
    return validate_records(deliveries.feed_records(STAGED_FEEDS), STAGED_FEEDS)


def _find_invalid_record_keys(deliveries: Deliveries) -> DataFrame:
    """Return the keys of invalid records, with duplicate keys flagged as ``repeated``.

    This first pass shuffles only keys. Reports then re-read only the invalid files, and the set of
    duplicate keys is usually small enough to broadcast, which avoids shuffling full records.
    """
    keys_df = (
        _validate_feed_records(deliveries)
        .groupBy(*_FILE_AND_KEY)
        .agg(
            (F.count_if(F.isnull("fault")) > 1).alias("repeated"),
            F.count("fault").alias("faults"),
        )
    )
    return materialize(
        keys_df.filter(F.col("repeated") | (F.col("faults") > 0)).drop("faults")
    )
