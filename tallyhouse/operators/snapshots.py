"""Diffs, change feeds and version history from full snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.counts import sum_counts
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import STRING, TableSpec


def with_adjacent_batches(
    batches: DataFrame, load_dates: Sequence[date], key_cols: Sequence[str]
) -> DataFrame:
    """Annotate each row with the state of its key in the previous and next batches.

    ``load_dates`` are the table's load dates in ascending order. Adds ``previous_ingest_date`` and
    ``next_ingest_date`` (null at either end), ``previous`` (a struct of the attribute columns in the
    previous batch, null if the key was absent) and ``in_next``. One shuffle covers all pairs of
    batches, and it cannot be skewed because a key has at most one row per date.
    """
    calendar = create_local_dataframe(
        batches.sparkSession,
        zip(load_dates, [None, *load_dates], [*load_dates[1:], None], strict=False),
        "ingest_date date, previous_ingest_date date, next_ingest_date date",
    )
    key_window = Window.partitionBy(*key_cols).orderBy("ingest_date")
    with_adjacent = batches.withColumns(
        {
            "_last_seen": F.lag("ingest_date").over(key_window),
            "_next_seen": F.lead("ingest_date").over(key_window),
            "previous": F.lag(
                F.struct(*_get_attribute_columns(batches, key_cols))
            ).over(key_window),
        }
    )
    # The calendar has one row per load date, so it is safe to broadcast.
    return (
        with_adjacent.join(F.broadcast(calendar), "ingest_date")
        .withColumns(
            {
                "previous": F.when(
                    F.col("_last_seen") == F.col("previous_ingest_date"),
                    F.col("previous"),
                ),
                "in_next": F.coalesce(
                    F.col("_next_seen") == F.col("next_ingest_date"), F.lit(False)
                ),
            }
        )
        .drop("_last_seen", "_next_seen")
    )


def build_change_feed(
    batches: DataFrame, load_dates: Sequence[date], key_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive batches.

    A row can produce two changes: an insert or update in its own batch, and a delete in the next.
    """
    attribute_cols = _get_attribute_columns(batches, key_cols)
    previous = F.col("previous")
    changed_cols = F.concat_ws(
        ",",
        *[
            F.when(~previous[name].eqNullSafe(F.col(name)), name)
            for name in attribute_cols
        ],
    )
    upsert_event = F.struct(
        "ingest_date",
        "previous_ingest_date",
        F.when(previous.isNull(), "insert")
        .when(F.col("changed_columns") != "", "update")
        .alias("change_type"),
        "changed_columns",
    )
    delete_event = F.struct(
        F.col("next_ingest_date").alias("ingest_date"),
        F.col("ingest_date").alias("previous_ingest_date"),
        F.when(~F.col("in_next"), "delete").alias("change_type"),
        F.lit(None).cast(STRING).alias("changed_columns"),
    )
    return (
        with_adjacent_batches(batches, load_dates, key_cols)
        .withColumn("changed_columns", F.when(previous.isNotNull(), changed_cols))
        .select(
            F.inline(F.array(upsert_event, delete_event)), *key_cols, *attribute_cols
        )
        .dropna(subset=["ingest_date", "previous_ingest_date", "change_type"])
    )


def versions(
    batches: DataFrame, load_dates: Sequence[date], key_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of consecutive batches in which a key is present and unchanged.

    ``valid_to`` is exclusive, and null for a version still present on the last of ``load_dates``.
    """
    attribute_cols = _get_attribute_columns(batches, key_cols)
    is_new_version = ~F.col("previous").eqNullSafe(F.struct(*attribute_cols))
    key_window = Window.partitionBy(*key_cols).orderBy("ingest_date")
    return (
        with_adjacent_batches(batches, load_dates, key_cols)
        .withColumn(
            "version_no", F.count_if(is_new_version).over(key_window).cast("int")
        )
        .groupBy(*key_cols, *attribute_cols, "version_no")
        .agg(
            F.min("ingest_date").alias("valid_from"),
            F.max_by("next_ingest_date", "ingest_date").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def extend_version_history(
    history: DataFrame,
    batches: DataFrame,
    load_dates: Sequence[date],
    key_cols: Sequence[str],
) -> DataFrame:
    """Incrementally extend the output of ``versions`` with later ``batches``, loaded on ``load_dates``.

    The current versions in ``history`` serve as a baseline snapshot in place of all earlier batches.
    """
    baseline_date = load_dates[0] - timedelta(days=1)
    baseline = (
        history.filter("is_current")
        .withColumn("ingest_date", F.lit(baseline_date))
        .select(*batches.columns)
    )
    history_stats = history.groupBy(*key_cols).agg(
        F.count_if(~F.col("is_current")).alias("_closed"),
        F.max("valid_from").alias("_last_from"),
    )
    updated_versions = (
        versions(baseline.union(batches), [baseline_date, *load_dates], key_cols)
        .join(history_stats, list(key_cols), "left")
        .withColumn(
            "version_no",
            (F.col("version_no") + F.coalesce("_closed", F.lit(0))).cast("int"),
        )
        .withColumn(
            "valid_from",
            F.coalesce(F.nullif("valid_from", F.lit(baseline_date)), "_last_from"),
        )
    )
    return history.filter(~F.col("is_current")).union(
        updated_versions.select(*history.columns)
    )


def diff_snapshots(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key that differs between two snapshots, with ``change_type`` and the ``old`` and ``new`` structs."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*spec.key, F.struct(*spec.columns).alias(name))

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        pack_as_struct(old, "old")
        .join(pack_as_struct(new, "new"), list(spec.key), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("change_type", change_type)
    )


def compare_contents(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with the row count of each side and the number of unmatched rows, counting duplicates."""
    combined = first.withColumn("_first", F.lit(True)).unionByName(
        second.withColumn("_first", F.lit(False))
    )
    row_counts = combined.groupBy(*first.columns).agg(
        F.count_if("_first").alias("_in_first"),
        F.count_if(~F.col("_first")).alias("_in_second"),
    )
    metrics = {
        "rows_first": F.col("_in_first"),
        "rows_second": F.col("_in_second"),
        "differing_rows": F.abs(F.col("_in_first") - F.col("_in_second")),
    }
    return row_counts.agg(
        *[sum_counts(metric).alias(name) for name, metric in metrics.items()]
    )


def _get_attribute_columns(batches: DataFrame, key_cols: Sequence[str]) -> list[str]:
    return [
        column for column in batches.columns if column not in (*key_cols, "ingest_date")
    ]
