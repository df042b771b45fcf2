"""Parse streaming order item records. Invalid records are quarantined without blocking the rest of their file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.records import validate_records, typed_columns
from tallyhouse.ingest.reports import QUARANTINE
from tallyhouse.schema import BIGINT, ORDER_ITEMS, TableSpec
from tallyhouse.scratch import cached
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import Partitioning, StoredTable
from tallyhouse.streaming.increments import process_available_batches

TYPED_ITEMS = TableSpec("items", {"file_id": BIGINT, **ORDER_ITEMS.staged.columns})

_BY_MICRO_BATCH = Partitioning("increment", BIGINT)


class IngestedItems(NamedTuple):
    """Output tables for valid and quarantined records."""

    items: StoredTable
    quarantine: StoredTable


def ingest_items(
    records_df: DataFrame, files_df: DataFrame, state_dir: Folder
) -> IngestedItems:
    """Append streaming item records to the typed table or the quarantine table in ``state_dir``.

    Each micro-batch overwrites its own partition in both tables, so replays are idempotent.
    """
    items, quarantine = (
        StoredTable(state_dir / spec.name, spec, _BY_MICRO_BATCH).create()
        for spec in (TYPED_ITEMS, QUARANTINE)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_records(
            Deliveries(files_df, batch_df).feed_records([ORDER_ITEMS]), [ORDER_ITEMS]
        )
        df = validated_df.select(
            *QUARANTINE.columns,
            *typed_columns(ORDER_ITEMS),
            F.lit(batch_id).alias("increment"),
        )
        is_invalid = F.col("fault").isNotNull()
        with cached(
            df.withColumn("record_text", F.when(is_invalid, F.col("record_text")))
        ) as parsed_df:
            items.replace(parsed_df.filter(~is_invalid), [batch_id])
            quarantine.replace(parsed_df.filter(is_invalid), [batch_id])

    process_available_batches(records_df, state_dir / "progress", write_batch)
    return IngestedItems(items, quarantine)
