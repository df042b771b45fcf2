"""Incrementally update the order fact, rewriting only the monthly partitions that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.core.facts import checked_order_fact, note_origin
from tallyhouse.operators.snapshots import diff_snapshots
from tallyhouse.schema import FACT_ORDERS, ORDERS
from tallyhouse.scratch import materialize
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def merge_order_fact(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Merge the latest orders snapshot into the stored order fact and return the applied changes.

    Change rows contain the new values, or the old values for deletes. The diff is computed against the
    stored table, regardless of its source batch, so the merge is idempotent.
    """
    table = warehouse.core_table(FACT_ORDERS)
    table.recover()
    changes = materialize(
        diff_snapshots(table.read(), checked_order_fact(staging), FACT_ORDERS)
    )
    old_rows = changes.filter(F.col("old").isNotNull()).select("old.*")
    new_rows = changes.filter(F.col("new").isNotNull()).select("new.*")
    if partitions := table.partitions_of(old_rows.unionByName(new_rows)):
        table.merge(
            lambda target: target.join(old_rows, "order_id", "left_anti").unionByName(
                new_rows
            ),
            partitions,
        )
    note_origin(table, staging.newest_date(ORDERS))
    return changes.select("change_type", F.coalesce("new", "old").alias("row")).select(
        "change_type", "row.*"
    )
