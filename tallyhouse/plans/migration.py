"""Migrate a warehouse's staging layer from a relational database."""

from __future__ import annotations

from tallyhouse.plans.bootstrap import STAGED_TABLES
from tallyhouse.sources.database import Database
from tallyhouse.sources.warehouse import Warehouse


def import_database(
    database: Database, warehouse: Warehouse, schema: str = "stg"
) -> None:
    """Overwrite each staging table, including all its batches, with the source table of the same SQL name.

    Tables are imported sequentially to stay within the database's connection limit.
    Reads are partitioned by key, so even a single batch uses all connections.
    """
    for name, feed in STAGED_TABLES.items():
        warehouse.staged_table(feed).replace(
            database.read(f"{schema}.{name}", split_by=feed.key[0])
        )
