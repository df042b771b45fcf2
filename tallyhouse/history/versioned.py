"""SCD Type 2 dimensions that keep every version of a row for point-in-time queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import functions as F

from tallyhouse.history.corrections import apply_corrections
from tallyhouse.operators.snapshots import extend_version_history, versions
from tallyhouse.schema import BOOLEAN, DATE, INT, PRODUCTS, SELLERS, Feed, TableSpec
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class VersionedDimension:
    """A CORE table holding the SCD Type 2 history of one feed."""

    name: str
    feed: Feed

    @cached_property
    def spec(self) -> TableSpec:
        """Table spec with the feed's columns, followed by the version number and validity columns."""
        version_columns = {
            "version_no": INT,
            "valid_from": DATE,
            "valid_to": DATE,
            "is_current": BOOLEAN,
        }
        return TableSpec(
            self.name,
            {**self.feed.columns, **version_columns},
            (*self.feed.key, "version_no"),
        )

    def rebuild(self, staging: Staging, warehouse: Warehouse) -> StoredTable:
        """Rebuild the history from all staged batches, picking up any corrections to old batches."""
        table = warehouse.core_table(self.spec)
        table.recover()
        table.replace(
            versions(
                staging.table(self.feed), staging.batch_dates(self.feed), self.feed.key
            )
        )
        return table

    def extend(self, staging: Staging, warehouse: Warehouse) -> StoredTable:
        """Update the history incrementally, reading only batches after the last recorded change.

        Falls back to a full rebuild if an earlier batch has been corrected.
        """
        table = warehouse.core_table(self.spec)
        table.recover()
        last_change_date = (
            table.read().agg(F.max(F.coalesce("valid_to", "valid_from"))).first()[0]
        )
        if apply_corrections(
            table,
            staging,
            self.feed,
            last_change_date,
            lambda: self.rebuild(staging, warehouse),
        ):
            return table
        new_batches = staging.after(last_change_date) if last_change_date else staging
        if dates := new_batches.batch_dates(self.feed):
            table.merge(
                lambda history: extend_version_history(
                    history, new_batches.table(self.feed), dates, self.feed.key
                )
            )
        return table


PRODUCT_HISTORY = VersionedDimension("dim_product_history", PRODUCTS)
SELLER_HISTORY = VersionedDimension("dim_seller_history", SELLERS)
