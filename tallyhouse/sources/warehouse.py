"""Warehouse layers and their table locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    STAGED_FEEDS,
    Feed,
    TableSpec,
)
from tallyhouse.scratch import new_scratch_folder
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.raw import RawLayer
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.stored_table import (
    BY_LOAD_DATE,
    BY_PURCHASE_MONTH,
    SINGLE_PARTITION,
    StoredTable,
)

# Partition fact tables by month, since corrections affect recent purchases and reports filter by period.
_CORE_PARTITIONING = {
    FACT_ORDERS: BY_PURCHASE_MONTH,
    FACT_ORDER_ITEMS: BY_PURCHASE_MONTH,
}
_COLUMNS_METADATA_FILE = "_columns.json"


class Warehouse:
    """A root directory containing the ``raw``, ``stg``, ``core`` and ``marts`` layers.

    Missing tables are created empty on first access.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, str(path))
        self.raw = RawLayer(self.root / "raw")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)

    def staging(self) -> Staging:
        """Return a reader for the current state of the STG layer."""
        for feed in STAGED_FEEDS:
            self.staged_table(feed)
        return self._staging()

    def staged_table(self, feed: Feed) -> StoredTable:
        """Return a feed's STG table, partitioned by load date."""
        return StoredTable(
            self._staging().location(feed), feed.staged, BY_LOAD_DATE
        ).create()

    def core_table(self, spec: TableSpec) -> StoredTable:
        """Return a dimension or fact table."""
        return StoredTable(
            self.root / "core" / spec.name,
            spec,
            _CORE_PARTITIONING.get(spec, SINGLE_PARTITION),
        ).create()

    def has_core_table(self, spec: TableSpec) -> bool:
        """Return whether a dimension or fact table exists."""
        return (self.root / "core" / spec.name).exists()

    def mart_table(self, spec: TableSpec) -> StoredTable:
        """Return the mart table that stores a report."""
        return StoredTable(self.root / "marts" / spec.name, spec).create()

    def publish(self, spec: TableSpec, df: DataFrame) -> StoredTable:
        """Overwrite a mart with ``df`` and save its schema alongside it, so readers do not need the spec."""
        table = self.mart_table(spec)
        table.replace(df)
        table.folder.write_note(_COLUMNS_METADATA_FILE, dict(spec.columns))
        return table

    def published(self) -> list[StoredTable]:
        """List the published marts, sorted by name."""
        marts_dir = self.root / "marts"
        schemas = {
            name: (marts_dir / name).read_note(_COLUMNS_METADATA_FILE)
            for name in marts_dir.children()
        }
        return [
            self.mart_table(TableSpec(name, columns))
            for name, columns in schemas.items()
            if columns
        ]

    def import_staging(
        self, source: Staging, feeds: Sequence[Feed] = STAGED_FEEDS
    ) -> None:
        """Overwrite the feeds' STG tables with the batches from ``source``."""
        run_concurrently(
            self.spark,
            lambda feed: self.staged_table(feed).replace(source.table(feed)),
            feeds,
        )

    def _staging(self) -> Staging:
        return Staging(self.spark, (self.root / "stg").path)
