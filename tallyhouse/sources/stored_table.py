"""Parquet tables updated through dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.schema import DATE, STRING, TableSpec
from tallyhouse.sources.filesystem import Folder

# Write to a temporary directory and swap partitions in on commit. Skip _SUCCESS, which would be discarded with it.
DYNAMIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_MERGE_METADATA_FILE = "_merge.json"
# Initial number of splits per rebalanced partition; Spark then coalesces or splits them by size.
_SPLITS_PER_PARTITION = 8


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme: an existing column or a non-null SQL expression.

    Set ``regroup`` when each task holds a few rows per partition; it rebalances them to avoid small files.
    """

    column: str
    kind: str
    expression: str | None = None
    regroup: bool = False

    @property
    def value(self) -> Column:
        """The expression for a row's partition value."""
        return F.expr(self.expression or self.column)


# A constant partition lets an otherwise unpartitioned table use Spark's dynamic overwrite commit.
SINGLE_PARTITION = Partitioning("contents", STRING, "'current'")
BY_LOAD_DATE = Partitioning("ingest_date", DATE)
BY_PURCHASE_MONTH = Partitioning(
    "purchase_month",
    STRING,
    "coalesce(left(cast(order_purchase_date AS string), 7), 'unknown')",
    regroup=True,
)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a declared schema.

    Every replacement is a dynamic partition overwrite, so a failed job leaves the existing data
    in place. Concurrent writes to the same partition are not supported.
    """

    folder: Folder
    spec: TableSpec
    partitioning: Partitioning = SINGLE_PARTITION

    def create(self) -> StoredTable:
        """Create an empty table if it does not exist."""
        self.folder.create()
        return self

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or only the given partitions."""
        selected = None if partitions is None else set(map(str, partitions))
        df = self.folder.read_parquet(
            self._on_disk.ddl,
            self.partitioning.column,
            lambda value: selected is None or value in selected,
        )
        return df.select(*self.spec.columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        return sorted(
            row[0]
            for row in df.select(self.partitioning.value.cast(STRING))
            .distinct()
            .collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._laid_out(df).write.partitionBy(self.partitioning.column).mode(
            "append"
        ).parquet(self.folder.path)

    def replace(self, df: DataFrame, partitions: Iterable | None = None) -> None:
        """Overwrite the whole table or the given partitions with ``df``.

        Target partitions that receive no rows are truncated, which a dynamic overwrite alone would not do.
        """
        column = self.partitioning.column
        existing = set(self.folder.partition_values(column))
        target_partitions = (
            existing
            if partitions is None
            else existing.intersection(map(str, partitions))
        )
        output_df = self._laid_out(df)
        observation = Observation()
        (
            output_df.observe(
                observation,
                F.collect_set(column).cast("array<string>").alias("partitions"),
            )
            .write.partitionBy(column)
            .options(**DYNAMIC_OVERWRITE_OPTIONS)
            .mode("overwrite")
            .parquet(self.folder.path)
        )
        for value in target_partitions - set(observation.get["partitions"]):
            output_df.drop(column).limit(0).write.mode("overwrite").parquet(
                (self.folder / f"{column}={value}").path
            )

    def merge(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable | None = None,
    ) -> None:
        """Apply ``transform`` to the whole table or the given partitions and overwrite them with the result.

        The table is both source and target, so it could not be rebuilt if the job failed mid-commit. The
        merged rows are therefore first written to a temporary directory, from which ``recover`` reads them.
        """
        self.recover()
        target_partitions = (
            None if partitions is None else [str(value) for value in partitions]
        )
        merged_df = transform(self.read(target_partitions)).select(*self.spec.columns)
        with (self.folder / "_merges").temporary_child("rows") as temp_dir:
            merged_df.write.mode("append").parquet(temp_dir.path)
            self.folder.write_note(
                _MERGE_METADATA_FILE,
                {"rows": temp_dir.path, "partitions": target_partitions},
            )
            self.recover()

    def recover(self) -> None:
        """Complete a pending merge whose temporary output was written but may not have been committed."""
        if pending := self.folder.read_note(_MERGE_METADATA_FILE):
            self.replace(
                self.folder.spark.read.schema(self.spec.ddl).parquet(pending["rows"]),
                pending["partitions"],
            )
            self.folder.write_note(_MERGE_METADATA_FILE, {})

    def _laid_out(self, df: DataFrame) -> DataFrame:
        cast_exprs = [
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in self._on_disk.columns.items()
        ]
        typed_df = df.withColumn(
            self.partitioning.column, self.partitioning.value
        ).selectExpr(*cast_exprs)
        if not self.partitioning.regroup:
            return typed_df
        salted_df = typed_df.withColumn(
            "_piece", F.pmod(F.xxhash64(*self.spec.key), F.lit(_SPLITS_PER_PARTITION))
        )
        return salted_df.hint("rebalance", self.partitioning.column, "_piece").drop(
            "_piece"
        )

    @property
    def _on_disk(self) -> TableSpec:
        return TableSpec(
            self.spec.name,
            {**self.spec.columns, self.partitioning.column: self.partitioning.kind},
        )
