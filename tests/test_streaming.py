"""Test that streaming jobs produce the same tables regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import definition
from tallyhouse.schema import ORDER_ITEMS, ORDERS
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.increments import read_table_stream
from tallyhouse.streaming.orders import count_daily_orders, track_current_orders
from tallyhouse.streaming.orphans import track_orphan_items
from tests.comparison import assert_matches_reference_sql, collect_sorted_tuples
from tests.tables import DAY_1, DAY_2, DAY_3, DAY_4, batch

NUM_BATCHES = 3


class StreamingInputDirectory:
    """A streaming source directory that receives a table's rows in random order, one file at a time."""

    def __init__(self, spark, source: str, folder: Path, ddl: str) -> None:
        table = pq.read_table(source)
        shuffled_indices = Random(source[-20:]).sample(
            range(table.num_rows), table.num_rows
        )
        self.parts = [
            table.take(shuffled_indices[i::NUM_BATCHES]) for i in range(NUM_BATCHES)
        ]
        self.folder = folder
        folder.mkdir()
        self.stream = read_table_stream(
            Folder(spark, str(folder)), ddl, bytes_per_increment=1
        )

    def deliver(self) -> None:
        pq.write_table(
            self.parts.pop(), self.folder / f"part-{len(self.parts)}.parquet"
        )


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that processes the first batch, fails right after writing the second, and restarts the job."""
    original_replace = StoredTable.replace

    def write_and_fail(self, *args):
        original_replace(self, *args)
        raise OSError("stopped before the increment was marked as done")

    def run(job, *input_dirs: StreamingInputDirectory):
        for input_dir in input_dirs:
            input_dir.deliver()
        job()
        for input_dir in input_dirs * (NUM_BATCHES - 1):
            input_dir.deliver()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(StoredTable, "replace", write_and_fail)
            job()
        return job()

    return run


@pytest.fixture
def orders(spark, awkward_dir, tmp_path) -> StreamingInputDirectory:
    return StreamingInputDirectory(
        spark,
        f"{awkward_dir}/stg_orders.parquet",
        tmp_path / "orders",
        ORDERS.staged.ddl,
    )


def test_older_row_does_not_overwrite_newer_row(
    awkward_dir, orders, folder, run_with_stops
):
    table = run_with_stops(lambda: track_current_orders(orders.stream, folder), orders)
    assert_matches_reference_sql(table.read(), awkward_dir, "stream_current_orders")


def test_order_is_counted_once_per_day(awkward_dir, orders, folder, run_with_stops):
    table = run_with_stops(lambda: count_daily_orders(orders.stream, folder), orders)
    assert_matches_reference_sql(table.read(), awkward_dir, "stream_daily_new_orders")


def test_items_and_headers_match_in_any_arrival_order(
    spark, awkward_dir, orders, tmp_path, folder, run_with_stops
):
    items = StreamingInputDirectory(
        spark,
        f"{awkward_dir}/stg_order_items.parquet",
        tmp_path / "items",
        ORDER_ITEMS.staged.ddl,
    )
    table = run_with_stops(
        lambda: track_orphan_items(items.stream, orders.stream, folder), items, orders
    )
    assert_matches_reference_sql(table.read(), awkward_dir, "stream_orphan_items")


def test_orphan_resolution_updates_as_order_headers_arrive(spark, warehouse, folder):
    items = warehouse.staged_table(ORDER_ITEMS)
    headers = warehouse.staged_table(ORDERS)
    items.append(
        batch(spark, ORDER_ITEMS, "order_id order_item_id ingest_date", ("o", 1, DAY_2))
    )
    for header_date, expected in [
        (DAY_1, [(None,)]),
        (DAY_4, [(DAY_4,)]),
        (DAY_3, [(DAY_3,)]),
        (DAY_2, []),
    ]:
        headers.append(batch(spark, ORDERS, "order_id ingest_date", ("o", header_date)))
        streams = [
            read_table_stream(table.folder, table.spec.ddl)
            for table in (items, headers)
        ]
        assert (
            collect_sorted_tuples(
                track_orphan_items(*streams, folder)
                .read()
                .select("resolved_ingest_date")
            )
            == expected
        )


def test_corrected_batch_replaces_its_rows_in_both_tables(spark, warehouse, folder):
    items = warehouse.staged_table(ORDER_ITEMS)
    headers = warehouse.staged_table(ORDERS)
    for status, price in [("shipped", Decimal(99)), ("canceled", Decimal(10))]:
        items.replace(
            batch(
                spark, ORDER_ITEMS, "order_id order_item_id price", ("orphan", 1, price)
            ),
            [DAY_1],
        )
        headers.replace(
            batch(spark, ORDERS, "order_id order_status", ("o", status)), [DAY_1]
        )
        streams = [
            read_table_stream(table.folder, table.spec.ddl)
            for table in (items, headers)
        ]
        orphans = track_orphan_items(*streams, folder / "a")
        current = track_current_orders(streams[1], folder / "b")
        assert collect_sorted_tuples(orphans.read().select("price")) == [(price,)]
        assert collect_sorted_tuples(current.read().select("order_status")) == [
            (status,)
        ]


def test_small_micro_batch_writes_only_its_own_rows(spark, warehouse, folder):
    headers = warehouse.staged_table(ORDERS)
    for day, num_rows in [(DAY_1, 500), (DAY_2, 20)]:
        existing_files = set(Path(folder.path).rglob("*.parquet"))
        headers.append(
            batch(
                spark,
                ORDERS,
                "order_id ingest_date",
                *[(str(i), day) for i in range(num_rows)],
            )
        )
        current = track_current_orders(
            read_table_stream(headers.folder, headers.spec.ddl), folder
        )
        new_files = set(Path(folder.path).rglob("*.parquet")) - existing_files
        assert sum(pq.read_metadata(file).num_rows for file in new_files) == num_rows
    assert collect_sorted_tuples(current.read().groupBy("ingest_date").count()) == [
        (DAY_1, 480),
        (DAY_2, 20),
    ]
