"""Tests for rebuilding and merging the CORE tables."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tallyhouse import schema
from tallyhouse.core import locations
from tallyhouse.history import products
from tallyhouse.history.versioned import PRODUCT_HISTORY
from tallyhouse.ingest.landing import land_deliveries
from tallyhouse.sources.staging import Staging
from tests.comparison import assert_matches_reference_sql, collect_sorted_tuples
from tests.tables import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    File,
    batch,
    create_deliveries,
    rows,
    write_tables,
)

ITEM_COLUMNS = "order_id order_item_id price freight_value"
PAYMENT_COLUMNS = (
    "order_id payment_sequential payment_type payment_installments payment_value"
)


def test_locations_are_robust_to_outliers_and_use_latest_valid_batch(
    spark, warehouse, tmp_path
):
    # Synthetic records: a duplicate, an outlier on another continent, two invalid points and a truncated export.
    points = [
        "01,1,10,town,ST",
        "01,1,10,town,ST",
        "01,2,11,town,ST",
        "01,80,-170,Town,ST",
        "01,91,0,x,x",
        "02,,5,y,y",
    ]
    records_by_date = {DAY_1: ["09,0,0,,"], DAY_2: points, DAY_3: ["01,1"], DAY_4: []}
    files = [
        File("geolocation.csv", day, records)
        for day, records in records_by_date.items()
    ]
    land_deliveries(
        create_deliveries(spark, tmp_path, *files), warehouse.raw, records_by_date
    )
    assert collect_sorted_tuples(locations.rebuild_locations(warehouse).read()) == [
        ("01", "town", "ST", 3, 2, 10)
    ]
    assert collect_sorted_tuples(
        locations.rebuild_locations(warehouse, DAY_1).read()
    ) == [("09", None, None, 1, 0, 0)]


@pytest.fixture
def catalogue(spark, tmp_path):
    """Stage product snapshots: m changes and reverts, z is missing from one batch, and a is added late, then removed."""
    snapshots = {
        DAY_1: {"m": "toys", "z": "books"},
        DAY_2: {"m": None, "a": "games"},
        DAY_3: {"m": "toys", "z": "books"},
        DAY_4: {"m": "toys", "z": None},
    }
    product_rows = [
        (day, *product)
        for day, snapshot in snapshots.items()
        for product in snapshot.items()
    ]
    data_dir = write_tables(
        tmp_path,
        products=rows("ingest_date product_id product_category_name", *product_rows),
    )
    return Staging(spark, data_dir)


def test_surrogate_keys_are_stable_across_gaps_restarts_and_repeated_merges(
    catalogue, warehouse, monkeypatch
):
    columns = [
        "product_sk",
        "product_id",
        "product_category_name",
        "src_ingest_date",
        "is_active",
    ]
    table = products.merge_product_batches(catalogue.as_of(DAY_2), warehouse)
    assert collect_sorted_tuples(table.read().select(columns)) == [
        (1, "m", None, DAY_2, True),
        (2, "z", "books", DAY_1, False),
        (3, "a", "games", DAY_2, True),
    ]

    read_dates, read_batch = [], catalogue.batch
    monkeypatch.setattr(
        catalogue,
        "batch",
        lambda feed, day: read_dates.append(day) or read_batch(feed, day),
    )
    products.merge_product_batches(catalogue, warehouse)
    assert read_dates == [DAY_3, DAY_4]

    table.merge(partial(products.upserted, batch=catalogue.newest(schema.PRODUCTS)))
    assert collect_sorted_tuples(table.read().select(columns)) == [
        (1, "m", "toys", DAY_4, True),
        (2, "z", None, DAY_4, True),
        (3, "a", "games", DAY_2, False),
    ]


def test_version_is_closed_when_product_is_missing_or_changed(catalogue, warehouse):
    columns = [
        "product_id",
        "version_no",
        "product_category_name",
        "valid_from",
        "valid_to",
    ]
    assert collect_sorted_tuples(
        PRODUCT_HISTORY.rebuild(catalogue, warehouse).read().select(columns)
    ) == [
        ("a", 1, "games", DAY_2, DAY_3),
        ("m", 1, "toys", DAY_1, DAY_2),
        ("m", 2, None, DAY_2, DAY_3),
        ("m", 3, "toys", DAY_3, None),
        ("z", 1, "books", DAY_1, DAY_2),
        ("z", 2, "books", DAY_3, DAY_4),
        ("z", 3, None, DAY_4, None),
    ]


def test_incremental_history_matches_full_rebuild(spark, awkward_dir, warehouse):
    staging = Staging(spark, awkward_dir)
    first, second, *_, last = staging.batch_dates(schema.PRODUCTS)
    for day in (first, second, last, last):
        table = PRODUCT_HISTORY.extend(staging.as_of(day), warehouse)
    assert_matches_reference_sql(table.read(), awkward_dir, "dim_product_history")


def test_corrected_batch_updates_merged_tables_and_preserves_surrogate_keys(
    spark, warehouse
):
    staged_table = warehouse.staged_table(schema.PRODUCTS)
    columns = "product_id product_category_name ingest_date"
    original_rows = [
        ("m", "typo", DAY_1),
        ("x", "mistake", DAY_1),
        ("z", "books", DAY_1),
        ("z", "books", DAY_2),
    ]
    corrected_rows = [
        ("a", "games", DAY_1),
        ("m", "toys", DAY_1),
        ("z", "books", DAY_1),
    ]
    for batch_rows, dates in [
        (original_rows, [DAY_1, DAY_2]),
        (corrected_rows, [DAY_1]),
    ]:
        staged_table.replace(batch(spark, schema.PRODUCTS, columns, *batch_rows), dates)
        dimension = products.merge_product_batches(warehouse.staging(), warehouse)
        history = collect_sorted_tuples(
            PRODUCT_HISTORY.extend(warehouse.staging(), warehouse).read()
        )
    assert collect_sorted_tuples(
        dimension.read().select(
            "product_sk", "product_id", "product_category_name", "is_active"
        )
    ) == [
        (1, "m", "toys", False),
        (2, "x", "mistake", False),
        (3, "z", "books", True),
        (4, "a", "games", False),
    ]
    assert history == collect_sorted_tuples(
        PRODUCT_HISTORY.rebuild(warehouse.staging(), warehouse).read()
    )
