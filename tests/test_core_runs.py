"""Tests for excluding bad daily loads from the order fact and applying product corrections to CORE. All rows are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import cli
from tallyhouse.history.products import DIM_PRODUCT_STABLE
from tallyhouse.history.versioned import PRODUCT_HISTORY
from tallyhouse.plans.catalogue import correct_catalogue, store_catalogue
from tallyhouse.schema import FACT_ORDERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tallyhouse.sources.staging import Staging
from tests.comparison import collect_sorted_tuples
from tests.tables import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    File,
    create_deliveries,
    rows,
    write_tables,
)

DAY_5 = date(2025, 12, 5)
DAY_6 = date(2025, 12, 6)


def write_order_tables(
    folder,
    orders: dict,
    items: dict | None = None,
    payments: dict | None = None,
    extra_items=(),
) -> str:
    """Write order headers, items (1.00 each) and payments (2.00 each) from mappings of load date to order numbers."""

    def build_order_rows(overrides: dict | None, **constants) -> list[dict]:
        pairs = [
            (f"o{number}", day)
            for day, order_numbers in (orders | (overrides or {})).items()
            for number in order_numbers
        ]
        return rows("order_id ingest_date", *pairs, **constants)

    return write_tables(
        folder,
        orders=build_order_rows(None),
        order_items=[
            *build_order_rows(items, order_item_id=1, price=Decimal(1)),
            *extra_items,
        ],
        payments=build_order_rows(
            payments, payment_sequential=1, payment_value=Decimal(2)
        ),
    )


def create_products_file(day: date, *products: str) -> File:
    return File("products.csv", day, [f"{product},,,,,,," for product in products])


def test_corrections_update_dimension_and_history_and_are_idempotent(
    spark, warehouse, tmp_path
):
    staged_rows = [
        (product_id, "toys", day)
        for product_id in ("kept", "moved")
        for day in (DAY_1, DAY_2, DAY_3)
    ]
    products = rows(
        "product_id product_category_name ingest_date",
        *staged_rows,
        ("wrong", None, DAY_2),
    )
    warehouse.import_staging(
        Staging(spark, write_tables(tmp_path / "staged", products=products)), [PRODUCTS]
    )
    store_catalogue(warehouse)
    deliveries = create_deliveries(
        spark,
        tmp_path / "files",
        create_products_file(DAY_2, "kept,toys", "moved,games", "added,"),
        create_products_file(DAY_2, "kept,toys", "kept,twice"),
        create_products_file(DAY_3),
        create_products_file(DAY_4, "kept,toys", "moved,games"),
    )

    def read_core_tables() -> list[list[tuple]]:
        return [
            collect_sorted_tuples(warehouse.core_table(spec).read())
            for spec in (DIM_PRODUCT_STABLE, PRODUCT_HISTORY.spec)
        ]

    load_results, versions_df = correct_catalogue(
        deliveries, warehouse, deliveries.load_dates()
    )
    assert [result.outcome for result in load_results] == [
        "loaded",
        "rejected",
        "loaded",
        "loaded",
    ]
    assert [(*row[:4], *row[-3:]) for row in collect_sorted_tuples(versions_df)] == [
        (1, 1, "kept", "toys", DAY_1, None, "same"),
        (2, 2, "moved", "games", DAY_2, None, "insert"),
        (2, 2, "moved", "toys", DAY_1, DAY_2, "update"),
        (4, None, "added", None, DAY_2, DAY_4, "insert"),
    ]
    dimension, history = read_core_tables()
    expected = [
        (1, "kept", "toys"),
        (2, "moved", "games"),
        (3, "wrong", None),
        (4, "added", None),
    ]
    assert [row[:3] for row in dimension] == expected

    assert (
        cli.main(
            [
                "correct-catalogue",
                warehouse.root.path,
                str(tmp_path / "files"),
                "--date",
                str(DAY_2),
            ]
        )
        == 0
    )
    assert read_core_tables() == [dimension, history]
