"""Tests for data quality issues that pass load validation: truncated snapshots and suspicious values."""

from __future__ import annotations

import pytest
from tallyhouse.quality.values import find_price_outliers, find_spelling_variants
from tallyhouse.schema import ORDER_ITEMS
from tallyhouse.sources.staging import Staging
from tests.comparison import collect_sorted_tuples
from tests.tables import DAY_1, DAY_2, DAY_3, batch, rows, write_tables


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    """Return staging tables whose day 2 orders snapshot is truncated to half its rows.

    On day 3, all but one of the orders are present again and the first has shipped.
    """
    order_counts = {DAY_1: 20, DAY_2: 10, DAY_3: 19}
    statuses = {(0, DAY_3): "shipped"}
    orders = [
        (str(i), day, statuses.get((i, day)))
        for day, count in order_counts.items()
        for i in range(count)
    ]
    items = [(str(i), day) for day in order_counts for i in range(20)]
    data_dir = write_tables(
        tmp_path,
        orders=rows("order_id ingest_date order_status", *orders),
        order_items=rows("order_id ingest_date", *items, order_item_id=1),
        payments=rows(
            "ingest_date", [DAY_1], [DAY_3], order_id="0", payment_sequential=1
        ),
        sellers=rows("seller_id ingest_date", ("s", DAY_2), ("s", DAY_2)),
    )
    return Staging(spark, data_dir)


def test_spelling_variants_map_to_most_frequent_spelling_per_column(spark, tmp_path):
    cities = ["s\u00e3o", "s\u00e3o", "SAO ", "sa\u0303o", "sal", None]
    sellers = rows(
        "seller_id seller_city",
        *zip("abcdef", cities, strict=True),
        seller_state="SAO",
        ingest_date=DAY_1,
    )
    assert collect_sorted_tuples(
        find_spelling_variants(Staging(spark, write_tables(tmp_path, sellers=sellers)))
    ) == [
        ("seller_city", "SAO ", 1, "s\u00e3o", 2),
        ("seller_city", "sa\u0303o", 1, "s\u00e3o", 2),
    ]


def test_only_prices_beyond_threshold_factor_are_outliers(spark):
    item_rows = [
        ("o", i, "p", price)
        for i, price in enumerate([0, 2, 20, 20, 20, 200, 201, None])
    ]
    items = batch(
        spark, ORDER_ITEMS, "order_id order_item_id product_id price", *item_rows
    )
    assert collect_sorted_tuples(
        find_price_outliers(items, 10).select("price", "median_price")
    ) == [(0, 20), (201, 20)]
