"""Tests for report properties that row set comparisons miss: ordering, files, error bounds and physical plans."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import definition
from tallyhouse.marts import sketches
from tallyhouse.registry import discover_queries, parse_options
from tallyhouse.schema import ORDERS
from tests.comparison import run_sql, collect_sorted_tuples, collect_tuples
from tests.tables import DAY_1

QUERIES = discover_queries()


@pytest.fixture(params=["larger sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_change_feed_since_date_matches_filtered_full_feed(spark, sample_dir):
    query = QUERIES["order_change_feed"]
    actual = query(spark, sample_dir, **parse_options(query, {"since": str(DAY_1)}))
    expected = run_sql(
        sample_dir,
        f"FROM ({definition('order_change_feed')}) WHERE previous_ingest_date >= '{DAY_1}'",
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected) != []


def test_preview_returns_five_rows_from_latest_batch(spark, awkward_dir):
    latest_rows = collect_tuples(
        run_sql(
            awkward_dir, f"SELECT *, ingest_date FROM ({definition('newest_products')})"
        )
    )
    preview = set(
        collect_tuples(QUERIES["newest_products_preview"](spark, awkward_dir))
    )
    assert len(preview) == 5
    assert preview <= set(latest_rows)


def test_approximate_buyer_counts_are_close_to_exact_counts(sharded_spark, data_dir):
    estimated = collect_sorted_tuples(
        QUERIES["approx_buyers_by_category"](sharded_spark, data_dir)
    )
    exact = collect_sorted_tuples(
        run_sql(data_dir, definition("exact_buyers_by_category"))
    )
    assert estimated == [
        (*group, pytest.approx(buyer_count, rel=0.02)) for *group, buyer_count in exact
    ]


def test_delivery_percentiles_are_within_one_percent_rank_error(
    sharded_spark, data_dir
):
    reference_sql = f"""
        SELECT ingest_date, date_trunc('month', order_purchase_ts)::DATE, list_sort(list(delivery_seconds / 3600))
        FROM ({definition("delivered_orders")}) GROUP BY ALL"""
    actual = collect_sorted_tuples(
        QUERIES["approx_delivery_quantiles"](sharded_spark, data_dir)
    )
    for row, (day, month, hours) in zip(
        actual, collect_sorted_tuples(run_sql(data_dir, reference_sql)), strict=True
    ):
        n = len(hours)
        assert row[:3] == (day, month, n)
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n), n)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def test_finds_frequent_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    seller = (
        F.when(bucket < 300, "giant")
        .when(bucket < 310, "")
        .when(bucket < 314, "too small")
    )
    items = spark.range(300_000).select(
        F.lit(DAY_1).alias("ingest_date"),
        seller.otherwise(F.col("id").cast("string")).alias("seller_id"),
    )
    assert collect_sorted_tuples(sketches.find_frequent_sellers(items)) == [
        (DAY_1, "", pytest.approx(3000, abs=150), 300_000),
        (DAY_1, "giant", pytest.approx(90_000, abs=150), 300_000),
    ]


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_products", "TakeOrderedAndProject"),
        ("top_products_per_category", "row_number(), 3, Partial"),
    ],
)
def test_top_n_plans_apply_limit_before_shuffle(
    sharded_spark, sample_dir, plan_of, name, step
):
    assert step in plan_of(QUERIES[name](sharded_spark, sample_dir))


def test_feed_validation_uses_one_scan_and_change_feed_uses_one_shuffle(
    spark, sample_dir, plan_of
):
    assert (
        plan_of(QUERIES["feed_file_verdicts"](spark, sample_dir)).count(
            "record_text:string"
        )
        == 1
    )
    assert (
        plan_of(QUERIES["order_change_feed"](spark, sample_dir)).count(
            "hashpartitioning"
        )
        == 1
    )
