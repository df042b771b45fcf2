"""Product sales rankings and market basket analysis. Items with a null product ID are excluded."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.building_blocks import aggregate_sales
from tallyhouse.operators.baskets import BasketIndex
from tallyhouse.operators.ordering import (
    top_rows,
    top_rows_per_group,
    with_global_row_number,
)
from tallyhouse.schema import MONEY_TOTAL

# Cumulative revenue share thresholds for classes A and B.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def get_best_selling_products(items: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by units sold, breaking ties by ascending product ID."""
    units_sold = _aggregate_product_sales(items).select("product_id", "items_cnt")
    return top_rows(
        units_sold, [F.desc("items_cnt"), "product_id"], top_n, "sales_rank"
    )


def get_top_products_per_category(
    items: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products by revenue per category. Those missing from ``products`` get a null category."""
    sales = _aggregate_product_sales(items).join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    top_products = top_rows_per_group(
        sales, ["product_category_name"], _revenue_sort_order(), top_n, "category_rank"
    )
    return top_products.select(
        "product_category_name", "category_rank", "product_id", "items_cnt", "revenue"
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenues = _aggregate_product_sales(items).select("product_id", "revenue")
    ranked = with_global_row_number(
        revenues,
        _revenue_sort_order(),
        "revenue_rank",
        running={"cumulative_revenue": "revenue"},
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    preceding_revenue = F.col("cumulative_revenue") - F.col("revenue")
    abc_class = (
        F.when(preceding_revenue < total_revenue * CLASS_A_SHARE, "A")
        .when(preceding_revenue < total_revenue * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {
            "cumulative_revenue": F.col("cumulative_revenue").cast(MONEY_TOTAL),
            "abc_class": abc_class,
        }
    )


def find_copurchase_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders. A lift above 1 means more often than by chance."""
    baskets = BasketIndex.of(items, "order_id", "product_id")
    pairs = baskets.repeated_pairs().toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b"
    )
    total_orders = baskets.sizes.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("orders_both")
        * total_orders
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pairs.withColumn("lift", lift)


def compute_copurchase_centrality(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the co-purchase graph degree and weighted PageRank of each product bought with another."""
    baskets = BasketIndex.of(items, "order_id", "product_id")
    centrality = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "name"
    )
    return centrality.withColumnRenamed("name", "product_id")


def _aggregate_product_sales(items: DataFrame) -> DataFrame:
    return aggregate_sales(items.dropna(subset="product_id"), "product_id")


def _revenue_sort_order() -> list[Column]:
    return [F.desc("revenue"), F.asc("product_id")]
