"""Checks for values that pass type validation on load but would distort reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schema
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.staging import Staging

# String columns used as grouping keys in reports.
GROUPING_COLUMNS = {
    schema.ORDERS: ["order_status"],
    schema.PAYMENTS: ["payment_type"],
    schema.CUSTOMERS: ["customer_city", "customer_state"],
    schema.SELLERS: ["seller_city", "seller_state"],
    schema.PRODUCTS: ["product_category_name"],
}


def find_spelling_variants(staging: Staging) -> DataFrame:
    """Find case, accent, Unicode form and padding variants of the most frequent spellings in the latest batches.

    Reports compare strings exactly, so each variant splits a group. Frequency ties go to the spelling
    that sorts first. Rows are counted by exact value before the collation-based comparison.
    """
    column_values = union_all(
        staging.newest(feed).unpivot([], columns, "column_name", "spelling")
        for feed, columns in GROUPING_COLUMNS.items()
    )
    counts = checkpoint(
        column_values.dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("rows_cnt"))
    )
    spellings = counts.withColumn(
        "word", F.collate(F.trim("spelling"), "UNICODE_CI_AI")
    )
    most_frequent = F.min(F.struct(-F.col("rows_cnt"), "spelling", "rows_cnt"))
    canonical_spellings = spellings.groupBy("column_name", "word").agg(
        most_frequent["spelling"].alias("usual_spelling"),
        most_frequent["rows_cnt"].alias("usual_rows_cnt"),
    )
    joined_df = lookup_join(
        spellings, canonical_spellings, ["column_name", "word"], "inner"
    )
    return joined_df.filter(F.col("spelling") != F.col("usual_spelling")).drop("word")


def find_price_outliers(items: DataFrame, factor: int) -> DataFrame:
    """Return a batch's items priced above ``median * factor`` or below ``median / factor`` for their product.

    The median is exact and uses only positive prices, so that a data entry error does not skew it.
    """
    prices = items.select("order_id", "order_item_id", "product_id", "price").dropna()
    medians = exact_quantiles(
        prices.filter(F.col("price") > 0),
        "product_id",
        "price",
        {"median_price": Fraction(1, 2)},
    )
    price = F.col("price")
    median = F.col("median_price")
    return (
        lookup_join(prices, medians, "product_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*prices.columns, median)
    )
