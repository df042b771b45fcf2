"""Buyer reports: cohort retention, RFM scoring and identity resolution."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.times import truncate_to_day, truncate_to_month
from tallyhouse.marts.building_blocks import get_buyer_orders, with_sales
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.schema import MONEY_TOTAL
from tallyhouse.scratch import materialize

_QUINTILES = {f"quintile_{k}": Fraction(k, 5) for k in range(1, 5)}


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active buyers and retention by first-purchase month and months since that purchase.

    Orders are first deduplicated by buyer and month, so window partition size is bounded by the number of months.
    """
    buyer_months = (
        get_buyer_orders(orders.dropna(subset="order_purchase_ts"), customers)
        .select(
            "customer_unique_id", truncate_to_month("order_purchase_ts").alias("month")
        )
        .distinct()
    )
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        buyer_months.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"))
        .withColumn(
            "cohort_buyers",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_buyers"))
    )


def buyer_profiles(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each buyer's recency (days from last purchase to the batch date), order count and revenue.

    Orders without a purchase timestamp are excluded.
    """
    dated_orders = get_buyer_orders(
        orders.dropna(subset="order_purchase_ts"), customers
    )
    return (
        with_sales(dated_orders, items)
        .groupBy("customer_unique_id")
        .agg(
            F.min(
                F.datediff("ingest_date", truncate_to_day("order_purchase_ts"))
            ).alias("recency_days"),
            F.count("*").alias("orders_cnt"),
            total("revenue").alias("revenue"),
        )
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of buyers who rank strictly lower.

    Each score is 1 plus the number of exact quintile boundaries the buyer exceeds. Scoring therefore needs
    only twelve thresholds and avoids shuffling the many tied buyers into one partition.
    """
    profiles = materialize(profiles)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders_cnt"),
        "m_score": F.col("revenue"),
    }
    wide_metrics = profiles.select(
        *[metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items()]
    )
    quintiles = exact_quantiles(
        wide_metrics.unpivot([], list(metrics), "score", "merit"),
        "score",
        "merit",
        _QUINTILES,
    )
    thresholds = {
        row.score: [row[name] for name in _QUINTILES] for row in quintiles.collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return profiles.withColumns({name: compute_score(name) for name in metrics})


def resolve_buyer_identities(customer_batches: DataFrame) -> DataFrame:
    """Group buyer IDs that are linked, directly or transitively, by a shared ``customer_id`` across batches."""
    id_pairs = (
        customer_batches.select("customer_id", "customer_unique_id").dropna().distinct()
    )
    # A customer record has at most one buyer ID per batch, so the window partitions are small.
    min_buyer_id = (
        F.min("customer_unique_id")
        .over(Window.partitionBy("customer_id"))
        .alias("smallest")
    )
    roots = connected_components(
        id_pairs.select("customer_unique_id", min_buyer_id)
    ).toDF("customer_unique_id", "root")
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    memberships = lookup_join(roots, sizes, "root").unionByName(
        sizes.withColumn("customer_unique_id", F.col("root"))
    )
    buyers = customer_batches.select("customer_unique_id").dropna().distinct()
    return buyers.join(memberships, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.coalesce("root", "customer_unique_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
