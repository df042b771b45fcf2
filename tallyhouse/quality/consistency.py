"""Consistency checks for order amounts and timestamps."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.times import elapsed_seconds
from tallyhouse.operators.frames import union_all

# Order lifecycle timestamps, in expected chronological order.
ORDER_STAGE_COLUMNS = (
    "order_purchase_ts",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return a batch's orders whose payments differ from prices plus freight, even if the order header is missing."""
    amounts_due = items.groupBy("order_id").agg(
        (total("price") + total("freight_value")).alias("due")
    )
    amounts_paid = payments.groupBy("order_id").agg(
        total("payment_value").alias("paid")
    )
    difference = coalesce_zero(coalesce_zero("paid") - coalesce_zero("due"))
    finding = (
        F.when(F.col("due").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        amounts_due.join(amounts_paid, "order_id", "full")
        .filter(finding.isNotNull())
        .join(
            orders.select("order_id", F.lit(True).alias("has_order")),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            finding.alias("finding"),
            coalesce_zero("due").alias("amount_due"),
            coalesce_zero("paid").alias("amount_paid"),
            difference.alias("difference"),
            F.col("has_order").isNotNull().alias("has_order"),
        )
    )


def compute_control_totals(
    fact: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the staging, orphan (no matching order) and fact totals for each measure of the order fact.

    A measure is ``reconciled`` when the fact total equals the staging total minus the orphan total.
    """
    row_count = F.count("*")
    sources = [
        (orders, {"orders_cnt": row_count}),
        (
            items,
            {
                "items_cnt": row_count,
                "items_gross": F.sum("price"),
                "freight_sum": F.sum("freight_value"),
            },
        ),
        (payments, {"payments_sum": F.sum("payment_value")}),
    ]
    measures = [name for _, aggregations in sources for name in aggregations]

    def sum_measures(df: DataFrame, side: str) -> DataFrame:
        totals = df.agg(
            *[total(name).alias(name) for name in measures if name in df.columns]
        )
        return totals.unpivot([], totals.columns, "measure", "amount").withColumn(
            "side", F.lit(side)
        )

    subtotals = [sum_measures(fact.withColumn("orders_cnt", F.lit(1)), "fact_total")]
    for source_df, aggregations in sources:
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        subtotals.append(sum_measures(source_df.agg(*agg_exprs), "staged_total"))
        if source_df is not orders:
            orphans = (
                source_df.groupBy("order_id")
                .agg(*agg_exprs)
                .join(orders, "order_id", "left_anti")
            )
            subtotals.append(sum_measures(orphans, "orphan_total"))
    sides = ["staged_total", "orphan_total", "fact_total"]
    return (
        union_all(subtotals)
        .groupBy("measure")
        .agg(
            *[
                total(F.when(F.col("side") == side, F.col("amount"))).alias(side)
                for side in sides
            ]
        )
        .withColumn(
            "reconciled",
            F.col("staged_total") - F.col("orphan_total") == F.col("fact_total"),
        )
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and pair of stages, adjacent or not, whose timestamps are out of sequence."""
    violations = [
        F.when(
            F.col(later_stage) < F.col(earlier_stage),
            F.struct(
                F.lit(earlier_stage).alias("earlier_stage"),
                F.lit(later_stage).alias("later_stage"),
                elapsed_seconds(later_stage, earlier_stage).alias("seconds_early"),
            ),
        )
        for earlier_stage, later_stage in combinations(ORDER_STAGE_COLUMNS, 2)
    ]
    return orders.select("order_id", F.inline(F.array(*violations))).filter(
        F.col("seconds_early").isNotNull()
    )
