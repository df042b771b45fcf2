"""Weekly demand forecasting per product category."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.marts.building_blocks import with_category
from tallyhouse.models.training import ScoringResult, report_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.filesystem import Folder

# Half-lives of the observation weights, in weeks, for the overall trend and for a category's share.
_TREND_HALF_LIFE = 8
_SHARE_HALF_LIFE = 26
# Shrinks the slope towards zero: by most of its value with two weeks of history, by a few percent with ten.
_SLOPE_SHRINKAGE = 2


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    folder: Folder,
    weeks: int = 4,
) -> ScoringResult:
    """Return forecast and actual units for ``weeks`` weeks from ``start``, fitting only on earlier purchases.

    Most categories have too few sales to fit their own trend, so the marketplace total is forecast
    and then allocated by recent share. The baseline is a category's historical weekly mean.
    """
    sales = checkpoint(_aggregate_weekly_units(orders, items, products, start))
    history_df = sales.filter(F.col("week") < 0)
    totals = (
        history_df.groupBy("week")
        .agg(F.sum("units").alias("units"), F.min("first_day").alias("first_day"))
        .collect()
    )
    units_by_week = {row.week: row.units for row in totals}
    last_week = max(units_by_week, default=0)
    decay = 0.5 ** (1 / _SHARE_HALF_LIFE)
    weighted_total = sum(
        units * decay ** (last_week - week) for week, units in units_by_week.items()
    )
    weeks_of_history = -min((row.first_day for row in totals), default=0) / 7

    recency_weight = F.pow(decay, last_week - F.col("week"))
    forecasts = (
        history_df.groupBy("product_category_name")
        .agg(
            (F.sum(F.col("units") * recency_weight) / weighted_total).alias("share"),
            (F.sum("units") / weeks_of_history).alias("baseline_units"),
        )
        .select(
            "*",
            F.posexplode(F.lit(_extrapolate_trend(units_by_week, weeks))).alias(
                "week", "overall"
            ),
        )
        .join(sales, ["product_category_name", "week"], "left")
        .select(
            "product_category_name",
            F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
            _approx_poisson_median(F.col("share") * F.col("overall")).alias(
                "forecast_units"
            ),
            "baseline_units",
        )
    )
    metrics_df = forecasts.agg(
        F.sum(F.abs(F.col("actual_units") - F.col("forecast_units"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(F.col("actual_units") - F.col("baseline_units"))).alias(
            "baseline_error"
        ),
    )
    return report_metrics(
        forecasts.drop("baseline_units"), metrics_df.first().asDict(), folder
    )


def _aggregate_weekly_units(
    orders: DataFrame, items: DataFrame, products: DataFrame, start: date
) -> DataFrame:
    """Count units per category and week. Weeks and days are offsets from ``start``, so earlier ones are negative."""
    order_days = orders.select(
        "order_id",
        F.datediff(truncate_to_day("order_purchase_ts"), F.lit(start)).alias("day"),
    ).dropna()
    categorised_items = with_category(
        items.select("order_id", "order_item_id", "product_id"), products
    ).dropna()
    return (
        lookup_join(categorised_items, order_days, "order_id", "inner", skew_of=items)
        .groupBy(
            "product_category_name", F.floor(F.col("day") / 7).cast("int").alias("week")
        )
        .agg(F.count("*").alias("units"), F.min("day").alias("first_day"))
    )


def _approx_poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which has lower absolute error than the mean for low-volume categories."""
    return F.floor(mean + 1 / 3).cast("double")


def _extrapolate_trend(units_by_week: Mapping[int, int], weeks: int) -> list[float]:
    """Extrapolate total weekly units using an exponentially weighted linear fit that favours recent weeks."""
    past_weeks = np.arange(min(units_by_week, default=-1), 0)
    units = np.array([units_by_week.get(week, 0) for week in past_weeks])
    weights = 0.5 ** (-past_weeks / _TREND_HALF_LIFE)
    mean_week = np.average(past_weeks, weights=weights)
    mean_units = np.average(units, weights=weights)
    slope = (
        (weights * (past_weeks - mean_week))
        @ units
        / (weights @ (past_weeks - mean_week) ** 2 + _SLOPE_SHRINKAGE)
    )
    return (mean_units + slope * (np.arange(weeks) - mean_week)).clip(min=0).tolist()
