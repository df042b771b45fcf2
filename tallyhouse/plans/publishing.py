"""Publish reports and predictions to the marts layer for dashboards, as tables named after their queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from tallyhouse.core.locations import rebuild_locations
from tallyhouse.marts import queries as marts
from tallyhouse.registry import Query, discover_queries
from tallyhouse.schema import TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.warehouse import Warehouse

REPORT_PACKAGES = ("quality", "marts")
DAILY_REPORTS = (
    "orders_by_status",
    "order_trend",
    "avg_basket",
    "avg_delivery_hours",
    "top_products",
    "category_revenue",
    "daily_sales_mart",
    "seller_scorecard",
)


def publish_reports(
    warehouse: Warehouse, names: Sequence[str] = DAILY_REPORTS, **options
) -> list[StoredTable]:
    """Run reports concurrently against the staging layer and overwrite their marts.

    A failed report leaves its existing mart unchanged and does not block the others.
    """
    reports = discover_queries(REPORT_PACKAGES)
    data_dir = warehouse.staging().folder.path

    def publish(name: str) -> StoredTable:
        report_df = _bind_report_inputs(reports[name], warehouse)(
            warehouse.spark, data_dir, **options
        )
        return warehouse.publish(TableSpec(name, dict(report_df.dtypes)), report_df)

    return run_concurrently(warehouse.spark, publish, names)


def train_and_publish(warehouse: Warehouse, name: str, **options) -> StoredTable:
    """Train a model, save it with its metrics as a new version in ``models/<name>``, and publish its predictions."""
    version_dir = (warehouse.root / "models" / name).unique_child(
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    train = partial(discover_queries(["models"])[name], model_dir=version_dir.path)
    predictions = train(warehouse.spark, warehouse.staging().folder.path, **options)
    return warehouse.publish(TableSpec(name, dict(predictions.dtypes)), predictions)


def _bind_report_inputs(report: Query, warehouse: Warehouse) -> Query:
    """Bind any inputs that the report needs from outside the staging layer."""
    if report is marts.delivery_by_distance:
        return partial(report, locations=rebuild_locations(warehouse).read())
    return report
