"""End-to-end warehouse tests through the CLI and SQL. The CSV files are synthetic."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.plans import bootstrap
from tallyhouse.plans.queries import warehouse_bootstrap
from tallyhouse.registry import discover_queries
from tallyhouse.schema import BIGINT, FACT_ORDERS, STAGED_FEEDS, TableSpec
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_tuples
from tests.tables import DAY_1, DAY_2, DAY_3

JANUARY = date(2025, 1, 1)


def export(folder: Path, status: str) -> str:
    feeds = {
        "orders": [f"o1,c1,{status},2025-01-05 10:00:00,,,,2025-01-20 00:00:00"],
        "order_items": [
            "o1,1,p1,s1,,10.50,1",
            "o1,2,p1,s1,,4.50,1",
            "lost,1,p1,s1,,99,9",
        ],
        "payments": ["o1,1,card,2,17"],
        "products": ["p1,toys,1,2,3,4,5,6,7"],
        "reviews": ['r1,o1,5,,"first line\nsecond ""line""",2025-01-21,'],
    }
    folder.mkdir()
    for name, records in feeds.items():
        (folder / f"{name}.csv").write_text("\n".join(["header", *records]))
    return str(folder)


def test_bootstrap_is_idempotent_and_reports_declared_schemas(spark, sample_dir):
    tables = [("core", spec.name, spec, 0) for spec in bootstrap.CORE_TABLES] + [
        (
            "stg",
            name,
            feed.staged,
            pq.read_metadata(f"{sample_dir}/{feed.staged_as}.parquet").num_rows,
        )
        for name, feed in bootstrap.STAGED_TABLES.items()
    ]
    assert collect_sorted_tuples(warehouse_bootstrap(spark, sample_dir)) == sorted(
        (layer, name, position, *column, row_count)
        for layer, name, spec, row_count in tables
        for position, column in enumerate(spec.columns.items(), 1)
    )


def test_bootstrap_detects_schema_drift_and_location_conflict_in_catalog(
    spark, warehouse, tmp_path, caplog
):
    existing_warehouse = Warehouse(spark, tmp_path / "it's the first")
    for column in ("before", "after"):
        existing_warehouse.publish(
            TableSpec("report", {column: BIGINT}), spark.range(1).toDF(column)
        )
        bootstrap.bootstrap_warehouse(existing_warehouse, "taken_")
    assert caplog.text.count("registered with other columns") == 1
    with pytest.raises(ValueError, match="already lies at"):
        bootstrap.bootstrap_warehouse(warehouse, "taken_")


def test_load_raises_on_missing_source_folder(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="inbx"):
        cli.main(["load", warehouse.root.path, str(tmp_path / "inbx")])


def test_load_merge_query_and_rollback_over_two_days(warehouse, tmp_path, capsys):
    root = warehouse.root.path

    def run_cli(*args: str) -> str:
        assert cli.main(args) == 0
        return capsys.readouterr().out

    def run_cli_sql(statement: str) -> str:
        return run_cli("sql", root, statement, "--prefix", "daily_")

    for day, status in [(DAY_1, "shipped"), (DAY_2, "delivered")]:
        run_cli("load", root, export(tmp_path / status, status), "--date", str(day))
        assert ("insert" if day == DAY_1 else "update") in run_cli("merge-core", root)
        assert status in run_cli_sql(
            f"SELECT order_status FROM daily_stg.orders WHERE ingest_date = '{day}'"
        )
        assert status in run_cli_sql("SELECT order_status FROM daily_core.fact_orders")
    assert 'first line\\nsecond "line"' in run_cli_sql(
        "SELECT review_comment_message FROM daily_stg.order_reviews"
    )
    assert "reviews/ingest_date=2025-12-02" in run_cli("inventory", root)

    run_cli(
        "query",
        "order_status_transitions",
        f"{root}/stg",
        "--output",
        str(tmp_path / "moves"),
    )
    assert collect_sorted_tuples(pq.read_table(tmp_path / "moves")) == [
        (DAY_2, "shipped", "delivered", 1, 1.0)
    ]

    run_cli("rebuild-core", root, "--as-of", str(DAY_1))
    assert warehouse.core_table(FACT_ORDERS).read().first().order_status == "shipped"


def test_export_and_load_round_trip_preserves_data(
    spark, warehouse, awkward_dir, tmp_path
):
    source = Staging(spark, awkward_dir)
    target = Warehouse(spark, tmp_path / "copy")
    export_dir = str(tmp_path / "files")
    warehouse.import_staging(source)
    assert (
        cli.main(["export", warehouse.root.path, export_dir, "--date", str(DAY_3)]) == 0
    )
    assert cli.main(["load", target.root.path, export_dir, "--date", str(DAY_3)]) == 0
    for feed in STAGED_FEEDS:
        assert collect_sorted_tuples(
            target.staged_table(feed).read()
        ) == collect_sorted_tuples(source.batch(feed, DAY_3))


def test_rejected_feed_sets_exit_code_and_appears_in_quarantine(
    warehouse, tmp_path, capsys
):
    (tmp_path / "merchants.csv").write_text("header\nonly,two\n")
    args = [
        warehouse.root.path,
        str(tmp_path),
        "--date",
        str(DAY_1),
        "--file",
        "sellers=merchants.csv",
    ]
    assert cli.main(["load", *args]) == cli.EXIT_REJECTED
    assert cli.main(["run", *args]) == cli.EXIT_REJECTED
    cli.main(["quarantine", *args])
    assert "only,two|malformed" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", [["--date", "2025-13-01"], ["--file", "nonsense=x.csv"]]
)
def test_invalid_options_are_rejected_before_execution(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["land", "warehouse", "source", *option])


@pytest.mark.parametrize(
    "arguments",
    [
        ["nonsense"],
        ["raw_land"],
        ["top_products", "--set", "count=many"],
        ["--set", "period=day"],
    ],
)
def test_publish_rejects_invalid_reports_and_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["publish", "warehouse", *arguments])


def test_queries_command_lists_all_registered_queries(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
