"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.core.locations import rebuild_locations
from tallyhouse.core.rebuild import rebuild_core
from tallyhouse.history.fact_merge import merge_order_fact
from tallyhouse.history.products import merge_product_batches
from tallyhouse.history.versioned import PRODUCT_HISTORY, SELLER_HISTORY
from tallyhouse.ingest import landing, loading, reports
from tallyhouse.plans import bootstrap, publishing
from tallyhouse.plans.catalogue import correct_catalogue
from tallyhouse.plans.daily_load import run_daily_load
from tallyhouse.plans.end_to_end import run_warehouse
from tallyhouse.plans.gated_core import PUBLISHED, publish_order_fact
from tallyhouse.plans.migration import import_database
from tallyhouse.plans.staging_rebuild import StagingRebuild
from tallyhouse.quality.churn import TOLERATED_LOSS_PERCENT
from tallyhouse.quality.gate import objections
from tallyhouse.quality.volumes import compute_batch_growth
from tallyhouse.registry import (
    QUERY_PACKAGES,
    discover_queries,
    get_option_parsers,
    parse_options,
)
from tallyhouse.schema import FEED_BY_NAME, STAGED_FEEDS
from tallyhouse.scratch import tidy_run
from tallyhouse.session import build_session
from tallyhouse.sources.csv_folder import read_csv_folder, write_csv_feed
from tallyhouse.sources.database import Database
from tallyhouse.sources.deliveries import FILES_TABLE, Deliveries
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.warehouse import Warehouse

EXIT_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _cmd_queries:
        return _cmd_queries(args) or 0
    try:
        args.options = _parse_query_options(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with tidy_run(build_session()):
        return args.command(args) or 0


def _cmd_land(args: Namespace) -> None:
    """Land a date's files in RAW and print their destination paths."""
    warehouse = _open_warehouse(args)
    for batch in landing.land_deliveries(
        _read_deliveries(warehouse.spark, args), warehouse.raw, args.date
    ):
        print(batch.relative_path)


def _cmd_inventory(args: Namespace) -> None:
    """Show the record count of each RAW batch."""
    _show(landing.inventory(_open_warehouse(args).raw), args)


def _cmd_load(args: Namespace) -> int:
    """Land a date's files and load the staging tables. Exits with 3 if a feed had only invalid files."""
    warehouse = _open_warehouse(args)
    report = run_daily_load(
        _read_deliveries(warehouse.spark, args), warehouse, args.date
    )
    _show(report, args)
    return (
        0 if report.filter(F.col("outcome") == "rejected").isEmpty() else EXIT_REJECTED
    )


def _cmd_journal(args: Namespace) -> None:
    """Show which files were loaded or rejected, most recent first."""
    _show(
        loading.load_journal(_open_warehouse(args)).orderBy(F.desc("finished_at")), args
    )


def _cmd_quarantine(args: Namespace) -> None:
    """Quarantine and show the invalid records in a date's files."""
    warehouse = _open_warehouse(args)
    _show(
        reports.quarantine(_read_deliveries(warehouse.spark, args), warehouse).read(
            [args.date]
        ),
        args,
    )


def _cmd_check(args: Namespace) -> int:
    """Check whether a date's batches pass the quality gate for CORE. Exits with 3 if any check fails."""
    violations = objections(_open_warehouse(args).staging(), args.date, args.tolerance)
    for table_name, reason in violations:
        print(f"{table_name}: {reason}")
    print(f"{len(violations)} objections to {args.date}")
    return EXIT_REJECTED if violations else 0


def _cmd_export(args: Namespace) -> None:
    """Export a date's staged batches as CSV files that this or another warehouse can load."""
    staging = _open_warehouse(args).staging()
    for feed in STAGED_FEEDS:
        if not (batch := staging.batch(feed, args.date)).isEmpty():
            write_csv_feed(batch, feed, Folder(staging.spark, args.target))
            print(feed.file_name)


def _cmd_import_database(args: Namespace) -> None:
    """Overwrite the staging layer with tables from a JDBC database and show the imported batches."""
    warehouse = _open_warehouse(args)
    options = json.loads(args.login.read_text()) if args.login else {}
    import_database(
        Database(warehouse.spark, args.url, options), warehouse, args.schema
    )
    _show(compute_batch_growth(warehouse.staging()), args)


def _cmd_rebuild_staging(args: Namespace) -> None:
    """Reload all RAW batches into staging. Pass the same name to resume an interrupted rebuild."""
    rebuild = StagingRebuild(_open_warehouse(args), args.name)
    rebuild.run()
    _show(rebuild.report(), args)


def _cmd_rebuild_core(args: Namespace) -> None:
    """Rebuild the dimensions and the order fact, from the latest batches or as of an earlier date."""
    warehouse = _open_warehouse(args)
    staging = warehouse.staging()
    rebuild_core(
        staging.as_of(args.as_of) if args.as_of else staging, warehouse, args.with_items
    )
    rebuild_locations(warehouse, args.as_of)


def _cmd_merge_core(args: Namespace) -> None:
    """Merge new and corrected batches into the order fact, the stable-key product dimension and the history tables."""
    warehouse = _open_warehouse(args)
    staging = warehouse.staging()
    merge_product_batches(staging, warehouse)
    for history in (PRODUCT_HISTORY, SELLER_HISTORY):
        update_history = history.rebuild if args.rebuild_history else history.extend
        update_history(staging, warehouse)
    _show(merge_order_fact(staging, warehouse).groupBy("change_type").count(), args)


def _cmd_publish_orders(args: Namespace) -> int:
    """Publish a date's order fact if its batches pass validation. Otherwise keep the last good one and exit with 3."""
    warehouse = _open_warehouse(args)
    report = publish_order_fact(
        warehouse.staging(), warehouse, args.date, args.tolerance
    )
    for name, value in report._asdict().items():
        print(f"{name}: {value}")
    return 0 if report.outcome == PUBLISHED else EXIT_REJECTED


def _cmd_correct_catalogue(args: Namespace) -> int:
    """Load a date's product files into the stable-key dimension and history table. Exit codes are as for load."""
    warehouse = _open_warehouse(args)
    load_results, versions = correct_catalogue(
        _read_deliveries(warehouse.spark, args), warehouse, args.date
    )
    _show(versions.groupBy("change_type").count(), args)
    return 0 if loading.all_loaded(load_results) else EXIT_REJECTED


def _cmd_run(args: Namespace) -> int:
    """Process a date's files through RAW, STG and CORE into the monthly order mart. Exit codes are as for load."""
    warehouse = _open_warehouse(args)
    result = run_warehouse(
        _read_deliveries(warehouse.spark, args), warehouse, args.date
    )
    _show(result.mart.read().orderBy(*result.mart.spec.key), args)
    return 0 if loading.all_loaded(result.verdicts) else EXIT_REJECTED


def _cmd_publish(args: Namespace) -> None:
    """Publish the named reports as marts. Defaults to the daily reports."""
    for table in publishing.publish_reports(
        _open_warehouse(args), args.names, **args.options
    ):
        print(table.folder.path)


def _cmd_train(args: Namespace) -> None:
    """Train a model, save it to the warehouse and publish its output as a mart."""
    _show(
        publishing.train_and_publish(
            _open_warehouse(args), *args.names, **args.options
        ).read(),
        args,
    )


def _cmd_stream(args: Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    warehouse, (name,) = _open_warehouse(args), args.names
    data_dir = args.source or warehouse.staging().folder.path
    options = {"state_dir": (warehouse.root / "streams" / name).path} | args.options
    _show(discover_queries()[name](warehouse.spark, data_dir, **options), args)


def _cmd_sql(args: Namespace) -> None:
    """Run a Spark SQL statement against the stg, core and marts databases, creating any missing objects first."""
    warehouse = _open_warehouse(args)
    bootstrap.bootstrap_warehouse(warehouse, args.prefix)
    _show(warehouse.spark.sql(args.statement), args)


def _cmd_query(args: Namespace) -> None:
    """Run a named query over a folder of tables, such as a warehouse's stg folder."""
    result = discover_queries()[args.names[0]](
        build_session(), args.data_dir, **args.options
    )
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        _show(result, args)


def _cmd_queries(_: Namespace) -> None:
    """List the named queries with their options."""
    for name, query in discover_queries().items():
        options = "".join(f" [{option}]" for option in get_option_parsers(query))
        print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}{options}")


def _parse_query_options(args: Namespace) -> dict[str, object]:
    """Parse the ``--set`` options. Each of the named queries must exist and accept them."""
    options = {}
    for name in args.names:
        if name not in args.available:
            raise ValueError(f"{name} is not one of {', '.join(args.available)}")
        options = parse_options(args.available[name], dict(args.set))
    return options


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _read_deliveries(spark: SparkSession, args: Namespace) -> Deliveries:
    source = Folder(spark, args.source)
    if (source / FILES_TABLE).exists():
        return Deliveries.from_tables(spark, source.path).for_dates([args.date])
    return read_csv_folder(source, args.date, dict(args.file))


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=100)


def _parse_file_arg(text: str) -> tuple[str, str]:
    feed, _, name = text.partition("=")
    if feed not in FEED_BY_NAME or not name:
        raise ArgumentTypeError(
            f"expected FEED=NAME with one of the feeds {', '.join(FEED_BY_NAME)}"
        )
    return feed, name


def _parse_option_arg(text: str) -> tuple[str, str]:
    option, _, value = text.partition("=")
    if not value:
        raise ArgumentTypeError("expected OPTION=VALUE")
    return option, value


def _build_query_parser(
    packages: Sequence[str], default: Sequence[str] = ()
) -> ArgumentParser:
    """Build a parent parser that selects one query from ``packages``, or any number if ``default`` is given."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "names", nargs="*" if default else 1, default=default, metavar="name"
    )
    parser.add_argument(
        "--set",
        type=_parse_option_arg,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
    )
    parser.set_defaults(available=discover_queries(packages))
    return parser


def _build_parser() -> ArgumentParser:
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="root folder of the warehouse")
    load_date = ArgumentParser(add_help=False)
    load_date.add_argument(
        "--date",
        type=landing.parse_load_date,
        default=date.today(),
        help="load date; default today",
    )
    delivery = ArgumentParser(add_help=False, parents=[load_date])
    delivery.add_argument(
        "source",
        help="folder with the CSV files, or with feed_files and feed_records tables",
    )
    delivery.add_argument(
        "--file",
        type=_parse_file_arg,
        action="append",
        default=[],
        metavar="FEED=NAME",
        help="instead of <feed>.csv",
    )
    quality_gate = ArgumentParser(add_help=False, parents=[load_date])
    quality_gate.add_argument(
        "--tolerance",
        type=float,
        default=TOLERATED_LOSS_PERCENT,
        metavar="PERCENT",
        help="of lost or orphaned rows",
    )
    display = ArgumentParser(add_help=False)
    display.add_argument("--rows", type=int, default=100, help="rows to print")

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.set_defaults(names=())
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("land", _cmd_land, warehouse, delivery)
    add_command("inventory", _cmd_inventory, warehouse, display)
    add_command("load", _cmd_load, warehouse, delivery, display)
    add_command("journal", _cmd_journal, warehouse, display)
    add_command("quarantine", _cmd_quarantine, warehouse, delivery, display)
    add_command("check", _cmd_check, warehouse, quality_gate)
    add_command("export", _cmd_export, warehouse, load_date).add_argument(
        "target", help="folder for the files"
    )
    database = add_command("import-database", _cmd_import_database, warehouse, display)
    database.add_argument("url", help="JDBC URL")
    database.add_argument(
        "--schema", default="stg", help="where the tables lie; default stg"
    )
    database.add_argument(
        "--login",
        type=Path,
        metavar="FILE",
        help="JSON with options such as user and password",
    )
    add_command(
        "rebuild-staging", _cmd_rebuild_staging, warehouse, display
    ).add_argument("name", help="name of this rebuild")
    rebuild = add_command("rebuild-core", _cmd_rebuild_core, warehouse)
    rebuild.add_argument(
        "--as-of",
        type=landing.parse_load_date,
        metavar="DATE",
        help="ignore later batches",
    )
    rebuild.add_argument(
        "--with-items", action="store_true", help="also build the item fact"
    )
    merge = add_command("merge-core", _cmd_merge_core, warehouse, display)
    merge.add_argument(
        "--rebuild-history",
        action="store_true",
        help="derive the histories anew from all batches",
    )
    add_command("publish-orders", _cmd_publish_orders, warehouse, quality_gate)
    add_command(
        "correct-catalogue", _cmd_correct_catalogue, warehouse, delivery, display
    )
    add_command("run", _cmd_run, warehouse, delivery, display)
    add_command(
        "publish",
        _cmd_publish,
        warehouse,
        _build_query_parser(publishing.REPORT_PACKAGES, publishing.DAILY_REPORTS),
    )
    add_command(
        "train", _cmd_train, warehouse, _build_query_parser(["models"]), display
    )
    stream = add_command(
        "stream", _cmd_stream, warehouse, _build_query_parser(["streaming"]), display
    )
    stream.add_argument(
        "--source",
        help="folder with the tables to follow; default the warehouse's staging layer",
    )
    sql = add_command("sql", _cmd_sql, warehouse, display)
    sql.add_argument("statement")
    sql.add_argument("--prefix", default="", help="put before the database names")
    query = add_command(
        "query", _cmd_query, _build_query_parser(QUERY_PACKAGES), display
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    add_command("queries", _cmd_queries)
    return parser
