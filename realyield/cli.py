"""Command-line interface: ``python -m realyield <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from realyield import schemas
from realyield.analysis import market
from realyield.functions.quotes import BLUE
from realyield.jobs import publish, refresh, upkeep
from realyield.jobs.loaders import LOADERS
from realyield.jobs.warehouse import Warehouse
from realyield.queries import catalog
from realyield.session import build_session
from realyield.sinks.database import QuoteTable
from realyield.sinks.layout import TableLayout
from realyield.sources.database import Database
from realyield.sources.tables import ParquetTableProvider, TableProvider
from realyield.streaming import ingest
from realyield.streaming.landing import LandingZone
from realyield.streaming.monitors import MONITORS

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Stream name -> (input schema name, function that starts the stream given a landing zone and a warehouse).
STREAMS = {
    **{
        feed: ("payloads", partial(ingest.stream_feed, loader=loader))
        for feed, loader in LOADERS.items()
    },
    **{name: ("payloads", monitor.start) for name, monitor in MONITORS.items()},
    "arriving_prices": ("nav_arrivals", ingest.stream_prices),
    "first_deliveries": ("nav_arrivals", ingest.stream_first_deliveries),
}


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        ParquetTableProvider(spark, args.data),
        TableLayout(min_buckets=args.buckets),
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> TableProvider:
    return (
        _open_warehouse(spark, args)
        if args.warehouse
        else ParquetTableProvider(spark, args.data)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query and show its first rows, or write the full result to Parquet."""
    result = catalog()[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the raw responses into all five warehouse tables."""
    warehouse = _open_warehouse(spark, args)
    payloads = spark.read.schema(schemas.INPUT_SCHEMAS["payloads"]).parquet(
        args.payloads or warehouse.inputs.path("payloads")
    )
    return refresh.daily_refresh(warehouse, payloads, args.run_id, args.strict)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the five warehouse tables in the catalog and run a SQL statement."""
    _open_warehouse(spark, args).register(args.database)
    return spark.sql(args.statement)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append incoming prices missing from the price table, or backfill mid and spread in the FX history."""
    warehouse = _open_warehouse(spark, args)
    if args.table == "fx_history":
        return upkeep.backfill_quote_measures(warehouse)
    append_result = upkeep.append_new_prices(warehouse, warehouse["nav_arrivals"])
    upkeep.refresh_yields(warehouse)
    return append_result


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the input prices to an archive partitioned by month."""
    prices = ParquetTableProvider(spark, args.data).read(
        "fund_nav", schemas.ARCHIVED_PRICES
    )
    return upkeep.archive_prices(
        prices,
        args.output,
        [date.fromisoformat(f"{month}-01") for month in args.months],
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from a landing folder into one table."""
    schema_name, start_stream = STREAMS[args.name]
    landing = LandingZone(
        spark,
        args.landing,
        schemas.INPUT_SCHEMAS[schema_name],
        args.files_per_batch,
        args.every,
        args.format,
    )
    start_stream(landing, _open_warehouse(spark, args)).awaitTermination()


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the savings dashboard datasets."""
    tables = _tables(spark, args)
    return publish.publish_dashboard(
        tables, args.output, args.metric, args.days, args.fx_type, args.wallets
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the daily returns report."""
    tables = _tables(spark, args)
    return publish.publish_returns_report(
        tables, args.output, args.as_of, args.fx_type, args.wallets
    )


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert missing FX history quotes into a relational database."""
    table = QuoteTable(
        Database(spark, args.url, connections=args.connections), args.table
    )
    table.create_if_absent()
    table.insert_absent(_tables(spark, args)["fx_history"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="realyield")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, job: Job, warehouse: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of input tables, which is only read"
        )
        if warehouse:
            subparser.add_argument(
                "--warehouse",
                required=warehouse == "required",
                help="folder of maintained tables",
            )
            subparser.add_argument(
                "--buckets",
                type=int,
                default=TableLayout.min_buckets,
                help="least number to write",
            )
        return subparser

    subparser = add_command("query", _run_query)
    subparser.add_argument("name", choices=catalog(), metavar="name")
    subparser.add_argument("--output", help="new folder to write the result to")

    subparser = add_command("refresh", _run_refresh, warehouse="required")
    subparser.add_argument(
        "--run-id",
        required=True,
        help="names this batch of responses; repeat it to resume a run",
    )
    subparser.add_argument(
        "--payloads",
        help="folder of just this run's responses, instead of the input table",
    )
    subparser.add_argument(
        "--strict", action="store_true", help="fail on an invalid record"
    )

    subparser = add_command("sql", _run_sql, warehouse="required")
    subparser.add_argument("statement")
    subparser.add_argument(
        "--database", help="where to create the names, instead of the current database"
    )

    subparser = add_command("backfill", _run_backfill, warehouse="required")
    subparser.add_argument("table", choices=("fund_nav", "fx_history"))

    subparser = add_command("archive", _run_archive)
    subparser.add_argument("--output", required=True)
    subparser.add_argument(
        "--months", nargs="+", default=[], metavar="YYYY-MM", help="rewrite only these"
    )

    subparser = add_command("stream", _run_stream, warehouse="required")
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--landing", required=True, help="folder in which files of deliveries appear"
    )
    subparser.add_argument(
        "--format", choices=("parquet", "json"), default=LandingZone.file_format
    )
    subparser.add_argument(
        "--files-per-batch", type=int, default=LandingZone.files_per_batch
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    subparser = add_command("dashboard", _run_dashboard, warehouse="optional")
    subparser.add_argument("--output", required=True)
    subparser.add_argument("--metric", choices=market.METRICS, default=market.BY_PRICE)
    subparser.add_argument("--days", type=int, default=market.DEFAULT_WINDOW_DAYS)
    subparser.add_argument("--fx-type", default=BLUE)
    subparser.add_argument("--wallets", nargs="+", help="leave out all other wallets")

    subparser = add_command("report", _run_report, warehouse="optional")
    subparser.add_argument("--output", required=True)
    subparser.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    subparser.add_argument("--fx-type", default=BLUE)
    subparser.add_argument("--wallets", nargs="+", help="leave out all other wallets")

    subparser = add_command("sync", _run_sync, warehouse="optional")
    subparser.add_argument("--url", required=True, help="JDBC address of the database")
    subparser.add_argument("--table", default=QuoteTable.name)
    subparser.add_argument("--connections", type=int, default=Database.connections)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("realyield").setLevel(logging.INFO)
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(truncate=False)
