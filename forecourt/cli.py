"""Command-line interface for running warehouse jobs and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from forecourt.jobs.gold import refresh_gold
from forecourt.jobs.ingest import ingest_folder
from forecourt.jobs.refresh import NEW_DAYS, OK, RefreshOptions, run_refresh_task
from forecourt.jobs.repair import repair_star
from forecourt.jobs.silver import quarantine_prices
from forecourt.operators.star import Selection
from forecourt.plans.catalog import discover_queries
from forecourt.session import build_session
from forecourt.sources.tables import SILVER_PRICES
from forecourt.sources.warehouse import UNPARTITIONED, Warehouse
from forecourt.streaming import prices
from forecourt.streaming.documents import REFRESH_INTERVAL, start_refresh
from forecourt.streaming.runtime import read_landing_stream, read_table_stream

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_LIVE_VIEWS = {
    "prices": prices.start_current_prices,
    "changes": prices.start_price_changes,
    "slots": prices.start_slot_statistics,
    "ranking": prices.start_province_ranking,
}

# Parsers for query parameter values, keyed by type annotation.
_TYPE_PARSERS = {
    "str": str,
    "str | None": str,
    "int": int,
    "float": float,
    "datetime": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("forecourt").setLevel(logging.INFO)
    return options.command(build_session(), options) or 0


def _run_create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the tables for a new warehouse."""
    Warehouse(spark, options.root).create()


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new documents from a landing folder into RAW."""
    log_df = ingest_folder(spark, options.landing, options.root).log.written()
    log_df.groupBy("status").count().orderBy("status").show()


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load newly ingested captures into SILVER and GOLD."""
    refresh_options = RefreshOptions(
        zone=options.zone, update_stations=options.update_stations
    )
    days = options.days if options.full or options.days else NEW_DAYS
    status = run_refresh_task(
        Warehouse(spark, options.root), days, refresh_options, options.due
    )
    print(status)
    return 0 if status == OK else 1


def _run_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge existing SILVER data into GOLD without reading RAW."""
    refresh_gold(Warehouse(spark, options.root), options.days, zone=options.zone)


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream documents from the landing folder into all layers."""
    documents_df = read_landing_stream(spark, options.landing, options.max_files)
    warehouse = Warehouse(spark, options.root)
    start_refresh(
        warehouse, documents_df, options.checkpoint, options.every, zone=options.zone
    ).awaitTermination()


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain a live view from the stream of SILVER prices."""
    warehouse = Warehouse(spark, options.root)
    start_view = _LIVE_VIEWS[options.view]
    stream_df = read_table_stream(warehouse, SILVER_PRICES)
    start_view(
        warehouse, stream_df, options.checkpoint, options.every
    ).awaitTermination()


def _run_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the quarantine table of prices that cannot be loaded."""
    rejected_df = quarantine_prices(
        Warehouse(spark, options.root), options.days or [UNPARTITIONED]
    ).written()
    rejected_df.groupBy("reason").count().orderBy("reason").show()


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine rows that violate the star schema's key constraints."""
    repair_star(Warehouse(spark, options.root))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and show its first rows, or write the full result as Parquet."""
    query = discover_queries()[options.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in parameters or parameters[name].annotation not in _TYPE_PARSERS:
            raise SystemExit(
                f"{options.name} has no parameter {name} that can be set here"
            )
        query_kwargs[name] = _TYPE_PARSERS[parameters[name].annotation](text)
    filters = {field.name: getattr(options, field.name) for field in fields(Selection)}
    if any(filters.values()):
        if "selection" not in parameters:
            raise SystemExit(f"{options.name} takes no filters")
        query_kwargs["selection"] = Selection(**filters)
    for name, parameter in list(parameters.items())[2:]:
        if name not in query_kwargs and parameter.default is parameter.empty:
            raise SystemExit(f"{options.name} needs --set {name}=VALUE")
    result_df = query(spark, options.root, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("root", help="the warehouse folder")
        return subparser

    add_command("create", _run_create)
    ingest = add_command("ingest", _run_ingest)
    refresh = add_command("refresh", _run_refresh)
    gold = add_command("gold", _run_gold)
    follow = add_command("follow", _run_follow)
    live = add_command("live", _run_live)
    quarantine = add_command("quarantine", _run_quarantine)
    add_command("repair", _run_repair)
    query = add_command("query", _run_query)

    live.add_argument("view", choices=_LIVE_VIEWS)
    for subparser in (ingest, follow):
        subparser.add_argument("landing", help="the folder in which documents arrive")
    for subparser in (follow, live):
        subparser.add_argument(
            "checkpoint", help="a lasting folder for the stream's progress"
        )
        subparser.add_argument(
            "--every", default=REFRESH_INTERVAL, help="the time between batches"
        )
        subparser.add_argument(
            "--once",
            action="store_const",
            const=None,
            dest="every",
            help="catch up, then stop",
        )
    for subparser in (refresh, gold, follow):
        subparser.add_argument(
            "--zone", default="UTC", help="the zone of the time dimension"
        )
    for subparser in (refresh, gold, quarantine):
        subparser.add_argument(
            "--days",
            nargs="+",
            type=_normalize_iso_date,
            help="only these UTC capture dates",
        )
    refresh.add_argument(
        "--full", action="store_true", help="read all of RAW, to repair the layers"
    )
    refresh.add_argument(
        "--update-stations",
        action="store_true",
        help="follow stations' newest descriptions",
    )
    refresh.add_argument(
        "--due", type=datetime.fromisoformat, help="when this run was scheduled"
    )
    follow.add_argument("--max-files", type=int, help="the most files in one batch")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="a new folder for the result")
    query.add_argument("--set", nargs="+", default=[], metavar="PARAMETER=VALUE")
    for filter_flag in (
        "--products",
        "--provinces",
        "--municipalities",
        "--brands",
        "--stations",
    ):
        query.add_argument(filter_flag, nargs="+", metavar="NAME")
    for time_flag in ("--start", "--end"):
        query.add_argument(
            time_flag, type=datetime.fromisoformat, help="UTC unless it has an offset"
        )
    return parser


def _normalize_iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()
