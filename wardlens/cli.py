"""Command-line interface: refresh the warehouse, run a named job, compute measures or run SQL."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens.operators.measures import DASHBOARD_MEASURES, MEASURES, kpis
from wardlens.operators.model_calls import CallLimits, Model
from wardlens.operators.risk.model import Candidate
from wardlens.plans import refresh, streams
from wardlens.plans.catalog import JOBS, get_job_summary
from wardlens.plans.tables import Tables
from wardlens.session import build_session
from wardlens.site import Site, current_site, use_site
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.ingest import get_dropped_counts

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{get_job_summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    if args.site:
        use_site(args.site)
    spark = build_session(args.master, dict(args.conf))
    result = args.action(spark, args)
    if result is None:
        return
    if args.order_by:
        result = spark.sql(
            "SELECT * FROM {rows} ORDER BY " + args.order_by, rows=result
        )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


def _ingest_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    return refresh.bronze_ingest(
        spark, args.raw_dir, warehouse, args.tables, args.single_line
    )


def _refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    partitions = refresh.PARTITION_COLUMNS if args.by_year else {}
    warehouse = Warehouse(spark, args.warehouse, args.database, partitions=partitions)
    return refresh.nightly_refresh(spark, args.raw_dir, warehouse, args.single_line)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    _, _, *option_params = inspect.signature(job, eval_str=True).parameters.values()
    option_types = {parameter.name: parameter.annotation for parameter in option_params}
    options = {}
    for name, text in args.options:
        if name not in option_types:
            raise SystemExit(
                f"{args.job} has no option {name}; it has {list(option_types)}"
            )
        options[name] = _parse_option(spark, text, option_types[name])
    if missing := [
        p.name for p in option_params if p.default is p.empty and p.name not in options
    ]:
        raise SystemExit(
            f"{args.job} needs {' and '.join(missing)}, given as NAME=module:function"
        )
    return job(spark, args.data_dir, **options)


def _kpis_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    filters: dict[str, list[str]] = {}
    for column, value in args.where:
        filters.setdefault(column, []).append(value)
    return kpis(Tables(spark, args.data_dir), args.measures, args.by, filters)


def _sql_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Tables(spark, args.data_dir).sql(args.text)


def _watch_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the monitoring streams until interrupted, or until a query stops or fails."""
    queries = streams.start_monitoring(
        spark, args.data_dir, args.warehouse, args.every, args.lateness
    )
    last_logged_batch = {query.id: -1 for query in queries}
    try:
        with suppress(KeyboardInterrupt):
            while not any(query.awaitTermination(1) for query in queries):
                for query in queries if args.lateness else ():
                    last_logged_batch[query.id] = _log_dropped_late_rows(
                        query, last_logged_batch[query.id]
                    )
    finally:
        for query in queries:
            query.stop()


def _log_dropped_late_rows(query: StreamingQuery, last_logged_batch: int) -> int:
    """Log rows dropped in batches after ``last_logged_batch``; return the last batch ID logged."""
    dropped_counts = {
        batch_id: counts
        for batch_id, counts in get_dropped_counts(query).items()
        if batch_id > last_logged_batch
    }
    for batch_id, (future_count, late_count) in dropped_counts.items():
        log.warning(
            "batch %d left out %d fast-clocked and %d late rows",
            batch_id,
            future_count,
            late_count,
        )
    return max(dropped_counts, default=last_logged_batch)


def _board_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return streams.refresh_board(spark, args.data_dir, args.warehouse, args.as_of)


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    since = current_site().now() - args.last if args.last else None
    for name, table in streams.live_tables(spark, args.warehouse, since).items():
        table.createOrReplaceTempView(name)
    return spark.sql(args.text)


def _parse_option(spark: SparkSession, text: str, option_type: object) -> object:
    """Parse a job option according to its type annotation, defaulting to JSON."""
    parsers = {
        str: str,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: _parse_duration,
        DataFrame: spark.read.parquet,
        Model: pkgutil.resolve_name,
        CallLimits: lambda text: CallLimits(**json.loads(text)),
        Sequence[Candidate]: lambda text: [
            Candidate(**item) for item in json.loads(text)
        ],
    }
    allowed_types = (
        get_args(option_type) if isinstance(option_type, UnionType) else (option_type,)
    )
    parse = next((parsers[t] for t in allowed_types if t in parsers), json.loads)
    return parse(text)


def _parse_duration(text: str) -> timedelta:
    return pd.Timedelta(text).to_pytimedelta()


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    session_options.add_argument(
        "--conf",
        action="append",
        type=_parse_assignment,
        default=[],
        help="Spark setting as NAME=VALUE",
    )
    session_options.add_argument(
        "--site", type=Site.load, help="JSON file with beds and watchlist"
    )
    output_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    output_options.add_argument(
        "--output", help="new Parquet folder for the whole result"
    )
    output_options.add_argument(
        "--order-by", help='order of the rows, such as "alert_count DESC"'
    )
    output_options.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    load_options = argparse.ArgumentParser(add_help=False, parents=[output_options])
    load_options.add_argument("raw_dir", help="folder of the CSV exports")
    load_options.add_argument("warehouse", help="folder of the stored tables")
    load_options.add_argument(
        "--database", help="catalog database to register the tables in"
    )
    load_options.add_argument(
        "--single-line",
        nargs="+",
        choices=refresh.EXPORTS,
        default=(),
        help="exports without line breaks inside fields, whose files many tasks can share",
    )

    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named jobs")

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[load_options], help="land exports as bronze tables"
    )
    ingest_parser.add_argument(
        "--tables", nargs="+", choices=refresh.EXPORTS, default=refresh.EXPORTS
    )
    ingest_parser.set_defaults(action=_ingest_command)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[load_options], help="rebuild bronze, silver and gold"
    )
    refresh_parser.add_argument(
        "--by-year", action="store_true", help="partition the large fact tables"
    )
    refresh_parser.set_defaults(action=_refresh_command)

    run_parser = subparsers.add_parser(
        "run", parents=[output_options], help="run a named job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder of input tables, or a refreshed warehouse"
    )
    run_parser.add_argument(
        "options", nargs="*", type=_parse_assignment, metavar="NAME=VALUE"
    )
    run_parser.set_defaults(action=_run_command)

    kpis_parser = subparsers.add_parser(
        "kpis", parents=[output_options], help="compute dashboard measures"
    )
    kpis_parser.add_argument("data_dir")
    kpis_parser.add_argument(
        "--measures",
        nargs="+",
        choices=MEASURES,
        default=list(DASHBOARD_MEASURES),
        metavar="NAME",
    )
    kpis_parser.add_argument("--by", nargs="+", default=(), metavar="COLUMN")
    kpis_parser.add_argument(
        "--where", nargs="+", type=_parse_assignment, default=(), metavar="COLUMN=VALUE"
    )
    kpis_parser.set_defaults(action=_kpis_command)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_options], help="run SQL over the named tables"
    )
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("text")
    sql_parser.set_defaults(action=_sql_command)

    watch_parser = subparsers.add_parser(
        "watch", parents=[session_options], help="keep the live tables current"
    )
    watch_parser.add_argument(
        "data_dir", help="folder in which monitor_messages.parquet grows"
    )
    watch_parser.add_argument("warehouse")
    watch_parser.add_argument("--every", default="30 seconds")
    watch_parser.add_argument(
        "--lateness",
        type=_parse_duration,
        help='how long windows wait, such as "2 days"; else for ever',
    )
    watch_parser.set_defaults(action=_watch_command)

    board_parser = subparsers.add_parser(
        "board", parents=[output_options], help="refresh the monitoring board once"
    )
    board_parser.add_argument(
        "data_dir", help="folder in which monitor_messages.parquet grows"
    )
    board_parser.add_argument("warehouse")
    board_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a UTC time instead of now"
    )
    board_parser.set_defaults(action=_board_command)

    live_parser = subparsers.add_parser(
        "live", parents=[output_options], help="run SQL over the live tables"
    )
    live_parser.add_argument("warehouse")
    live_parser.add_argument("text")
    live_parser.add_argument(
        "--last", type=_parse_duration, help='read only this much, such as "1 hour"'
    )
    live_parser.set_defaults(action=_live)
    return parser
