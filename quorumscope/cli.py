"""Publish the daily report, keep its stored tables current, or run a single query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date

from pyspark.errors import AnalysisException

from quorumscope.catalog import QUERIES
from quorumscope.functions.dates import WeeklySampling
from quorumscope.jobs.owner_days import refresh_owner_days
from quorumscope.jobs.queries import restate_owner_days
from quorumscope.jobs.report import ReportSources, publish_report
from quorumscope.jobs.snapshots import stage_report_sources
from quorumscope.plans.summaries.report import ReportSettings
from quorumscope.session import build_session
from quorumscope.sources.schemas import (
    NETWORK_DAYS,
    PROVIDER_DAYS,
    PROVIDERS,
    SchemaError,
)
from quorumscope.sources.store import TableStore
from quorumscope.sources.tables import Tables
from quorumscope.streaming.report import HealthReport
from quorumscope.streaming.rewards import OwnerDayRewards, ThresholdAlerts
from quorumscope.streaming.runner import StreamJob, start_stream
from quorumscope.streaming.sheets import SheetUploads
from quorumscope.streaming.spells import EarningSessions
from quorumscope.streaming.updates import CorrectedNakamoto, UpdateLateness

MAX_DISPLAY_CHARS = 80
FILE_FORMATS = ("parquet", "orc", "json", "csv")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
REPORT_SOURCES = (PROVIDER_DAYS, PROVIDERS, NETWORK_DAYS)
STREAMS: dict[str, Callable[[Tables], StreamJob]] = {
    "health_report": lambda tables: HealthReport(tables.providers()),
    "owner_day_rewards": lambda tables: OwnerDayRewards(tables.providers()),
    "threshold_alerts": lambda tables: ThresholdAlerts(tables.providers()),
    "owner_earning_spells": lambda tables: EarningSessions(tables.providers()),
    "corrected_nakamoto": lambda t: CorrectedNakamoto(t.provider_days(), t.providers()),
    "update_lateness": lambda _: UpdateLateness(),
    "sheet_uploads": lambda _: SheetUploads(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A missing or unusable source ends it with a one-line message."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quorumscope").setLevel(logging.INFO)
    try:
        args.command(args)
    except SchemaError as error:
        raise SystemExit(f"quorumscope: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(f"quorumscope: {error}") from error


def _report(args: argparse.Namespace) -> None:
    """Publish the daily report and print its headline cards."""
    spark = build_session()
    paths = []
    for source in REPORT_SOURCES:
        if not (getattr(args, source.name) or args.data_dir):
            raise SystemExit(
                f"quorumscope: give a data folder or {_format_flag(source.name)}"
            )
        paths.append(
            getattr(args, source.name) or Tables(spark, args.data_dir).path(source)
        )
    sources = ReportSources(*paths, args.cost_sheet)
    if args.staging:
        sources = stage_report_sources(TableStore(spark, args.staging), sources)
    settings = ReportSettings(
        args.threshold,
        WeeklySampling(
            WEEKDAYS.index(args.concentration_weekday), args.concentration_start
        ),
        WeeklySampling(WEEKDAYS.index(args.security_weekday), args.security_start),
    )
    report = publish_report(
        spark, sources, args.store, file_format=args.format, settings=settings
    )
    report.read("stat_cards").show(truncate=False)


def _refresh(args: argparse.Namespace) -> None:
    """Recompute the recent dates of the stored owner-day table."""
    tables = Tables(build_session(), args.data_dir)
    store = TableStore(tables.spark, args.store)
    refresh_owner_days(store, tables.provider_days(), tables.providers(), args.since)


def _restate(args: argparse.Namespace) -> None:
    """Carry corrections and transfers of any age into the stored owner-day table."""
    restate_owner_days(build_session(), args.data_dir, args.store).groupBy(
        "status"
    ).count().show()


def _stream(args: argparse.Namespace) -> None:
    """Absorb the Parquet files that arrive in a landing folder."""
    tables = Tables(build_session(), args.data_dir)
    job = STREAMS[args.job](tables)
    start_stream(
        tables.spark, job, args.landing, args.store, args.every
    ).awaitTermination()


def _run(args: argparse.Namespace) -> None:
    """Run a query, and print its first rows or save them all."""
    result = QUERIES[args.query](build_session(), args.data_dir)
    if args.save:
        result.write.save(args.save, format=args.format, header=True)
    else:
        result.show(truncate=MAX_DISPLAY_CHARS)


def _show(args: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or list the store's tables."""
    store = TableStore(build_session(), args.store)
    if args.table is None:
        print(f"version {store.version} {store.properties}", *store, sep="\n")
    elif args.table in store:
        store.read(args.table).show(truncate=MAX_DISPLAY_CHARS)
    else:
        raise SystemExit(f"quorumscope: {args.store} holds no table {args.table}")


def _obsolete(args: argparse.Namespace) -> None:
    """List the folders of a store that its current version no longer needs."""
    for folder in TableStore(build_session(), args.store).obsolete_folders():
        print(folder)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(query)}")


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_report_options(report: argparse.ArgumentParser) -> None:
    for source in REPORT_SOURCES:
        report.add_argument(
            _format_flag(source.name),
            metavar="PATH",
            help="read from here, not data_dir",
        )
    report.add_argument(
        "--cost-sheet", help="CSV file that replaces the estimated attack cost"
    )
    report.add_argument(
        "--staging", help="store that keeps the provider sources for 12 hours"
    )
    usual = ReportSettings()
    report.add_argument(
        "--threshold",
        type=int,
        choices=range(1, 100),
        default=usual.threshold,
        metavar="PERCENT",
    )
    for name in ("concentration", "security"):
        weekday, start = astuple(getattr(usual, name))
        report.add_argument(
            f"--{name}-weekday", choices=WEEKDAYS, default=WEEKDAYS[weekday]
        )
        report.add_argument(
            f"--{name}-start",
            type=date.fromisoformat,
            default=start,
            metavar="YYYY-MM-DD",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quorumscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    positionals = {
        "query": {
            "choices": QUERIES,
            "metavar": "query",
            "help": "see the list command",
        },
        "job": {"choices": STREAMS},
        "data_dir": {
            "help": "folder with the source tables, each named <table>.parquet"
        },
        "landing": {"help": "folder in which new files appear"},
        "store": {"help": "folder of the published tables"},
    }

    def add(command: Callable, *names: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(command=command)
        for name in names:
            sub.add_argument(name, **positionals[name])
        return sub

    report = add(_report)
    report.add_argument("data_dir", nargs="?", **positionals["data_dir"])
    report.add_argument("store", **positionals["store"])
    _add_report_options(report)

    refresh = add(_refresh, "data_dir", "store")
    refresh.add_argument(
        "--since", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )

    stream = add(_stream, "job", "data_dir", "landing", "store")
    stream.add_argument(
        "--every", help='keep running, with a batch every "10 minutes" or so'
    )

    run = add(_run, "query", "data_dir")
    run.add_argument("--save", metavar="FOLDER", help="new folder for the whole result")

    for writer in (report, run):
        writer.add_argument("--format", default="parquet", choices=FILE_FORMATS)

    add(_show, "store").add_argument("table", nargs="?")
    add(_restate, "data_dir", "store")
    add(_obsolete, "store")
    add(_list)
    return parser
