"""The commands that a scheduler or an analyst runs."""

import argparse
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from unitbook.period import Period, resolve_run_date
from unitbook.plans.calendar import NoBusinessDayError, reporting_period
from unitbook.ready_made import QUERIES, describe
from unitbook.reports.backfill import backfill_kpis
from unitbook.reports.catalogue import REPORTS
from unitbook.reports.run import OUTCOME_FAILED, run_reports
from unitbook.session import build_session
from unitbook.sources.feeds import DEFAULT_FILES_PER_BATCH, read_feed
from unitbook.sources.mapped import MappedSource
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.sources.statements import run_statement
from unitbook.storage.sheets import export_csv
from unitbook.storage.snapshots import replace_table
from unitbook.streaming.destination import StreamDestination
from unitbook.streaming.jobs import JOB_NAMES, StreamJobs
from unitbook.upkeep.archive import archive_closed_accounts
from unitbook.upkeep.capture import capture_order_changes
from unitbook.upkeep.load import import_registry, load_registry, store_statistics
from unitbook.upkeep.pseudonyms import pseudonymise_registry, withheld_secret


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(*map(describe, QUERIES.values()), sep="\n")
        return 0
    try:
        return options.run(build_session(f"unitbook {options.command}"), options) or 0
    except (ValueError, FileExistsError, NoBusinessDayError) as error:
        print(f"unitbook: {error}", file=sys.stderr)
        return 1


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    source = MappedSource.from_session(spark, options.source)
    if options.totals:
        profile = import_registry(source, options.data, options.buckets)
    else:
        profile = load_registry(
            source.tables, options.data, source.concurrency, options.buckets
        )
    profile.show(100, truncate=False)


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    store_statistics(_registry(spark, options))


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    archive_closed_accounts(_registry(spark, options), options.output, options.cutoff)


def _run_pseudonymise(spark: SparkSession, options: argparse.Namespace) -> None:
    with withheld_secret(spark) as secret:
        pseudonymise_registry(_registry(spark, options), options.output, secret)


def _run_capture(spark: SparkSession, options: argparse.Namespace) -> None:
    old_orders = Registry.from_parquet(spark, options.earlier).raw(UNIT_ORDERS)
    capture_order_changes(
        old_orders, _registry(spark, options).raw(UNIT_ORDERS), options.output
    )


def _run_period(spark: SparkSession, options: argparse.Namespace) -> None:
    period = reporting_period(_registry(spark, options), options.run_date)
    print(f"{period.start}:{period.end}")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> int:
    names = options.names or list(REPORTS)
    periods = dict.fromkeys(names, options.period) if options.period else {}
    log = run_reports(
        spark,
        options.data,
        options.output,
        names,
        options.run_date,
        periods,
        refresh=options.refresh,
    )
    log.show(truncate=80)
    return 0 if log.filter(log.outcome == OUTCOME_FAILED).isEmpty() else 1


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    backfill_kpis(
        _registry(spark, options), options.output, options.period, options.balances
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    registry = _registry(spark, options)
    period = options.period or reporting_period(registry, options.run_date)
    statement = options.file.read_text(encoding="utf-8")
    df = run_statement(registry, statement, {"start": period.start, "end": period.end})
    export_csv(df, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    kwargs = dict(_parse_argument(query, argument) for argument in options.arguments)
    if "run_date" in get_type_hints(query):
        kwargs.setdefault("run_date", resolve_run_date())
    df = query(spark, options.data, **kwargs)
    if options.csv:
        export_csv(df, options.output)
    else:
        replace_table(df, options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    jobs = StreamJobs(
        lambda table: read_feed(
            spark,
            table.path_in(options.feeds or options.data),
            table,
            options.files_per_batch,
        ),
        _registry(spark, options),
        StreamDestination(
            spark, options.output, options.interval, options.state_partitions
        ),
    )
    if options.job != "kpis":
        stream = getattr(jobs, options.job)()
    elif options.period:
        stream = jobs.kpis(options.period)
    else:
        raise ValueError("The kpis stream needs --period")
    stream.query.awaitTermination()
    # The output table does not exist until the first input file has arrived.
    with suppress(FileNotFoundError):
        stream.read().show(truncate=False)


def _registry(spark: SparkSession, options: argparse.Namespace) -> Registry:
    return Registry.from_parquet(spark, options.data)


def _parse_argument(query: Callable, argument: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` using the query's type hint for that parameter."""
    name, _, value = argument.partition("=")
    type_hint = get_type_hints(query).get(name)
    parsers = {date: date.fromisoformat, Period: Period.parse, int: int, str: str}
    for candidate_type in get_args(type_hint) or [type_hint]:
        if candidate_type in parsers and name != "data_dir":
            return name, parsers[candidate_type](value)
    raise ValueError(f"Cannot set {name} of {describe(query)}")


def _build_parser() -> argparse.ArgumentParser:
    shared_options = {
        "--data": {
            "required": True,
            "help": "the registry folder, holding <table>.parquet",
        },
        "--output": {"required": True, "help": "the folder to write"},
        "--run-date": {"type": date.fromisoformat, "help": "today by default"},
        "--period": {
            "type": Period.parse,
            "metavar": "START:END",
            "help": "both days included",
        },
    }
    parser = argparse.ArgumentParser(prog="unitbook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, summary: str, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for flag in ("--data", *flags):
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    report_flags = ("--output", "--run-date", "--period")

    load = add_command(
        "load", _run_load, "check and normalise the registry into the --data folder"
    )
    load.add_argument(
        "--source", help="a folder of raw tables; by default the JDBC database"
    )
    load.add_argument(
        "--buckets", type=int, help="lay orders and stock out to join unshuffled"
    )
    load.add_argument(
        "--totals", action="store_true", help="print each column's control total"
    )

    add_command(
        "analyse",
        _run_analyse,
        "store heavy-key statistics in a folder that was not loaded",
    )

    archive = add_command(
        "archive", _run_archive, "part the ledger into live and archive", "--output"
    )
    archive.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="closed by then"
    )

    add_command(
        "pseudonymise",
        _run_pseudonymise,
        "copy the registry with tokens for names",
        "--output",
    )

    capture = add_command(
        "capture", _run_capture, "store the changes between two extracts", "--output"
    )
    capture.add_argument(
        "--earlier", required=True, help="the registry folder before --data"
    )

    add_command(
        "period",
        _run_period,
        "print the period that a report would cover",
        "--run-date",
    )

    report = add_command(
        "report", _run_report, "publish reports, resuming an earlier run", *report_flags
    )
    report.add_argument(
        "names", nargs="*", help=f"all by default: {', '.join(REPORTS)}"
    )
    report.add_argument(
        "--refresh", action="store_true", help="redo reports already written"
    )

    backfill = add_command(
        "backfill", _run_backfill, "store past days' figures", "--output", "--period"
    )
    backfill.add_argument(
        "--balances", help="a folder for opening balances, to rerun a --period from"
    )

    sql = add_command(
        "sql", _run_sql, "run a statement with :start and :end into CSV", *report_flags
    )
    sql.add_argument("file", type=Path, help="a file of Spark SQL")

    commands.add_parser("list", help="list the ready-made queries with their arguments")

    query = add_command(
        "query", _run_query, "run a ready-made query and store its result", "--output"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by 'list'"
    )
    query.add_argument(
        "arguments", nargs="*", metavar="NAME=VALUE", help="like cutoff=2024-06-30"
    )
    query.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )

    stream = add_command(
        "stream", _run_stream, "keep a table current from feeds", "--output", "--period"
    )
    stream.add_argument("job", choices=JOB_NAMES)
    stream.add_argument(
        "--feeds", help="where files land in <table>.parquet/; --data by default"
    )
    stream.add_argument(
        "--interval", help='like "1 minute"; by default stop once caught up'
    )
    stream.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)
    stream.add_argument("--state-partitions", type=int, help="fixed at the first start")
    return parser
