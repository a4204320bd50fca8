"""Command-line interface. Runs that need attention exit with status 1 so that any scheduler can alert on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from tallypost.jobs.refresh import refresh
from tallypost.jobs.retention import superseded
from tallypost.jobs.warehouse import Warehouse
from tallypost.quality.suite import read_checks, run_suite
from tallypost.queries import queries_by_name
from tallypost.queries.checks import STANDARD_CHECKS
from tallypost.session import build_session
from tallypost.sources.registry import SourceRegistry

# Options forwarded to the query as keyword arguments when set.
QUERY_OPTIONS = ("output", "run_time", "start", "end")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    return options.run(options)


def _refresh(options: argparse.Namespace) -> int:
    if options.resume and not options.run_time:
        raise SystemExit("--resume needs the --run-time of the run that was stopped")
    report = refresh(
        build_session(),
        options.input,
        options.output,
        options.run_time or datetime.now(UTC),
        export_date=options.export_date,
        resume=options.resume,
    )
    for load in report.loads:
        print(load)
    for result in report.models:
        print(f"{result.model.name}: {result.outcome}")
    print(f"outcome: {report.outcome}")
    return int(report.outcome != "refreshed")


def _check(options: argparse.Namespace) -> int:
    spark = build_session()
    checks = read_checks(spark, options.checks) if options.checks else STANDARD_CHECKS
    checks_dir = Warehouse.at(spark, options.output).path("checks")
    suite = run_suite(
        SourceRegistry.at(spark, options.input),
        checks,
        checks_dir,
        options.run_time or datetime.now(UTC),
    )
    for result in suite.results:
        print(
            f"{result.outcome:5} {result.check_name}: {result.error or result.failures}"
        )
    print(f"verdict: {suite.verdict}")
    return int(suite.verdict not in ("pass", "warn"))


def _query(options: argparse.Namespace) -> int:
    query = queries_by_name().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query {options.name!r}; the command 'list' names them all"
        )
    query_kwargs = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    accepted_params = set(inspect.signature(query).parameters)
    if unsupported := sorted(set(query_kwargs) - accepted_params):
        raise SystemExit(
            f"{options.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    result_df = query(build_session(), options.input, **query_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=80)
    return 0


def _superseded(options: argparse.Namespace) -> int:
    for path in superseded(Warehouse.at(build_session(), options.output)):
        print(path)
    return 0


def _list(options: argparse.Namespace) -> int:
    for name, query in queries_by_name().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallypost", description="Message analytics and data quality on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input",
        required=True,
        help="a folder of Parquet tables, or a JSON file that lists sources",
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="by default now; UTC unless it has a zone",
    )

    command = commands.add_parser(
        "refresh",
        parents=[common],
        help="land and load the exports, and build the models",
    )
    command.add_argument("--output", required=True, help="the warehouse folder")
    command.add_argument(
        "--export-date",
        type=date.fromisoformat,
        help="the exports to load; by default the newest",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that this run has finished before",
    )
    command.set_defaults(run=_refresh)

    command = commands.add_parser(
        "check", parents=[common], help="run data checks and store their failing rows"
    )
    command.add_argument("--output", required=True, help="the warehouse folder")
    command.add_argument(
        "--checks", help="a JSON file of checks; by default the standard ones"
    )
    command.set_defaults(run=_check)

    command = commands.add_parser(
        "query", parents=[common], help="run one query, and show or save its result"
    )
    command.add_argument("name")
    command.add_argument("--output", help="where a query that stores tables keeps them")
    command.add_argument(
        "--start", type=date.fromisoformat, help="the first day of a daily report"
    )
    command.add_argument(
        "--end",
        type=date.fromisoformat,
        help="the day after the last of a daily report",
    )
    command.add_argument("--save", help="a new folder for the whole result, as Parquet")
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")
    command.set_defaults(run=_query)

    command = commands.add_parser(
        "superseded",
        help="list the files and folders of a warehouse that may be removed",
    )
    command.add_argument("--output", required=True, help="the warehouse folder")
    command.set_defaults(run=_superseded)

    commands.add_parser("list", help="name all queries").set_defaults(run=_list)
    return parser
