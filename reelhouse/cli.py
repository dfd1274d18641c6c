"""Command-line interface for the daily pipeline, individual jobs, imports, streaming and SQL queries."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.audits.quality_log import logged_checks
from reelhouse.bronze.plain_files import import_csv, import_rate_responses
from reelhouse.bronze.tables import (
    BRONZE_TABLES,
    CATALOGUE_COLUMNS,
    QUOTES,
    register_history,
)
from reelhouse.jobs import Job, all_jobs
from reelhouse.plans.daily import run_daily
from reelhouse.plans.lease import exclusive_run
from reelhouse.plans.publish import publish
from reelhouse.plans.recovery import retract_day
from reelhouse.session import start_session
from reelhouse.sources.lakehouse import Lakehouse
from reelhouse.sources.landing import Landing
from reelhouse.streaming.landing import ingest_landing_stream
from reelhouse.streaming.live import (
    compact_live_tables,
    refresh_live_tables,
    read_live_tables,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(args)


def _run(args: Namespace) -> None:
    """Process landing files through Bronze, Silver and Gold."""
    lake = Lakehouse(_create_session(args), args.lake)
    if args.history:
        register_history(lake, args.history)
    if args.publish is not None:
        lake.keep_published(args.publish)
    run_daily(
        Landing(lake.spark, args.landing, args.loaded_at), lake, args.as_of, args.run_id
    )


def _import(args: Namespace) -> None:
    """Append a CSV file or saved exchange rate API responses to Bronze."""
    lake = Lakehouse(_create_session(args), args.lake)
    with exclusive_run(lake):
        if args.table == QUOTES:
            import_rate_responses(lake, args.path, args.loaded_at)
        else:
            import_csv(lake, args.table, args.path, args.loaded_at)


def _retract(args: Namespace) -> None:
    """Retract a day's loads from Bronze, rebuild Silver and Gold, and show the changed films."""
    _write_or_show(
        retract_day(Lakehouse(_create_session(args), args.lake), args.day, args.as_of),
        args,
    )


def _follow(args: Namespace) -> None:
    """Incrementally update the streaming tables with data that arrived since the last run."""
    lake = Lakehouse(_create_session(args), args.lake)
    with exclusive_run(lake):
        if args.landing:
            for source in CATALOGUE_COLUMNS:
                ingest_landing_stream(lake, Landing(lake.spark, args.landing), source)
        refresh_live_tables(lake)
        if args.compact:
            compact_live_tables(lake)


def _jobs(_args: Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _job(args: Namespace) -> None:
    """Run one job on a lakehouse or a directory of exported tables."""
    job = all_jobs()[args.name]
    options = {name: _parse_job_option(job, name, text) for name, text in args.set}
    _write_or_show(job(_create_session(args), args.data, **options), args)


def _sql(args: Namespace) -> None:
    """Run a SQL query against lakehouse tables such as gold.dim_movies or live_financials."""
    lake = Lakehouse(_create_session(args), args.lake)
    publish(lake, lasting=False)
    for name, df in read_live_tables(lake).items():
        df.createOrReplaceTempView(f"live_{name}")
    _write_or_show(lake.spark.sql(args.query), args)


def _quality_log(args: Namespace) -> None:
    """Show the logged data quality checks for Silver and Gold, newest first."""
    _write_or_show(logged_checks(Lakehouse(_create_session(args), args.lake)), args)


def _create_session(args: Namespace) -> SparkSession:
    return start_session(args.master, dict(args.conf))


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.rows, truncate=80)


def _parse_job_option(job: Job, name: str, text: str) -> object:
    """Parse a job option from a string based on the type of its default value."""
    options = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in options:
        raise SystemExit(
            f"{job.__name__} has no option {name!r}; it has: {', '.join(options) or 'none'}"
        )
    default = options[name].default
    if default is None or isinstance(default, str):
        return text
    try:
        return (
            date.fromisoformat(text) if isinstance(default, date) else json.loads(text)
        )
    except ValueError:
        raise SystemExit(
            f"cannot read {text!r} as a value of {name}, whose default is {default}"
        ) from None


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    session, lake, output = (ArgumentParser(add_help=False) for _ in range(3))
    session.add_argument(
        "--master",
        help="the Spark master; by default the one that Spark is configured with",
    )
    session.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    lake.add_argument("--lake", required=True, help="the root folder of the lakehouse")
    output.add_argument(
        "--out",
        help="write all rows as Parquet to this new folder instead of showing the first",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = ArgumentParser(
        prog="reelhouse", description="A lakehouse for a dirty film catalogue."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    now = datetime.now(UTC)
    run = add_command("run", _run, session, lake)
    run.add_argument("--landing", required=True, help="the landing folder")
    run.add_argument("--history", help="a folder of exported Bronze tables to continue")
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=now.date(),
        help="the reporting date; today if absent",
    )
    run.add_argument(
        "--loaded-at",
        type=_moment,
        help="the load time of files with fixed names; else the newest's",
    )
    run.add_argument(
        "--run-id", help="the id of a stopped run, to skip the tasks that it finished"
    )
    run.add_argument(
        "--publish",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="keep the tables in the SQL catalog",
    )

    load = add_command("import", _import, session, lake)
    load.add_argument("table", choices=BRONZE_TABLES)
    load.add_argument("path", help="a file or a folder of files")
    load.add_argument(
        "--loaded-at",
        type=_moment,
        default=now,
        help="the load's time in UTC; repeat it on a retry",
    )

    retract = add_command("retract", _retract, session, lake, output)
    retract.add_argument(
        "day", type=date.fromisoformat, help="the UTC day of the bad loads"
    )
    retract.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=now.date(),
        help="the reporting date",
    )

    follow = add_command("follow", _follow, session, lake)
    follow.add_argument("--landing", help="first pick up this folder's new files")
    follow.add_argument(
        "--compact",
        action="store_true",
        help="then drop the superseded rows of the streamed tables",
    )

    add_command("jobs", _jobs)

    job = add_command("job", _job, session, output)
    job.add_argument(
        "name",
        choices=all_jobs(),
        metavar="NAME",
        help="one of those that the command 'jobs' lists",
    )
    job.add_argument(
        "--data",
        required=True,
        help="a lakehouse, or a folder with one <table>.parquet per table",
    )
    job.add_argument(
        "--set",
        **key_value_kwargs,
        help="an option of the job, such as count=20 or lake_dir=/data/lake",
    )

    add_command("sql", _sql, session, lake, output).add_argument("query")
    add_command("checks", _quality_log, session, lake, output)
    return parser
