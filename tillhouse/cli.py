"""Command-line interface. Each job's options are derived from its keyword arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import SECTIONS, Job
from tillhouse.errors import DataError
from tillhouse.session import start_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Pace

# Disable whitespace trimming: Spark also strips tabs, and two names may differ only by a tab.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def main(
    argv: Sequence[str] | None = None, sections: Mapping[str, Sequence[Job]] = SECTIONS
) -> int:
    """Run a command and return its exit code: 1 if a job fails on invalid or missing data."""
    options = _build_parser(sections).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataError, FileNotFoundError, SparkRuntimeException) as error:
        print(f"Stopped: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(sections: Mapping[str, Sequence[Job]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(
        command=_list_jobs, sections=sections
    )

    jobs = commands.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for job in chain(*sections.values()):
        _add_job_options(
            jobs.add_parser(job.__name__, description=inspect.getdoc(job)), job
        )

    sql_parser = commands.add_parser("sql", help="query the tables of a warehouse")
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    _add_output_options(sql_parser)
    sql_parser.set_defaults(command=_run_sql)

    superseded = commands.add_parser(
        "superseded", help="list data folders that may be expired"
    )
    superseded.add_argument("warehouse")
    superseded.set_defaults(command=_list_superseded)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("source", help="folder of input tables, or a warehouse")
    for name, default in _get_keyword_defaults(job).items():
        flag = f"--{name.replace('_', '-')}"
        if name == "target":
            parser.add_argument(
                flag, required=True, help="warehouse folder to write to"
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, help="files per micro-batch"
            )
            parser.add_argument(
                "--every", help="keep running at this interval, e.g. '5 minutes'"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"[{default}]"
            )
    _add_output_options(parser)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--export", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print [50]"
    )


def _get_keyword_defaults(job: Job) -> dict:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _list_jobs(options: argparse.Namespace) -> None:
    for section, jobs in options.sections.items():
        print(f"\n{section}")
        for job in jobs:
            print(f"  {job.__name__:31} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {
        name: vars(options).get(name) for name in _get_keyword_defaults(options.job)
    }
    if "pace" in job_kwargs:
        job_kwargs["pace"] = Pace(options.files_per_batch, options.every)
    _output_result(
        options.job(_get_or_create_session(), options.source, **job_kwargs), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    Warehouse(spark, options.warehouse).create_views()
    _output_result(spark.sql(options.statement), options)


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in Warehouse(
        _get_or_create_session(), options.warehouse
    ).superseded_folders():
        print(folder)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.export:
        write_options = _CSV_OPTIONS if options.format == "csv" else {}
        df.write.save(options.export, options.format, **write_options)
    else:
        df.show(options.show, truncate=40)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()
