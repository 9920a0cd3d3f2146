"""The command line: list and run the named jobs, and check, load or ingest staged files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spokehouse.csv_format import CONTACT_CSV, TRIP_CSV
from spokehouse.operators.validation import LOADED, SKIPPED, bad_lines, validate_lines
from spokehouse.plans.directory import Job, discover_jobs
from spokehouse.session import create_local_session
from spokehouse.sources.catalog import create_database
from spokehouse.sources.stage import Stage
from spokehouse.streaming.ingest import IngestLedger, LandingIngest, summarize_backlog
from spokehouse.streaming.reports import load_and_report


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (argparse.ArgumentTypeError, FileNotFoundError) as exc:
        parser.error(str(exc))
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.error(exc.getMessage())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, in a session tuned for it",
    )

    subparsers.add_parser("list", help="show what each job does").set_defaults(
        command=_list
    )

    run = subparsers.add_parser(
        "run", parents=[spark_options], help="run a job on a folder of tables"
    )
    run.add_argument("job", metavar="JOB", help="a name from 'list'")
    run.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.set_defaults(command=_run)

    check = subparsers.add_parser(
        "check",
        parents=[spark_options],
        help="find bad lines in trip CSV files, without loading them",
    )
    check.add_argument(
        "--stage", required=True, help="the folder in which the files arrive"
    )
    check.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    check.set_defaults(command=_check)

    load = subparsers.add_parser(
        "load",
        parents=[spark_options],
        help="load new trip CSV files and update the reports",
    )
    load.set_defaults(command=_load)

    ingest = subparsers.add_parser(
        "ingest",
        parents=[spark_options],
        help="append new sign-up CSV files to the landing table",
    )
    ingest.add_argument(
        "--status", action="store_true", help="only show which files are waiting"
    )
    ingest.set_defaults(command=_ingest)

    for subparser in (load, ingest):
        subparser.add_argument(
            "--stage", required=True, help="the folder in which the files arrive"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder of tables and checkpoint"
        )
        subparser.add_argument(
            "--database", default="default", help="where to name the tables"
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        parameters = "".join(
            f" [{key}={value}]" for key, value in _get_default_parameters(job).items()
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise argparse.ArgumentTypeError(
            f"there is no job named {arguments.job}; see 'list'"
        )
    parameters = dict(_parse_parameter(job, assignment) for assignment in arguments.set)
    _write_or_show(
        job(_get_spark_session(arguments), arguments.data, **parameters),
        arguments.output,
    )


def _check(arguments: argparse.Namespace) -> None:
    lines_df = Stage(_get_spark_session(arguments), arguments.stage, TRIP_CSV).lines()
    validated_df = validate_lines(lines_df, TRIP_CSV)
    _write_or_show(
        bad_lines(validated_df, "file").orderBy("file", "line_no"), arguments.output
    )


def _load(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session(arguments)
    create_database(spark, arguments.database)
    load_and_report(spark, arguments.stage, arguments.output, arguments.database).show(
        n=1000
    )
    file_status_df = spark.table(f"{arguments.database}.trip_files")
    counts = dict(file_status_df.groupBy("status").count().collect())
    print(
        f"Files so far: {counts.get(LOADED, 0)} loaded, {counts.get(SKIPPED, 0)} skipped"
    )


def _ingest(arguments: argparse.Namespace) -> None:
    stage = Stage(_get_spark_session(arguments), arguments.stage, CONTACT_CSV)
    create_database(stage.spark, arguments.database)
    job = LandingIngest(stage, arguments.output, f"{arguments.database}.contacts")
    ledger = IngestLedger(stage, job)
    if not arguments.status:
        ledger.run()
    summarize_backlog(ledger.files()).show()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=100)


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    if arguments.local:
        return create_local_session(arguments.local)
    return SparkSession.builder.appName("spokehouse").getOrCreate()


def _get_default_parameters(job: Job) -> dict[str, str | int]:
    """Return the job's string and integer parameter defaults, which ``--set`` can override."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if isinstance(p.default, (str, int))}


def _parse_parameter(job: Job, assignment: str) -> tuple[str, str | int]:
    name, _, value = assignment.partition("=")
    defaults = _get_default_parameters(job)
    if name not in defaults:
        valid_names = ", ".join(defaults) or "none"
        raise argparse.ArgumentTypeError(
            f"{job.__name__} has no parameter {name}; it has {valid_names}"
        )
    try:
        return name, type(defaults[name])(value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{name} must be a whole number, not {value!r}"
        ) from None
