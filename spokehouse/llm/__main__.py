"""Run a text job on a directory of tables: ``python -m spokehouse.llm JOB --data FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokehouse.llm.jobs import JOBS
from spokehouse.session import create_local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="spokehouse.llm", description="Run a text job."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    arguments = parser.parse_args(argv)

    cores = arguments.local
    spark = create_local_session(cores) if cores else SparkSession.builder.getOrCreate()
    result_df = jobs[arguments.job](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=100)


if __name__ == "__main__":
    main()
