"""CLI entry point: ``python -m rentmart.llm JOB INPUT OUTPUT`` runs one job and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rentmart.llm.jobs import JOBS
from rentmart.session import get_session
from rentmart.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m rentmart.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.add_argument("input", help="the folder of corpus tables")
        job_parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    with temporary_scratch():
        JOBS[args.job](spark or get_session(args.job), args.input).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
