"""Run one text job over a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ludomart.llm.jobs import JOBS
from ludomart.session import build_session
from ludomart.sources.scratch import working_copies


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then clean up its intermediate data in the shared directory."""
    parser = ArgumentParser(prog="python -m ludomart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder of documents.parquet or conversations.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with working_copies(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
