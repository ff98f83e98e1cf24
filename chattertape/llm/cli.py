"""CLI for the corpus jobs. Each job reads a data directory and writes a new Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chattertape.llm import jobs
from chattertape.session import get_session
from chattertape.sources.folders import exists

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Sequence[Job] = (
    jobs.suffix_array_dedup,
    jobs.substring_dedup,
    jobs.ngram_jaccard_join,
    jobs.near_duplicate_links,
    jobs.document_fingerprints,
    jobs.benchmark_contamination,
    jobs.language_id,
    jobs.toxicity_scores,
    jobs.license_scan,
    jobs.katz_scores,
    jobs.source_mix,
)


def add_job(parser: argparse.ArgumentParser, job: Job) -> argparse.ArgumentParser:
    """Add the input and output arguments to ``parser`` and bind it to ``job``."""
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.set_defaults(job=job)
    return parser


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run the job selected by the arguments, failing fast if the output path already exists."""
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.job(spark, args.data_dir).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m chattertape.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        add_job(
            subparsers.add_parser(job.__name__, help=job.__doc__.replace("%", "%%")),
            job,
        )
    run_command(parser, argv)
