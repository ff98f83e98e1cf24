"""Turn stock-forum posts into daily ticker mentions and sentiment.

A command exits with status 1 if a check failed or input was rejected, so that a scheduler can
trigger an alert. All valid data is written before it exits.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.catalog import JOBS
from chattertape.operators.listings import Forums
from chattertape.plans.ingest.captures import split_captures
from chattertape.plans.ingest.extract import DEFAULT_SETTINGS, ExtractSettings
from chattertape.plans.ingest.hourly import ingest, ingest_responses
from chattertape.plans.ingest.loads import load_files
from chattertape.plans.ingest.upkeep import compact_in_place
from chattertape.plans.models.build import StepResult, all_ok, recover, transform
from chattertape.plans.models.publishing import build_warehouse_catalog
from chattertape.plans.models.purge import TAKEDOWN_MARKER, purge
from chattertape.plans.models.refresh import refresh
from chattertape.plans.reports.dashboard import build_dashboard_tables
from chattertape.session import get_session
from chattertape.sources.landing import (
    hourly_lines_dataset,
    landing_path,
    scan_snappy_files,
)
from chattertape.sources.listings import (
    find_corrupt_files,
    scan_capture_files,
    scan_listings,
)
from chattertape.sources.raw_table import raw_path
from chattertape.sources.warehouse import TARGETS, Warehouse
from chattertape.streaming.alerts import open_alerts, start_record_pipeline
from chattertape.streaming.ingest import (
    read_listings_stream,
    refresh_failures,
    start_refresh,
)
from chattertape.streaming.runtime import read_file_stream

_MAX_DISPLAY_ROWS = 50


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def _parse_cap(text: str) -> int:
    try:
        return ExtractSettings(cap=int(text)).cap
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _read(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUT_TABLES[schema_name]).parquet(path)


def _resolve_forums(spark: SparkSession, args: Namespace) -> Forums:
    return args.forums or _read(spark, args.forum_table, "forums")


def _build_extract_settings(args: Namespace) -> ExtractSettings:
    return ExtractSettings(args.cap, args.min_engagement, args.site)


def _show_batches(report_df: DataFrame) -> bool:
    summary_df = report_df.select(
        *schemas.BATCH_KEY, "status", "extracted", "landed", "failed_checks"
    )
    summary_df.orderBy(*schemas.BATCH_KEY).show(_MAX_DISPLAY_ROWS, truncate=False)
    return report_df.filter(F.col("status") == "failed").isEmpty()


def _show_problems(problems_df: DataFrame) -> bool:
    if problems_df.isEmpty():
        return True
    problems_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return False


def _show_steps(steps: Sequence[StepResult]) -> bool:
    for step, status, n_rows in steps:
        print(f"{step:24}{status:9}{'' if n_rows is None else n_rows}")
    return all_ok(steps)


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Extract, validate, land and load listings."""
    listings_df = scan_listings(spark, args.listings, args.format)
    report_df = ingest(
        listings_df,
        _resolve_forums(spark, args),
        args.root,
        _build_extract_settings(args),
        scope=args.scope,
    )
    return _show_batches(report_df)


def _transform(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild and validate the staged posts, the mentions and the mart."""
    warehouse = Warehouse(args.root, args.raw or raw_path(args.root), args.target)
    return _show_steps(transform(spark, warehouse))


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Ingest listings, then transform."""
    listings_df = scan_listings(spark, args.listings, args.format)
    result = refresh(
        listings_df,
        _resolve_forums(spark, args),
        args.root,
        _build_extract_settings(args),
        args.target,
    )
    return all([_show_batches(result.batches), _show_steps(result.steps)])


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Ingest and transform listing files as they arrive in a directory."""
    listings_df = read_listings_stream(spark, args.listings, args.format)
    forums = _resolve_forums(spark, args)
    settings = _build_extract_settings(args)
    start_refresh(
        listings_df, forums, args.root, settings, args.target, args.every
    ).awaitTermination()
    return _show_problems(refresh_failures(spark, args.root, args.target))


def _stream_records(spark: SparkSession, args: Namespace) -> bool:
    """Validate, load and transform each micro-batch of record lines, and show open alerts."""
    lines_df = read_file_stream(spark, args.lines, schemas.INPUT_TABLES["batch_lines"])
    start_record_pipeline(
        lines_df, args.root, args.target, args.every
    ).awaitTermination()
    return _show_problems(open_alerts(spark, args.root, args.target))


def _alerts(spark: SparkSession, args: Namespace) -> bool:
    """Show rejected input and failures blocking the mart for a running or finished stream."""
    problem_dfs = [
        get_problems(spark, args.root, args.target)
        for get_problems in (refresh_failures, open_alerts)
    ]
    return all([_show_problems(df) for df in problem_dfs])


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite daily partitions of the raw table from hourly directories of raw Snappy files."""
    file_status_df = load_files(scan_snappy_files(spark, args.files), args.root)
    agg_exprs = [F.count("*").alias("files"), F.sum("records").alias("records")]
    file_status_df.groupBy("status").agg(*agg_exprs).show()
    return file_status_df.filter(F.col("status") != "loaded").isEmpty()


def _captures(spark: SparkSession, args: Namespace) -> bool:
    """Split captured response files into typed listings and quarantined records."""
    _, quarantine_df = split_captures(scan_capture_files(spark, args.files), args.root)
    quarantine_df.groupBy("reason").count().show()
    return (
        _show_problems(find_corrupt_files(spark, args.files))
        and quarantine_df.isEmpty()
    )


def _ingest_captures(spark: SparkSession, args: Namespace) -> bool:
    """Ingest captured response files, validating their raw values."""
    lines_df = scan_capture_files(spark, args.files)
    report_df = ingest_responses(
        lines_df, _resolve_forums(spark, args), args.root, _build_extract_settings(args)
    )
    return all(
        [
            _show_batches(report_df),
            _show_problems(find_corrupt_files(spark, args.files)),
        ]
    )


def _recover(spark: SparkSession, args: Namespace) -> bool:
    """Restore the raw table and the models using only the landing zone."""
    lines_df = hourly_lines_dataset(landing_path(args.root), "snappy").require(spark)
    _, steps = recover(lines_df, args.root, args.target)
    return _show_steps(steps)


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact the landing files of daily partitions that no longer receive data."""
    compact_in_place(spark, args.root, [(day,) for day in args.days], args.run_id)
    return True


def _purge(spark: SparkSession, args: Namespace) -> bool:
    """Write a replacement root directory that excludes posts that were taken down."""
    warehouse = Warehouse(args.root, raw_path(args.root), args.target)
    purge(spark, warehouse, args.clean_root, args.marker).groupBy(
        "dataset"
    ).sum().show()
    return True


def _dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Write the dashboard tables from the stored mart and posts."""
    warehouse = Warehouse(args.root, raw_path(args.root), args.target)
    for name, df in build_dashboard_tables(
        warehouse, _read(spark, args.prices, "coin_prices")
    ).items():
        df.write.parquet(f"{args.output}/{name}")
    return True


def _output_result(result_df: DataFrame, args: Namespace) -> bool:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)
    return True


def _sql(spark: SparkSession, args: Namespace) -> bool:
    """Query the stored tables raw_posts, posts, mentions and mart with Spark SQL."""
    Warehouse(args.root, raw_path(args.root), args.target).create_views(spark)
    return _output_result(spark.sql(args.query), args)


def _catalog(spark: SparkSession, args: Namespace) -> bool:
    """Document every column of every stored table."""
    return _output_result(build_warehouse_catalog(spark, args.root), args)


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in job on a directory of input tables."""
    return _output_result(JOBS[args.job](spark, args.data_dir), args)


def build_parser() -> ArgumentParser:
    root_opts = ArgumentParser(add_help=False)
    root_opts.add_argument(
        "--root", required=True, help="folder of the landing zone and the tables"
    )
    target_opts = ArgumentParser(add_help=False)
    target_opts.add_argument("--target", choices=TARGETS, default=TARGETS[0])
    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="a new Parquet folder; else the first rows are shown"
    )
    trigger_opts = ArgumentParser(add_help=False)
    trigger_opts.add_argument(
        "--every",
        help="keep running at this interval, such as '1 hour'; else stop when caught up",
    )
    capture_opts = ArgumentParser(add_help=False)
    capture_opts.add_argument(
        "--files", required=True, help="holds polled_forum=<name> folders"
    )
    listing_opts = ArgumentParser(add_help=False)
    listing_opts.add_argument(
        "--listings", required=True, help="file or folder of polled listings"
    )
    listing_opts.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )

    extract_opts = ArgumentParser(add_help=False)
    forum_group = extract_opts.add_mutually_exclusive_group(required=True)
    forum_group.add_argument(
        "--forums", nargs="+", metavar="NAME", help="the forums to ingest"
    )
    forum_group.add_argument(
        "--forum-table", help="the same as a Parquet table with a column 'forum'"
    )
    extract_opts.add_argument(
        "--cap",
        type=_parse_cap,
        default=DEFAULT_SETTINGS.cap,
        help="per forum and hour",
    )
    extract_opts.add_argument(
        "--min-engagement", type=int, default=DEFAULT_SETTINGS.min_engagement
    )
    extract_opts.add_argument(
        "--site", default=DEFAULT_SETTINGS.site, help="prefix of the permalinks"
    )

    parser = ArgumentParser(prog="chattertape", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_docstring_summary(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("ingest", _ingest, listing_opts, extract_opts, root_opts).add_argument(
        "--scope",
        choices=("day", "batch"),
        default="day",
        help="what replaces a raw day",
    )
    add_command("transform", _transform, root_opts, target_opts).add_argument(
        "--raw", help="location of the raw table, if it is not the one under the root"
    )
    add_command("refresh", _refresh, listing_opts, extract_opts, root_opts, target_opts)
    add_command(
        "stream",
        _stream,
        listing_opts,
        extract_opts,
        root_opts,
        target_opts,
        trigger_opts,
    )
    add_command(
        "stream-records", _stream_records, root_opts, target_opts, trigger_opts
    ).add_argument(
        "--lines",
        required=True,
        help="folder of Parquet files with the columns of batch_lines",
    )
    add_command("alerts", _alerts, root_opts, target_opts)
    add_command("load", _load, root_opts).add_argument(
        "--files",
        required=True,
        help="holds ingest_date=<day>/ingest_hour=<hour> folders",
    )
    add_command("captures", _captures, capture_opts, root_opts)
    add_command(
        "ingest-captures", _ingest_captures, capture_opts, extract_opts, root_opts
    )
    add_command("catalog", _catalog, root_opts, output_opts)
    add_command("recover", _recover, root_opts, target_opts)

    compact_parser = add_command("compact", _compact, root_opts)
    compact_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, required=True
    )
    compact_parser.add_argument(
        "--run-id", required=True, help="new for each run; the same to resume one"
    )

    purge_parser = add_command("purge", _purge, root_opts, target_opts)
    purge_parser.add_argument(
        "--clean-root", required=True, help="a new folder; the same to resume"
    )
    purge_parser.add_argument(
        "--marker", default=TAKEDOWN_MARKER, help="the title or body of a removed post"
    )

    dashboard_parser = add_command("dashboard", _dashboard, root_opts, target_opts)
    dashboard_parser.add_argument(
        "--prices", required=True, help="Parquet: price_date, close_price"
    )
    dashboard_parser.add_argument("--output", required=True, help="a new folder")

    add_command("sql", _sql, root_opts, target_opts, output_opts).add_argument("query")
    run_parser = add_command("run", _run, output_opts)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet inputs"
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{_get_docstring_summary(job)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return 0 if args.action(spark or get_session(), args) else 1
    except FileNotFoundError as error:
        parser.error(f"there is no table at {error}")
