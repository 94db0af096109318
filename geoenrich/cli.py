"""Command-line interface. Jobs read their paths and credentials from environment variables."""

import argparse
import datetime
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from geoenrich import schemas
from geoenrich.jobs.backfill import backfill
from geoenrich.jobs.compaction import compact
from geoenrich.jobs.current_readings import CurrentReadingsTable
from geoenrich.jobs.deployment import Deployment
from geoenrich.jobs.hotel_table import HotelTable
from geoenrich.jobs.site_sketches import SiteSketches
from geoenrich.plans.catalog import QUERIES, describe_query
from geoenrich.reports.output import find_invalid_partitions
from geoenrich.session import build_session
from geoenrich.settings import Settings
from geoenrich.sources.storage import own_scratch
from geoenrich.streaming.catalog import STREAMS, run_stream

Job = Callable[[Deployment, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark session."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:33}{describe_query(query)}" for name, query in QUERIES.items()
            )
        )
    elif options.command == "query":
        with _spark_session(options.name) as spark:
            result_df = QUERIES[options.name](spark, options.tables)
            if options.to:
                result_df.write.parquet(options.to)
            else:
                result_df.show(truncate=40)
    else:
        try:
            settings = Settings.from_environment()
        except ValueError as error:
            parser.error(str(error))
        with _spark_session(options.command, settings.storage_config()) as spark:
            options.job(Deployment(spark, settings), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommands that run against a deployment set `job`."""
    parser = argparse.ArgumentParser(
        prog="geoenrich", description="Join hotels with weather."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job_parser(name: str, job: Job) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        return job_parser

    add_job_parser("enrich", _run_enrich).add_argument(
        "year", type=_parse_year, help="the archive year to read"
    )
    add_job_parser("load-hotels", _run_load_hotels)
    add_job_parser("days", _run_days).add_argument(
        "dates", nargs="+", type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
    )
    backfill_parser = add_job_parser("backfill", _run_backfill)
    backfill_parser.add_argument(
        "--steps",
        type=_parse_positive_int,
        default=12,
        help="parts to write the dates in",
    )
    backfill_parser.add_argument(
        "--stop-after", type=_parse_positive_int, help="end after this many parts"
    )
    add_job_parser("catch-up", _run_catch_up).add_argument(
        "--before",
        type=_parse_utc_timestamp,
        help="leave out deliveries from this time on",
    )
    add_job_parser("revise", _run_revise).add_argument(
        "revisions", help="a Parquet table of hotel revisions"
    )
    stream_parser = add_job_parser("stream", _run_stream)
    stream_parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "--keep", choices=STREAMS, default="output", help="what to keep current"
    )
    stream_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    add_job_parser("audit", _run_audit)
    compact_parser = add_job_parser("compact", _run_compact)
    compact_parser.add_argument(
        "--table", help="another table in date folders than the output"
    )
    compact_parser.add_argument(
        "--rows", type=_parse_positive_int, default=1_000_000, help="rows per file"
    )
    add_job_parser("merge-hotels", _run_merge_hotels).add_argument(
        "revisions", help="a Parquet table"
    )
    add_job_parser("merge-readings", _run_merge_readings).add_argument(
        "weather", help="a Parquet delivery"
    )
    add_job_parser("sketch-sites", _run_sketch_sites)

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those in 'list'"
    )
    query_parser.add_argument(
        "tables", help="the folder with hotels.parquet, weather.parquet and so on"
    )
    query_parser.add_argument(
        "--to", help="write the result to this new folder instead of showing it"
    )
    return parser


def _run_enrich(deployment: Deployment, options: argparse.Namespace) -> None:
    """Load the hotel files, then enrich one year of the weather archive."""
    deployment.enrich_year(options.year)


def _run_load_hotels(deployment: Deployment, options: argparse.Namespace) -> None:
    """Land and locate the hotel files, for the commands below to use."""
    deployment.load_hotels()


def _run_days(deployment: Deployment, options: argparse.Namespace) -> None:
    """Write or repair single dates."""
    deployment.job.enrich_dates(
        deployment.weather(), [str(date) for date in options.dates]
    )


def _run_backfill(deployment: Deployment, options: argparse.Namespace) -> None:
    """Enrich all years, going on where an earlier backfill stopped."""
    written_dates = backfill(
        deployment.job,
        deployment.weather(),
        steps=options.steps,
        stop_after=options.stop_after,
    )
    print(f"dates written: {len(written_dates)}")


def _run_catch_up(deployment: Deployment, options: argparse.Namespace) -> None:
    """Rewrite the dates touched by deliveries since the last catch-up."""
    print(f"dates written: {len(deployment.catch_up(options.before))}")


def _run_revise(deployment: Deployment, options: argparse.Namespace) -> None:
    """Apply hotel revisions to the stored hotels and to the output."""
    revisions_df = deployment.spark.read.schema(schemas.HOTEL_REVISION).parquet(
        options.revisions
    )
    deployment.revise_hotels(revisions_df)


def _run_stream(deployment: Deployment, options: argparse.Namespace) -> None:
    """Enrich weather files as they arrive, or keep another table current from arriving files."""
    run_stream(deployment, options.keep, options.inbox, options.every)


def _run_audit(deployment: Deployment, options: argparse.Namespace) -> None:
    """Check the written output, and fail if a folder is faulty."""
    if deployment.job.output.read().isEmpty():
        raise SystemExit(f"there is no output at {deployment.settings.output}")
    if invalid_partitions := find_invalid_partitions(
        deployment.job.output.read_filed(), deployment.job.hotels.read()
    ):
        raise SystemExit("\n".join(["faulty folders:", *invalid_partitions]))
    print("the output is sound")


def _run_compact(deployment: Deployment, options: argparse.Namespace) -> None:
    """Merge the small files in the output's date folders."""
    table_path = options.table or deployment.settings.output
    print(f"folders rewritten: {compact(deployment.spark, table_path, options.rows)}")


def _run_merge_hotels(deployment: Deployment, options: argparse.Namespace) -> None:
    """Merge revisions into the work folder's hotel list, which starts as the staged one."""
    hotel_table = HotelTable(deployment.spark, f"{deployment.settings.work}/hotel_list")
    if not hotel_table.is_loaded():
        hotel_table.load(
            deployment.spark.read.schema(schemas.HOTEL).parquet(deployment.job.staging)
        )
    hotel_table.merge(
        deployment.spark.read.schema(schemas.HOTEL_REVISION).parquet(options.revisions)
    )


def _run_merge_readings(deployment: Deployment, options: argparse.Namespace) -> None:
    """Merge a delivery into the work folder's current reading per site and day."""
    weather_df = deployment.spark.read.schema(schemas.WEATHER).parquet(options.weather)
    readings_table = CurrentReadingsTable(
        deployment.spark, f"{deployment.settings.work}/current_readings"
    )
    readings_table.merge(deployment.prepared_weather(weather_df))


def _run_sketch_sites(deployment: Deployment, options: argparse.Namespace) -> None:
    """Store sketches of the archive's sites and cells by month in the work folder."""
    sketches = SiteSketches(
        deployment.spark, f"{deployment.settings.work}/site_sketches"
    )
    sketches.summarise(deployment.weather())


@contextmanager
def _spark_session(
    name: str, config: dict[str, str] | None = None
) -> Iterator[SparkSession]:
    with build_session(f"geoenrich {name}", config) as spark, own_scratch(spark):
        try:
            yield spark
        except FileNotFoundError as error:
            raise SystemExit(f"geoenrich: {error}") from None


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parse_year(text: str) -> int:
    if len(text) != 4:
        raise argparse.ArgumentTypeError(f"{text!r} is not a year like 2016")
    return _parse_positive_int(text)


def _parse_utc_timestamp(text: str) -> str:
    try:
        timestamp = datetime.datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a time like 2017-01-01T06:00"
        ) from None
    return str(
        timestamp.astimezone(datetime.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
