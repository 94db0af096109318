"""Registry of the streams a deployment can run, named after their target tables."""

from contextlib import nullcontext

from pyspark.sql.streaming import StreamingQuery

from geoenrich import schemas
from geoenrich.jobs.deployment import Deployment
from geoenrich.session import small_tasks
from geoenrich.streaming.geocoder import GeocoderHealthStream
from geoenrich.streaming.hotels import CleanHotelStream
from geoenrich.streaming.runner import StreamRun, arriving_files
from geoenrich.streaming.spells import ReportingSpellStream
from geoenrich.streaming.weather import (
    DailyCellStream,
    DistinctReadingStream,
    EnrichmentStream,
)

_WEATHER_TABLES = {
    "daily_cells": DailyCellStream,
    "distinct_readings": DistinctReadingStream,
    "reporting_spells": ReportingSpellStream,
}
STREAMS = ["output", *_WEATHER_TABLES, "clean_hotels", "geocoder_health"]
_AVERAGING_STREAMS = ("output", "daily_cells")


def run_stream(
    deployment: Deployment, name: str, input_dir: str, interval: str | None = None
) -> None:
    """Start a stream and await termination. Streams that average weather use `small_tasks`."""
    with small_tasks(deployment.spark) if name in _AVERAGING_STREAMS else nullcontext():
        start_stream(deployment, name, input_dir, interval).awaitTermination()


def start_stream(
    deployment: Deployment, name: str, input_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Stream `input_dir` into the enriched output or the named table in the work directory."""
    spark = deployment.spark
    work_dir = deployment.settings.work
    path = f"{work_dir}/{name}"
    run = StreamRun(f"{work_dir}/checkpoints/{name}", interval)
    if name == "geocoder_health":
        responses = arriving_files(spark, input_dir, schemas.RESPONSE)
        return GeocoderHealthStream(spark, path).start(responses, run)
    if name == "clean_hotels":
        revisions = deployment.prepared_hotels(
            arriving_files(spark, input_dir, schemas.HOTEL_REVISION)
        )
        return CleanHotelStream(spark, path, *deployment.lookups()).start(
            revisions, run
        )
    weather = deployment.prepared_weather(
        arriving_files(spark, input_dir, schemas.WEATHER)
    )
    if name == "output":
        return EnrichmentStream(deployment.job).start(weather, run)
    return _WEATHER_TABLES[name](spark, path).start(weather, run)
