"""End-to-end pipeline from raw files to date-partitioned output, built from deployment settings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from geoenrich import schemas
from geoenrich.geocoding.addresses import build_address_lookup
from geoenrich.geocoding.cache import CachedGeocoder
from geoenrich.geocoding.recorded import RecordedGeocoder
from geoenrich.geocoding.retries import RetryingGeocoder
from geoenrich.geocoding.towns import build_town_lookup
from geoenrich.jobs.enrichment import Enrichment
from geoenrich.jobs.late_deliveries import (
    enrich_new_deliveries,
    get_fully_processed_files,
)
from geoenrich.operators.hotels import CoordinateLookup
from geoenrich.operators.repairs import repair_hotels, repair_readings
from geoenrich.settings import Settings
from geoenrich.sources.archive import read_archive, read_new_files
from geoenrich.sources.hotel_csv import land_by_header, land_hotels

_log = logging.getLogger(__name__)


class Deployment:
    """The main job, wired to a directory of hotel CSV files, a weather archive and geocoders."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.job = Enrichment(spark, settings.output, settings.work)

    def enrich_year(self, year: int) -> DataFrame:
        """Load the hotels, enrich one year of the archive, and return the full output table."""
        # Open the archive first so that a bad path fails before any paid geocoding requests.
        weather = self.weather(year)
        self.load_hotels()
        self.job.enrich_year(weather, year)
        self._warn_of_rejects(self.job.quarantine(year))
        return self.job.output.read()

    def catch_up(self, delivered_before: str | None = None) -> list[str]:
        """Rewrite and return dates affected by new deliveries, skipping fully processed files."""
        new_weather = read_new_files(
            self.spark, self.settings.weather, get_fully_processed_files(self.job)
        )
        return enrich_new_deliveries(
            self.job, self.prepared_weather(new_weather), delivered_before
        )

    def load_hotels(self) -> None:
        """Stage the hotel files as Parquet and geocode them, quarantining lines without an id."""
        rejects_path = f"{self.settings.work}/rejected_hotel_lines"
        stage_hotels = land_hotels if self.settings.by_position else land_by_header
        staged = stage_hotels(
            self.spark, self.settings.hotels, self.job.staging, rejects_path
        )
        self._warn_of_rejects(rejects_path)
        self.job.locate_hotels(self.prepared_hotels(staged), *self.lookups())

    def revise_hotels(self, revisions: DataFrame) -> None:
        """Geocode revisions with the same lookups and apply them to stored hotels and output."""
        self.job.revise_hotels(self.prepared_hotels(revisions), *self.lookups())

    def weather(self, year: int | None = None) -> DataFrame:
        """Read and preprocess the weather archive, optionally for a single year."""
        return self.prepared_weather(
            read_archive(self.spark, self.settings.weather, year)
        )

    def prepared_weather(self, weather: DataFrame) -> DataFrame:
        """Repair the readings if `settings.repair` is enabled, otherwise return them unchanged."""
        return repair_readings(weather) if self.settings.repair else weather

    def prepared_hotels(self, hotels: DataFrame) -> DataFrame:
        """Repair the hotels if `settings.repair` is enabled, otherwise return them unchanged."""
        return repair_hotels(hotels) if self.settings.repair else hotels

    def lookups(self) -> list[CoordinateLookup]:
        """Return configured lookups in fallback order: recorded responses, web service, towns."""
        spark = self.spark
        settings = self.settings
        lookups = []
        if settings.responses:
            responses = spark.read.schema(schemas.RESPONSE).parquet(settings.responses)
            lookups.append(build_address_lookup(RecordedGeocoder(responses)))
        if settings.provider:
            cache_path = f"{settings.work}/geocoder_cache"
            geocoder = RetryingGeocoder(settings.provider)
            lookups.append(
                build_address_lookup(CachedGeocoder(spark, cache_path, geocoder))
            )
        if settings.gazetteer:
            lookups.append(
                build_town_lookup(
                    spark.read.schema(schemas.TOWN).parquet(settings.gazetteer)
                )
            )
        return lookups

    def _warn_of_rejects(self, path: str) -> None:
        if count := self.spark.read.parquet(path).count():
            _log.warning("%d unusable rows were set aside in %s", count, path)
