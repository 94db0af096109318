"""Input and job setup helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from geoenrich.geocoding.addresses import build_address_lookup
from geoenrich.geocoding.recorded import RecordedGeocoder
from geoenrich.jobs.enrichment import Enrichment
from geoenrich.operators.hotels import CoordinateLookup, fill_coordinates
from geoenrich.sources.storage import new_scratch_path
from geoenrich.sources.tables import load

# Default archive year for the main job.
YEAR = 2016


def build_recorded_lookup(spark: SparkSession, data_dir: str) -> CoordinateLookup:
    """Build an address lookup backed by the recorded geocoder responses."""
    return build_address_lookup(
        RecordedGeocoder(load(spark, data_dir, "geocoder_responses"))
    )


def located_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hotels and fill missing or malformed coordinates from the recorded geocoder responses."""
    return fill_coordinates(
        load(spark, data_dir, "hotels"), build_recorded_lookup(spark, data_dir)
    )


def create_empty_enrichment(spark: SparkSession) -> Enrichment:
    """Create an enrichment job in a new scratch directory, with no hotels or output yet."""
    scratch_dir = new_scratch_path(spark, "enrichment")
    return Enrichment(spark, f"{scratch_dir}/output", f"{scratch_dir}/work")


def create_enrichment_with_hotels(spark: SparkSession, data_dir: str) -> Enrichment:
    """Create an enrichment job with hotels geocoded from recorded responses and no output yet."""
    job = create_empty_enrichment(spark)
    job.load_hotels(
        load(spark, data_dir, "hotels"), build_recorded_lookup(spark, data_dir)
    )
    return job
