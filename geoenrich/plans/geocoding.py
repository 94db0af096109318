"""Forward and reverse geocoding queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.dates import to_timestamp_utc
from geoenrich.geocoding.addresses import get_distinct_requests
from geoenrich.geocoding.cache import CachedGeocoder
from geoenrich.geocoding.recorded import RecordedGeocoder
from geoenrich.geocoding.retries import OUTCOME_SCHEMA, ReplayProvider, RetryingGeocoder
from geoenrich.geocoding.town_names import fuzzy_match_towns
from geoenrich.geocoding.towns import build_town_lookup
from geoenrich.operators.hotels import COORDINATE_COLUMNS, fill_coordinates
from geoenrich.plans.inputs import build_recorded_lookup
from geoenrich.reports import geocoder, surroundings
from geoenrich.settings import web_provider
from geoenrich.sources.storage import create_empty_df, new_scratch_path
from geoenrich.sources.tables import load, load_tables

_log = logging.getLogger(__name__)


def geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses that need geocoding, deduplicated so that each is billed only once."""
    return geocoder.list_geocode_requests(
        *load_tables(spark, data_dir, "hotels", "geocoder_responses")
    )


def geocode_parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw geocoder response into its first result's coordinates or a failure reason."""
    return geocoder.classify_responses(load(spark, data_dir, "geocoder_responses"))


def geocode_ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose geocoder results fall in more than one cell."""
    return geocoder.find_ambiguous_addresses(
        load(spark, data_dir, "geocoder_responses")
    )


def geocode_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the required addresses with retries, replaying the recorded responses."""
    hotels, responses = load_tables(spark, data_dir, "hotels", "geocoder_responses")
    replay_geocoder = RetryingGeocoder(ReplayProvider(responses), first_wait=0.0)
    return replay_geocoder.outcomes(get_distinct_requests(hotels))


def geocode_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode hotels with bad coordinates using the web service configured in the environment.

    If no service is configured, no requests are sent and every hotel gets the status 'not_asked'.
    """
    hotels = load(spark, data_dir, "hotels")
    provider = web_provider()
    if provider:
        outcomes = RetryingGeocoder(provider).outcomes(get_distinct_requests(hotels))
    else:
        _log.warning(
            "GEOENRICH_GEOCODER_URL and _KEY are not set, so no address is looked up"
        )
        outcomes = create_empty_df(spark, OUTCOME_SCHEMA)
    return geocoder.join_hotel_outcomes(hotels, outcomes)


def geocode_cache_refresh(
    spark: SparkSession, data_dir: str, cached_before: str = "2016-12-01"
) -> DataFrame:
    """Preload a cache from earlier responses, then geocode and add the cache misses."""
    hotels, responses = load_tables(spark, data_dir, "hotels", "geocoder_responses")
    is_before_cutoff = F.col("fetched_at") < to_timestamp_utc(cached_before)
    cache = CachedGeocoder(
        spark,
        new_scratch_path(spark, "geocoder-cache"),
        RecordedGeocoder(responses.filter(~is_before_cutoff)),
    )
    cache.preload(RecordedGeocoder(responses.filter(is_before_cutoff)).answers())
    cache.refresh(get_distinct_requests(hotels))
    return cache.read()


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate hotels by source coordinates, falling back to the geocoder, then the town centre."""
    hotels, gazetteer = load_tables(spark, data_dir, "hotels", "gazetteer")
    located = fill_coordinates(
        hotels, build_recorded_lookup(spark, data_dir), build_town_lookup(gazetteer)
    )
    return located.select("id", *COORDINATE_COLUMNS, "source")


def geocode_answer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each geocoder result against the hotel's parseable coordinate and its town."""
    hotels, gazetteer = load_tables(spark, data_dir, "hotels", "gazetteer")
    recorded_geocoder = RecordedGeocoder(load(spark, data_dir, "geocoder_responses"))
    return geocoder.validate_geocoder_results(hotels, recorded_geocoder, gazetteer)


def hotel_town_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each hotel to a town by name, tolerating misspellings or a missing country."""
    return fuzzy_match_towns(*load_tables(spark, data_dir, "hotels", "gazetteer"))


def hotel_reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode located hotels to the nearest town, filling in missing city and country."""
    return surroundings.nearest_towns(
        *load_tables(spark, data_dir, "hotels", "gazetteer")
    )
