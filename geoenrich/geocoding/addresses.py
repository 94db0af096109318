"""The geocoder interface and helpers for building geocoding requests."""

from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import request_text
from geoenrich.operators.hotels import CoordinateLookup, has_parseable_coordinates


class Geocoder(Protocol):
    """Interface for resolving a DataFrame of addresses to coordinates."""

    def locate(self, requests_df: DataFrame) -> DataFrame:
        """Geocode distinct `request_text` values, returning (request_text, lat, lng) for matches."""

    def locate_in_parts(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Yield `locate` results in batches as they arrive, so each can be saved immediately."""
        yield self.locate(requests_df)


def build_address_lookup(geocoder: Geocoder) -> CoordinateLookup:
    """Build a lookup that fills in hotel coordinates by geocoding the address."""

    def geocode_keys(keys_df: DataFrame) -> DataFrame:
        geocoded_df = geocoder.locate(keys_df.withColumnRenamed("key", "request_text"))
        return geocoded_df.withColumnRenamed("request_text", "key")

    return CoordinateLookup("geocoder", request_text(), geocode_keys)


def hotels_to_geocode(hotels_df: DataFrame) -> DataFrame:
    """Return hotels with an unparseable coordinate and a non-empty query, added as `request_text`."""
    candidates_df = hotels_df.filter(~has_parseable_coordinates()).withColumn(
        "request_text", request_text()
    )
    return candidates_df.filter(F.col("request_text") != "")


def get_distinct_requests(hotels_df: DataFrame) -> DataFrame:
    """Return the distinct addresses that need geocoding."""
    return hotels_to_geocode(hotels_df).select("request_text").distinct()
