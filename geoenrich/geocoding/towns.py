"""Geocode hotels to their town centre using a gazetteer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coordinates import is_finite
from geoenrich.functions.text import normalize_place_name
from geoenrich.operators.hotels import CoordinateLookup


def town_join_key() -> Column:
    """Return the normalized (country, city) join key, or null (no match) if either is null."""
    key = F.struct(
        normalize_place_name("country").alias("country"),
        normalize_place_name("city").alias("city"),
    )
    return F.when(F.isnotnull("country") & F.isnotnull("city"), key)


def get_town_centres(gazetteer: DataFrame) -> DataFrame:
    """Return one (place_id, lat, lng) per town `key`, by highest population, then lowest id."""
    precedence = F.struct("population", F.bitwise_not("place_id"))
    return (
        gazetteer.filter(is_finite("lat") & is_finite("lng"))
        .groupBy(town_join_key().alias("key"))
        .agg(F.max_by(F.struct("place_id", "lat", "lng"), precedence).alias("town"))
        .select("key", "town.*")
    )


def build_town_lookup(gazetteer: DataFrame) -> CoordinateLookup:
    """Build a lookup that fills hotel coordinates with the centre of the hotel's town."""
    return CoordinateLookup(
        "gazetteer", town_join_key(), lambda keys: get_town_centres(gazetteer)
    )
