"""Parse hotel coordinates and fill missing or unparseable values from lookups."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coordinates import decimal_degrees, on_globe
from geoenrich.functions.geohash import cell_code, cell_name
from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True, eq=False)
class CoordinateLookup:
    """A strategy for looking up a hotel's coordinates.

    `key` is the join key, computed from the hotel row. `answer` takes a DataFrame of the distinct
    `key` values to resolve and returns at most one (key, lat, lng) row per key.
    """

    name: str
    key: Column
    answer: Callable[[DataFrame], DataFrame]


def has_parseable_coordinates() -> Column:
    """Return whether both hotel coordinates are finite decimal numbers. Never null."""
    return (
        decimal_degrees("latitude").isNotNull()
        & decimal_degrees("longitude").isNotNull()
    )


def get_hotels_with_coordinates(hotels: DataFrame) -> DataFrame:
    """Keep hotels with two parseable coordinates, cast both to double and add the `cell` code."""
    numeric_columns = {
        name: F.col(name).try_cast("double") for name in COORDINATE_COLUMNS
    }
    return (
        hotels.filter(has_parseable_coordinates())
        .withColumns(numeric_columns)
        .withColumn("cell", cell_code(*COORDINATE_COLUMNS))
    )


def get_hotels_with_valid_coordinates(hotels: DataFrame) -> DataFrame:
    """Return hotels with parseable, in-range coordinates, as distance calculations require."""
    return get_hotels_with_coordinates(hotels).filter(on_globe(*COORDINATE_COLUMNS))


def fill_coordinates(hotels: DataFrame, *lookups: CoordinateLookup) -> DataFrame:
    """Parse coordinates as numbers and fill unparseable ones from the first matching lookup.

    A parseable coordinate is always kept, even if the other is filled. Each lookup is queried once
    per distinct key, and only for unresolved rows. Results are joined on that key rather than on
    the hotel id, so duplicate ids never multiply rows. Rows with two parseable coordinates skip
    the joins.

    Adds `source` ('own', the lookup's name, or 'none') and the hotel's `cell` and `geohash`,
    which are null if either coordinate is null.
    """
    incomplete = hotels.filter(~has_parseable_coordinates()).withColumns(
        {
            **{name: decimal_degrees(name) for name in COORDINATE_COLUMNS},
            "source": F.lit("none"),
        }
    )
    filled = reduce(_apply_lookup, lookups, incomplete).withColumn(
        "cell", cell_code(*COORDINATE_COLUMNS)
    )
    combined = filled.unionByName(
        get_hotels_with_coordinates(hotels).withColumn("source", F.lit("own"))
    )
    return combined.withColumn("geohash", cell_name("cell"))


def _apply_lookup(hotels: DataFrame, lookup: CoordinateLookup) -> DataFrame:
    # Materialize because the lookup, the hot key count and the join all read these rows.
    hotels = materialize(hotels, "lacking-hotels")
    is_unresolved = F.col("source") == "none"
    lookup_keys = (
        hotels.filter(is_unresolved).select(lookup.key.alias("key")).distinct()
    )
    results = lookup.answer(lookup_keys).select(
        "key", F.struct("lat", "lng").alias("found")
    )
    keyed_hotels = hotels.withColumn("key", F.when(is_unresolved, lookup.key))
    updates = {
        "latitude": F.coalesce("latitude", "found.lat"),
        "longitude": F.coalesce("longitude", "found.lng"),
        "source": F.when(F.isnull("found"), F.col("source")).otherwise(lookup.name),
    }
    return (
        skew_join(keyed_hotels, results, ["key"], "left")
        .withColumns(updates)
        .drop("key", "found")
    )
