"""Hotel data quality reports: invalid coordinates, duplicate ids and duplicate listings."""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import sphere
from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.coordinates import (
    classify_coordinate,
    on_globe,
    repair_latitude,
    repair_longitude,
)
from geoenrich.functions.text import is_blank, place_group_key
from geoenrich.geocoding.towns import get_town_centres, town_join_key
from geoenrich.operators.components import connected_components
from geoenrich.operators.hotels import (
    COORDINATE_COLUMNS,
    CoordinateLookup,
    fill_coordinates,
    has_parseable_coordinates,
    get_hotels_with_valid_coordinates,
    get_hotels_with_coordinates,
)
from geoenrich.operators.joins import skew_join
from geoenrich.operators.proximity import build_proximity_edges


def find_bad_coordinates(hotels: DataFrame) -> DataFrame:
    """Return rows with a missing or malformed coordinate, with the state of each coordinate."""
    states = {f"{axis}_state": classify_coordinate(axis) for axis in COORDINATE_COLUMNS}
    return hotels.filter(~has_parseable_coordinates()).withColumns(states)


def find_duplicate_ids(hotels: DataFrame) -> DataFrame:
    """Return duplicate ids with their total, distinct and bad row counts and `differing` fields."""
    fields = [name for name in hotels.columns if name != "id"]

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        hotels.groupBy("id", *fields)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.sum(
                F.when(has_parseable_coordinates(), 0).otherwise(F.col("count"))
            ).alias("bad_rows"),
            F.concat_ws(
                ",", *(F.when(has_conflicting_values(name), name) for name in fields)
            ).alias("differing"),
        )
        .filter(F.col("row_count") > 1)
    )


def summarise_quality_by_country(
    hotels: DataFrame, lookup: CoordinateLookup
) -> DataFrame:
    """Count rows with complete, missing, malformed and lookup-filled coordinates per country."""
    flagged = hotels.withColumn("blank", is_blank("latitude") | is_blank("longitude"))
    has_own_coordinates = F.col("source") == "own"
    return (
        fill_coordinates(flagged, lookup)
        .groupBy(place_group_key("country"))
        .agg(
            F.count("*").alias("hotel_rows"),
            F.count_distinct("id").alias("hotel_ids"),
            F.count_if(has_own_coordinates).alias("complete"),
            F.count_if("blank").alias("missing"),
            F.count_if(~has_own_coordinates & ~F.col("blank")).alias("malformed"),
            F.count_if(F.col("source") == lookup.name).alias("filled"),
        )
    )


def suggest_coordinate_repairs(hotels: DataFrame) -> DataFrame:
    """Parse rows with bad coordinates using alternative formats; return each value and format."""
    parsed = hotels.filter(~has_parseable_coordinates()).select(
        "id",
        repair_latitude("latitude").alias("latitude"),
        repair_longitude("longitude").alias("longitude"),
    )
    return parsed.select(
        "id",
        *(F.col(f"{axis}.value").alias(axis) for axis in COORDINATE_COLUMNS),
        *(F.col(f"{axis}.form").alias(f"{axis}_form") for axis in COORDINATE_COLUMNS),
    )


def find_misplaced_coordinates(
    hotels: DataFrame, gazetteer: DataFrame, within_km: float = 100.0
) -> DataFrame:
    """Return rows whose parsed coordinates are not near their town, with the likeliest `cause`."""
    towns = get_town_centres(gazetteer).select(
        "key", "place_id", sphere.position("lat", "lng").alias("centre")
    )
    points = get_hotels_with_coordinates(hotels).select(
        "id", *COORDINATE_COLUMNS, town_join_key().alias("key")
    )
    lat, lng = map(F.col, COORDINATE_COLUMNS)
    corrections = {
        "swapped": (lng, lat),
        "lat_sign": (-lat, lng),
        "lng_sign": (lat, -lng),
    }

    def distance_to_town(point: Column) -> Column:
        distance_km = sphere.distance_km(
            sphere.position(point[0], point[1]), F.col("centre")
        )
        return F.when(on_globe(point[0], point[1]), distance_km)

    cause = first_matching_label(
        {
            "zero": (lat == 0) & (lng == 0),
            **{
                error_type: F.col("mended_km")[i] <= within_km
                for i, error_type in enumerate(corrections)
            },
            "out_of_range": F.isnull("distance_km"),
        },
        otherwise="far",
    )
    return (
        skew_join(points, towns, ["key"])
        .withColumn("distance_km", distance_to_town(F.array(lat, lng)))
        .filter(~on_globe(lat, lng) | (F.col("distance_km") > within_km))
        .withColumn(
            "mended_km",
            F.transform(
                F.array(*starmap(F.array, corrections.values())), distance_to_town
            ),
        )
        .select(
            "id", *COORDINATE_COLUMNS, "place_id", "distance_km", cause.alias("cause")
        )
    )


def find_duplicate_groups(hotels: DataFrame, within_km: float = 0.1) -> DataFrame:
    """Assign each id to a group of duplicate listings, with the group's lowest id and size.

    Ids match if they have rows within `within_km` with the same name, ignoring case and spaces.
    Groups are connected components of matches. The placeholder location (0, 0) never matches.
    """
    normalised_name = F.replace(F.lower("name"), F.lit(" "))
    points = (
        get_hotels_with_valid_coordinates(hotels)
        .filter((F.col("latitude") != 0) | (F.col("longitude") != 0))
        .select("id", normalised_name.alias("label"), *COORDINATE_COLUMNS)
        .filter(F.col("label") != "")
    )
    groups = connected_components(build_proximity_edges(points, within_km))
    ids = hotels.select("id").distinct()
    return ids.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
