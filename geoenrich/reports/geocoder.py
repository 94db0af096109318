"""Reports on geocoder requests and response quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import sphere
from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.coordinates import decimal_degrees
from geoenrich.functions.geohash import cell_code, cell_name
from geoenrich.functions.responses import (
    allow_duplicate_json_keys,
    first_point,
    parse_body,
    result_point,
)
from geoenrich.geocoding.addresses import (
    Geocoder,
    hotels_to_geocode,
    get_distinct_requests,
)
from geoenrich.geocoding.towns import get_town_centres, town_join_key
from geoenrich.operators.hotels import COORDINATE_COLUMNS
from geoenrich.operators.joins import skew_join


def list_geocode_requests(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """List addresses that need geocoding, with counts of their hotels and recorded attempts."""
    pending_requests = (
        hotels_to_geocode(hotels)
        .groupBy("request_text")
        .agg(
            F.count("*").alias("hotel_rows"),
            F.count_distinct("id").alias("hotel_ids"),
            F.min("id").alias("first_id"),
        )
    )
    attempt_counts = responses.groupBy("request_text").agg(
        F.count("*").alias("recorded_attempts")
    )
    return pending_requests.join(attempt_counts, "request_text", "left").fillna(
        {"recorded_attempts": 0}
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's `outcome`, result count and, if the outcome is 'ok', first point."""
    parsed = allow_duplicate_json_keys(responses).withColumn(
        "answer", F.when(F.isnotnull("http_status"), parse_body("body"))
    )
    result_count = F.coalesce(F.array_size("answer.results"), F.lit(0))
    with_results = parsed.withColumns(
        {
            "result_count": F.when(F.isnotnull("answer"), result_count),
            "point": first_point("answer.results"),
        }
    )
    outcome = first_matching_label(
        {
            "no_connection": F.isnull("http_status"),
            "bad_json": F.isnull("result_count"),
            "no_result": F.col("result_count") == 0,
            "no_point": F.isnull("point"),
        },
        otherwise="ok",
    )
    return with_results.select(
        "response_id",
        "request_text",
        outcome.alias("outcome"),
        "point.*",
        "result_count",
    )


def find_ambiguous_addresses(responses: DataFrame) -> DataFrame:
    """Find addresses that geocode to more than one cell across all their responses."""
    points = F.transform(
        parse_body("body")["results"],
        lambda result, rank: result_point(result).withField("is_best", rank == 0),
    )
    candidates = allow_duplicate_json_keys(responses).select(
        "request_text", F.posexplode(F.array_compact(points)).alias("number", "point")
    )
    cell_stats = candidates.groupBy(
        "request_text", cell_code("point.lat", "point.lng").alias("cell")
    ).agg(
        F.count_if(F.col("number") == 0).alias("responses"),
        F.count("*").alias("held"),
        F.bool_or("point.is_best").alias("ever_best"),
    )
    return (
        cell_stats.groupBy("request_text")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("held").alias("candidates"),
            F.count("*").alias("cells"),
            F.count_if("ever_best").alias("first_cells"),
            F.min_by("cell", F.struct(-F.col("held"), "cell")).alias("top_cell"),
            F.max("held").alias("top_candidates"),
        )
        .filter(F.col("cells") > 1)
        .withColumn("top_cell", cell_name("top_cell"))
    )


def join_hotel_outcomes(hotels: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join hotel rows that need geocoding to their address's outcome and fill their coordinates."""
    pending_hotels = hotels_to_geocode(hotels).select(
        "id", "request_text", *COORDINATE_COLUMNS
    )
    return (
        skew_join(pending_hotels, outcomes, ["request_text"], "left")
        .fillna({"attempts": 0, "status": "not_asked"})
        .select(
            "id",
            "request_text",
            "attempts",
            "status",
            F.coalesce(decimal_degrees("latitude"), "lat").alias("latitude"),
            F.coalesce(decimal_degrees("longitude"), "lng").alias("longitude"),
        )
    )


def validate_geocoder_results(
    hotels: DataFrame,
    geocoder: Geocoder,
    gazetteer: DataFrame,
    *,
    max_source_distance_km: float = 10.0,
    max_town_distance_km: float = 100.0,
) -> DataFrame:
    """Validate each geocoded hotel row against its source coordinate and town centre.

    The job keeps a parseable source coordinate and fills only the other, so an incorrect result
    yields a point that matches neither source. `own_side_km` is the distance from that merged
    point to the geocoded point, and `town_km` is the distance from the geocoded point to the
    hotel's town. The `verdict` is 'unchecked' if neither distance is available.
    """
    geocoder_results = geocoder.locate(get_distinct_requests(hotels)).select(
        "request_text", "lat", "lng"
    )
    towns = get_town_centres(gazetteer).select(
        "key", sphere.position("lat", "lng").alias("centre")
    )
    source_coordinates = (
        decimal_degrees(name).alias(name) for name in COORDINATE_COLUMNS
    )
    pending_hotels = hotels_to_geocode(hotels).select(
        "id", "request_text", town_join_key().alias("key"), *source_coordinates
    )
    geocoded_hotels = skew_join(pending_hotels, geocoder_results, ["request_text"])

    merged_position = sphere.position(
        F.coalesce("latitude", "lat"), F.coalesce("longitude", "lng")
    )
    has_source_coordinate = F.coalesce(*COORDINATE_COLUMNS).isNotNull()
    verdict = first_matching_label(
        {
            "contradicts_own_side": F.col("own_side_km") > max_source_distance_km,
            "far_from_town": F.col("town_km") > max_town_distance_km,
            "unchecked": F.coalesce("own_side_km", "town_km").isNull(),
        },
        otherwise="confirmed",
    )
    return (
        skew_join(geocoded_hotels, towns, ["key"], "left")
        .withColumns({"at": sphere.position("lat", "lng"), "mixed": merged_position})
        .select(
            "id",
            "request_text",
            "lat",
            "lng",
            F.when(has_source_coordinate, sphere.distance_km("at", "mixed")).alias(
                "own_side_km"
            ),
            F.when(F.isnotnull("centre"), sphere.distance_km("at", "centre")).alias(
                "town_km"
            ),
        )
        .withColumn("verdict", verdict)
    )
