"""Parse raw geocoder responses: {"results": [{"geometry": {"lat": .., "lng": ..}}, ..]}."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.columns import built_once
from geoenrich.functions.coordinates import is_finite

_RESULTS_SCHEMA = "array<struct<geometry: struct<lat: variant, lng: variant>>>"
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"


def allow_duplicate_json_keys(responses_df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the DataFrame's session and return the DataFrame unchanged.

    The last value of a duplicate key is used. Such JSON is valid, but Spark rejects it by default
    and has no per-expression option.
    """
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses_df


@built_once
def parse_body(body: Column | str) -> Column:
    """Parse a body into a struct with `results`, or null unless it is one complete JSON object.

    `results` is null if it is missing or not an array. Spark's parsers ignore anything after the
    first value, so the body is wrapped in an array with its own hash appended as a sentinel. The
    body is exactly one value only if the sentinel is parsed as the second element. Call
    `allow_duplicate_json_keys` on the DataFrame first.
    """
    sentinel = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]")
    )
    schema = f"array<struct<results: {_RESULTS_SCHEMA}, seal: bigint>>"
    parsed_values = F.try_variant_get(F.try_parse_json(wrapped_json), "$", schema)
    validated = F.filter(
        F.array(parsed_values), lambda parsed: F.get(parsed, 1)["seal"] == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def result_point(result: Column) -> Column:
    """Extract (lat, lng) from a result. Returns null unless both are JSON numbers."""
    lat, lng = (
        _variant_to_double(result["geometry"][field]) for field in ("lat", "lng")
    )
    return F.when(
        is_finite(lat) & is_finite(lng), F.struct(lat.alias("lat"), lng.alias("lng"))
    )


@built_once
def first_point(results: Column | str) -> Column:
    """Return the top result's coordinates, or null. Never falls back to later results."""
    return F.get(F.transform(F.slice(results, 1, 1), result_point), 0)


@built_once
def answer_point(body: Column | str) -> Column:
    """Return the top result's coordinates from a raw response body, or null."""
    return first_point(parse_body(body)["results"])


def _variant_to_double(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(_NUMERIC_TYPE_PATTERN),
        value.try_cast("double"),
    )
