"""Parse, validate and repair coordinate strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich.functions.columns import built_once
from geoenrich.functions.text import is_blank

MAX_LAT = 90.0
MAX_LNG = 180.0

# A cast alone is too permissive: it also accepts 'NaN', '1d', '0x1p3' and tab-padded values.
DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_UNSIGNED_PATTERN = r"\d++(?:\.\d++)?"
# Alternate notations: decimal comma (48,05), trailing degree sign, hemisphere suffix (48.05 N)
# and degrees-minutes-seconds (DMS).
_DECIMAL_COMMA_PATTERN = r"^[+-]?\d++,\d++\z"
_DEGREE_PATTERN = rf"^([+-]?{_UNSIGNED_PATTERN})°\z"
_HEMISPHERE_PATTERN = rf"^({_UNSIGNED_PATTERN})°? ?[%s]\z"
_DMS_PATTERN = rf"""^(\d++)°(\d++)'({_UNSIGNED_PATTERN})"[%s]\z"""


@built_once
def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


@built_once
def on_globe(lat: Column | str, lng: Column | str) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return (F.abs(lat) <= MAX_LAT) & (F.abs(lng) <= MAX_LNG)


@built_once
def decimal_degrees(column: str) -> Column:
    """Parse a string or numeric column as a finite decimal number, or return null if invalid.

    A sign, an exponent and surrounding spaces are allowed. The range is not checked.
    """
    number = F.col(column).try_cast("double")
    return F.when(
        F.col(column).cast("string").rlike(DECIMAL_PATTERN) & is_finite(number), number
    )


def classify_coordinate(column: str) -> Column:
    """Classify a value as 'good' (finite decimal), 'missing' (null or blank) or 'malformed'."""
    return (
        F.when(decimal_degrees(column).isNotNull(), "good")
        .when(is_blank(column), "missing")
        .otherwise("malformed")
    )


def repair_latitude(column: str) -> Column:
    """Parse a latitude in any supported notation into a struct of `value` and source `form`."""
    return _repair_coordinate(column, "N", "S", MAX_LAT)


def repair_longitude(column: str) -> Column:
    """Parse a longitude in any supported notation into a struct of `value` and source `form`."""
    return _repair_coordinate(column, "E", "W", MAX_LNG)


@built_once
def _repair_coordinate(
    column: str, positive: str, negative: str, limit: float
) -> Column:
    # Use a lambda to prevent inlining, which would make the generated code too large to compile.
    fallback = F.transform(
        F.array(F.trim(column)),
        lambda text: _parse_alternate_notation(text, positive, negative, limit),
    )
    number = decimal_degrees(column)
    return F.when(number.isNotNull(), _coordinate_struct(number, "number")).otherwise(
        fallback[0]
    )


def _parse_alternate_notation(
    text: Column, positive: str, negative: str, limit: float
) -> Column:
    hemispheres = positive + negative + (positive + negative).lower()
    hemisphere_pattern = _HEMISPHERE_PATTERN % hemispheres
    dms_pattern = _DMS_PATTERN % hemispheres
    sign = F.when(F.upper(F.substring(text, -1, 1)) == negative, -1).otherwise(1)

    def extract_number(pattern: str, group: int) -> Column:
        return F.translate(F.regexp_extract(text, pattern, group), ",", ".").try_cast(
            "double"
        )

    minutes = extract_number(dms_pattern, 2)
    seconds = extract_number(dms_pattern, 3)
    dms_degrees = sign * (
        extract_number(dms_pattern, 1) + minutes / 60 + seconds / 3600
    )
    values_by_notation = {
        "comma": extract_number(_DECIMAL_COMMA_PATTERN, 0),
        "degree": extract_number(_DEGREE_PATTERN, 1),
        "letter": sign * extract_number(hemisphere_pattern, 1),
        "dms": F.when((minutes < 60) & (seconds < 60), dms_degrees),
    }
    candidates = (
        F.when(F.abs(value) <= limit, _coordinate_struct(value, notation))
        for notation, value in values_by_notation.items()
    )
    return F.coalesce(
        *candidates, _coordinate_struct(F.lit(None).cast("double"), "none")
    )


def _coordinate_struct(value: Column, notation: str) -> Column:
    return F.struct(value.alias("value"), F.lit(notation).alias("form"))
