"""Row-level data quality repairs for hotels and weather readings.

The main job uses its input as is, so a single -9999 corrupts a cell's daily mean and a date with
slashes is quarantined. Running these repairs first fixes recoverable values and sets unrecoverable
ones to null. No rows are added or dropped.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.coordinates import (
    MAX_LNG,
    on_globe,
    repair_latitude,
    repair_longitude,
)
from geoenrich.functions.dates import is_real_date, parse_date_lenient
from geoenrich.functions.temperatures import (
    PLAUSIBLE_RANGE_C,
    PLAUSIBLE_RANGE_F,
    to_celsius,
    to_fahrenheit,
    units_agree,
)
from geoenrich.operators.readings import as_delivered, has_finite_coordinates

_REPAIR_COLUMN_GROUPS = {
    "date": ["wthr_date"],
    "place": ["lat", "lng"],
    "temperature": ["avg_tmpr_f", "avg_tmpr_c"],
}


def repair_hotels(hotels: DataFrame) -> DataFrame:
    """Parse hotel coordinates from any supported format, so that fewer hotels need geocoding."""
    return hotels.withColumns(
        {
            "latitude": repair_latitude("latitude")["value"],
            "longitude": repair_longitude("longitude")["value"],
        }
    )


def repair_readings(weather: DataFrame) -> DataFrame:
    """Repair dates, coordinates and temperatures, setting unrecoverable values to null.

    - Dates in other formats are normalized, unless the result is after the delivery date.
    - Longitudes in (180, 360] are wrapped. (0, 0) and out-of-range coordinates become null.
    - Swapped temperatures are swapped back, and a missing or implausible one is converted from
      the other unit. If both are plausible but inconsistent, both become null.

    Adds `as_delivered`: the raw row, with the reject `reason` to use if it is still invalid.
    """
    reason = first_matching_label(
        {
            "no_date": F.isnull("wthr_date"),
            "bad_date": _repair_date().isNull(),
            "no_coordinate": F.isnull("lat") | F.isnull("lng"),
            "not_finite": ~has_finite_coordinates(),
        },
        otherwise="impossible_point",
    )
    updates = {
        "wthr_date": _repair_date(),
        **_repair_coordinates(),
        "as_delivered": as_delivered(reason),
    }
    return _repair_temperatures(weather.withColumns(updates))


def diff_repaired_readings(weather: DataFrame) -> DataFrame:
    """Return rows modified by `repair_readings`, with new and `old_` values and what `changed`."""
    names = schemas.names(schemas.READING)
    repaired = repair_readings(
        weather.withColumns({f"old_{name}": F.col(name) for name in names})
    )

    def has_changed(columns: list[str]) -> Column:
        return ~reduce(
            and_, (F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in columns)
        )

    changed_groups = (
        F.when(has_changed(columns), group)
        for group, columns in _REPAIR_COLUMN_GROUPS.items()
    )
    # The explode blocks predicate pushdown, which would duplicate every repair expression.
    changed = F.explode(F.array(F.concat_ws(",", *changed_groups))).alias("changed")
    diff = repaired.select(*names, *(f"old_{name}" for name in names), changed)
    return diff.filter(F.col("changed") != "")


def _repair_date() -> Column:
    parsed_date = parse_date_lenient("wthr_date")
    return (
        F.when(is_real_date(), F.col("wthr_date"))
        .when(parsed_date > F.col("delivered_at").cast("date"), None)
        .otherwise(parsed_date.cast("string"))
    )


def _repair_coordinates() -> dict[str, Column]:
    lat, raw_lng = F.col("lat"), F.col("lng")
    lng = F.when((raw_lng > MAX_LNG) & (raw_lng <= 360), raw_lng - 360).otherwise(
        raw_lng
    )
    is_valid = on_globe(lat, lng) & ((lat != 0) | (raw_lng != 0))
    return {"lat": F.when(is_valid, lat), "lng": F.when(is_valid, lng)}


def _repair_temperatures(weather: DataFrame) -> DataFrame:
    fahrenheit = F.col("avg_tmpr_f")
    celsius = F.col("avg_tmpr_c")
    plausible_values = {
        "believed_f": F.when(fahrenheit.between(*PLAUSIBLE_RANGE_F), fahrenheit),
        "believed_c": F.when(celsius.between(*PLAUSIBLE_RANGE_C), celsius),
    }
    plausible_f, plausible_c = map(F.col, plausible_values)
    flags = {
        "agree": units_agree(plausible_f, plausible_c),
        "exchanged": fahrenheit.between(*PLAUSIBLE_RANGE_C)
        & units_agree(celsius, fahrenheit),
    }
    is_consistent, is_swapped = map(F.col, flags)

    def repair_value(value: Column, other: Column, converted: Column) -> Column:
        filled = F.coalesce(value, converted)
        return (
            F.when(is_consistent, value)
            .when(is_swapped, other)
            .when(is_consistent.isNull(), filled)
        )

    updates = {
        "avg_tmpr_f": repair_value(plausible_f, celsius, to_fahrenheit(plausible_c)),
        "avg_tmpr_c": repair_value(plausible_c, fahrenheit, to_celsius(plausible_f)),
    }
    flagged = weather.withColumns(plausible_values).withColumns(flags)
    return flagged.withColumns(updates).drop(*plausible_values, *flags)
