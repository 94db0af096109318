"""Great-circle distances, bounding boxes and 3D grid cells for spatial joins.

Searches use Cartesian positions rather than degrees. Chord length increases monotonically with
great-circle distance, and the poles and the antimeridian need no special handling.
"""

import itertools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich.functions.columns import as_column, built_once

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def vector(parts: Iterable[Column]) -> Column:
    """Build an (x, y, z) struct from its components."""
    return F.struct(*(component.alias(axis) for axis, component in zip(AXES, parts)))


@built_once
def position(lat: Column | str, lng: Column | str) -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in kilometres."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return vector(
        [
            xy_radius * F.cos(lng_rad),
            xy_radius * F.sin(lng_rad),
            F.sin(lat_rad) * EARTH_RADIUS_KM,
        ]
    )


@built_once
def distance_km(one: Column | str, other: Column | str) -> Column:
    """Return the great-circle distance between two Cartesian positions."""
    return _arc_km(_axis_deltas(one, other))


@built_once
def cube_of(place: Column | str, edge: Column | float, shift: float = 0.0) -> Column:
    """Return the 3D grid cell of a position after offsetting it by `shift` on every axis."""
    return vector(
        F.floor((component + shift) / edge) for component in _axis_components(place)
    )


@built_once
def cubes_between(low: Column | str, high: Column | str) -> Column:
    """Return an array of the grid cells spanned by two cells at most one step apart per axis."""
    corners = itertools.product(*zip(_axis_components(low), _axis_components(high)))
    return F.array_distinct(F.array(*map(vector, corners)))


@built_once
def bounding_box(place: Column | str) -> Column:
    """Aggregate a group's positions into a minimal bounding box with `low` and `high` corners."""
    low, high = (
        vector(map(agg_func, _axis_components(place))) for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def point_bounding_box(place: str) -> Column:
    """Return the zero-size bounding box of a single position."""
    return F.struct(F.col(place).alias("low"), F.col(place).alias("high"))


@built_once
def least_km(one: str, other: str) -> Column:
    """Return a lower bound on the distance between positions in two bounding boxes."""
    return _arc_km(F.greatest(*gaps, F.lit(0.0)) for gaps in _box_gaps(one, other))


@built_once
def greatest_km(one: str, other: str) -> Column:
    """Return an upper bound on the distance between positions in two bounding boxes."""
    return _arc_km(F.least(*gaps) for gaps in _box_gaps(one, other))


def _axis_components(place: Column | str) -> list[Column]:
    return [as_column(place)[axis] for axis in AXES]


def _axis_deltas(one: Column | str, other: Column | str) -> list[Column]:
    return [
        left - right
        for left, right in zip(_axis_components(one), _axis_components(other))
    ]


def _box_gaps(one: str, other: str) -> Iterable[tuple[Column, Column]]:
    """Return the signed gaps per axis: each box's lower bound minus the other's upper bound."""
    return zip(
        _axis_deltas(f"{one}.low", f"{other}.high"),
        _axis_deltas(f"{other}.low", f"{one}.high"),
    )


def _arc_km(deltas: Iterable[Column]) -> Column:
    dx, dy, dz = deltas
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_KM)
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
