"""Tests for the geohash expressions against a reference bisection implementation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from geoenrich.functions.geohash import (
    bounds,
    cell_code,
    cell_name,
    geohash,
    neighbours,
)
from tests.brute_force import geohash_by_bisection
from tests.building import make_df
from tests.comparing import collect_rows

POINT_SCHEMA = "lat double, lng double"


def generate_random_points(count: int) -> list[tuple]:
    rng = random.Random(4)
    return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]


def generate_cell_boundary_points() -> list[tuple]:
    corners = [(step * 90 / 512, step * 180 / 512) for step in range(-512, 513)]
    return [
        tuple(
            math.nextafter(coord, coord + direction) if coord else direction * 1e-300
            for coord in corner
        )
        for corner in corners
        for direction in (-1, 0, 1)
    ]


@pytest.mark.parametrize("length", [1, 2, 4, 5, 7, 11, 12])
def test_geohash_matches_bisection(spark, length):
    points = [
        *generate_random_points(500),
        *generate_cell_boundary_points(),
        (-5e-324, -5e-324),
    ]
    actual = collect_rows(
        make_df(spark, POINT_SCHEMA, points).select("*", geohash("lat", "lng", length))
    )
    assert actual == [
        (*point, geohash_by_bisection(*point, length)) for point in points
    ]


def test_geohash_handles_known_points_and_invalid_coordinates(spark):
    expected = {
        (57.64911, 10.40744): "u4pr",
        (0.0, -0.0): "s000",
        (90.0, 180.0): "zzzz",
        (95.0, 1e300): "zzzz",
        (-999.0, -180.0): "0000",
        (None, 1.0): None,
        (1.0, math.nan): None,
        (-math.inf, 1.0): None,
    }
    actual = collect_rows(
        make_df(spark, POINT_SCHEMA, expected).select(geohash("lat", "lng"))
    )
    assert [cell_hash for (cell_hash,) in actual] == list(expected.values())


@pytest.mark.parametrize("length", [0, 13])
def test_geohash_rejects_invalid_precision(spark, length):
    with pytest.raises(ValueError, match="precision"):
        geohash("lat", "lng", length)


@pytest.mark.parametrize("length", [3, 4])
def test_bounds_contain_point_and_neighbours_are_adjacent(spark, length):
    points = [
        *generate_random_points(50),
        (89.99, 179.99),
        (-89.99, -179.99),
        (0.0, 0.0),
        (10.0, -180.0),
    ]
    cells_df = make_df(spark, POINT_SCHEMA, points).withColumn(
        "cell", cell_code("lat", "lng", length)
    )
    neighbours_col = F.transform(
        neighbours("cell", length), lambda code: cell_name(code, length)
    )
    result_df = cells_df.select(
        "lat", "lng", *bounds("cell", length).values(), neighbours_col
    )
    for lat, lng, south, north, west, east, neighbour_hashes in collect_rows(result_df):
        assert south <= lat < north and west <= lng < east
        lats = [lat + step * (north - south) for step in (-1, 0, 1)]
        lngs = [(lng + step * (east - west) + 180) % 360 - 180 for step in (-1, 0, 1)]
        grid_hashes = {
            geohash_by_bisection(y, x, length)
            for y in lats
            for x in lngs
            if abs(y) < 90
        }
        assert sorted(neighbour_hashes) == sorted(
            grid_hashes - {geohash_by_bisection(lat, lng, length)}
        )
