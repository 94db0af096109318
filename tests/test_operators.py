"""Tests for the distributed operators against brute-force reference implementations.

Thresholds are set low enough to exercise every code path.
"""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoenrich.operators import joins
from geoenrich.operators.components import connected_components
from geoenrich.operators.joins import skew_join
from geoenrich.operators.medians import with_median_and_mad
from geoenrich.operators.nearest import find_nearest_targets
from geoenrich.operators.proximity import build_proximity_edges
from tests.brute_force import find_components, haversine_km
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows, count_rows_per_partition

# Cluster centres: a town, a point on the antimeridian and a point near the North Pole.
CENTRES = [(47.5, 19.0), (-16.9, 180.0), (89.999, 0.0)]


def generate_clustered_points(
    rng: random.Random, count: int, spread_deg: float
) -> list[tuple]:
    points = [
        (
            lat + rng.uniform(-spread_deg, spread_deg),
            lng + rng.uniform(-spread_deg, spread_deg),
        )
        for lat, lng in rng.choices(CENTRES, k=count)
    ]
    return [(min(lat, 90.0), (lng + 180) % 360 - 180) for lat, lng in points]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    rows = [
        *((1, n) for n in range(40)),
        *[(2, 0)] * 30,
        *[(None, 1)] * 20,
        *[(3, None)] * 9,
    ]
    skewed_df = make_df(spark, "key int, value int", [*rows, (4, 1)])
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (5, "e"), (None, "f")]
    lookup_df = make_df(spark, "key int, label string", lookup_rows)
    expected = collect_rows(skewed_df.join(lookup_df, "key", how))
    assert_rows_equal(
        skew_join(skewed_df, lookup_df, ["key"], how, shard_rows=4), expected
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = spark.range(8000).withColumn("key", join_key)
    lookup_df = spark.range(8000).toDF("key")
    partition_sizes = count_rows_per_partition(
        skew_join(skewed_df, lookup_df, ["key"], "left", shard_rows=20)
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("small_side", ["id", "day", None])
def test_fan_out_join_distributes_hot_cell_regardless_of_broadcast_side(
    spark, monkeypatch, small_side
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: small_side in df.columns)
    hotels_df = make_df(
        spark, "cell int, id int", [(7, hotel_id) for hotel_id in range(400)]
    )
    days_df = make_df(spark, "cell int, day int", itertools.product((7, 8), range(100)))
    partition_sizes = count_rows_per_partition(
        joins.fan_out_join(hotels_df, days_df, per="day", shard_rows=4)
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_targets_match_brute_force_in_dense_and_sparse_regions(spark, count):
    rng = random.Random(count)
    tied_targets = [(10.0, 0.25), (10.0, -0.25)]
    targets = sorted(
        {
            *generate_clustered_points(rng, 150, 0.02),
            *generate_clustered_points(rng, 60, 1.0),
            *tied_targets,
        }
    )
    points = sorted(
        {
            *generate_clustered_points(rng, 40, 0.02),
            *generate_clustered_points(rng, 60, 2.0),
            (10.0, 0.0),
            targets[0],
        }
    )
    expected = []
    for point in points:
        candidates = [
            (*target, km)
            for target in targets
            if (km := haversine_km(point, target)) <= 50
        ]
        candidates.sort(
            key=lambda candidate: (round(candidate[2] * 1000), candidate[:2])
        )
        expected += [(*point, *candidate) for candidate in candidates[:count]]

    result_df = find_nearest_targets(
        make_df(spark, "latitude double, longitude double", points * 2),
        make_df(spark, "lat double, lng double", targets),
        within_km=50,
        count=count,
        cube_targets=40,
    )
    assert_rows_equal(result_df, expected)


def test_proximity_edges_yield_same_components_as_all_pairs(spark):
    rng = random.Random(2)
    points = generate_clustered_points(rng, 400, 0.004) + generate_clustered_points(
        rng, 100, 0.0005
    )
    rows = [
        (point_id, rng.choice("ab"), *point) for point_id, point in enumerate(points)
    ]
    pairs = [
        (left[0], right[0])
        for left, right in itertools.combinations(rows, 2)
        if left[1] == right[1] and haversine_km(left[2:], right[2:]) <= 0.1
    ]
    points_df = make_df(
        spark, "id bigint, label string, latitude double, longitude double", rows
    )
    edges = collect_rows(build_proximity_edges(points_df, 0.1))
    assert_rows_equal(find_components(edges), find_components(pairs))
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_pairs(
    spark, edges_per_task
):
    nodes = random.Random(3).sample(range(-(2**61), 2**61), 400)
    chain = list(itertools.pairwise(nodes[:250]))
    star = [(nodes[250], node) for node in nodes[251:350]]
    edges = [
        *chain,
        *star,
        *zip(nodes[350::2], nodes[351::2]),
        (7, 7),
        (0, -(2**63)),
        star[0],
    ]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_task
    )
    assert_rows_equal(result_df, find_components(edges))


def test_median_and_mad_for_single_task_and_multi_task_groups(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        size: [rng.randint(-60, 60) / 4 for _ in range(size)] for size in (3, 4, 80, 81)
    }
    groups[0] = [1.0] * 500 + [float(n) for n in range(30)]
    histogram, expected = [(1, 7.0, 2)], []
    for key, values in groups.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        histogram += [(key, *item) for item in Counter(values).items()]
        expected += [(key, *item, median, mad) for item in Counter(values).items()]
    histogram_df = make_df(spark, "key int, value double, count bigint", histogram)
    assert_rows_equal(
        with_median_and_mad(histogram_df, ["key"], min_count=3, values_per_task=10),
        expected,
    )
