"""Tests for shuffle behaviour in nearest-neighbour search and distance-weighted temperatures."""

from geoenrich import schemas
from geoenrich.operators.nearest import find_nearest_targets
from geoenrich.reports.surroundings import compute_distance_weighted_temperatures
from tests.building import date_range, make_df, hotel, make_reading
from tests.comparing import (
    assert_rows_equal,
    get_physical_plan,
    count_rows_per_partition,
)


def assert_no_shuffle_after_join(df) -> None:
    post_join_plan, join_marker, _ = get_physical_plan(df).partition("Join")
    assert join_marker and "Exchange" not in post_join_plan


def test_nearest_targets_are_ranked_without_shuffle_after_join(spark, as_if_large):
    points = [(i / 100, 0.0) for i in range(20)]
    result_df = find_nearest_targets(
        make_df(spark, "latitude double, longitude double", points),
        make_df(spark, "lat double, lng double", [(lat, 0.001) for lat, _ in points]),
        within_km=50,
    )
    assert_no_shuffle_after_join(result_df)
    assert_rows_equal(
        result_df.select("latitude", "lat"), [(lat, lat) for lat, _ in points]
    )


def test_temperatures_are_aggregated_per_hotel_only_after_final_shuffle(
    spark, as_if_large
):
    days = date_range("2016-01-31", 2)
    site_temperatures = {(0.0, 0.1): 1.0, (0.0, -0.1): 3.0}
    readings = [
        make_reading(day, *site) for day in days for site in site_temperatures.items()
    ]
    result_df = compute_distance_weighted_temperatures(
        make_df(
            spark, schemas.HOTEL, [hotel(hotel_id, (0, 0)) for hotel_id in range(80)]
        ),
        make_df(spark, schemas.WEATHER, readings),
    )
    assert_no_shuffle_after_join(result_df)
    assert "collect_list" not in get_physical_plan(result_df).partition("Exchange")[2]
    assert_rows_equal(
        result_df,
        [(hotel_id, 0.0, 0.0, day, 2, 2.0) for hotel_id in range(80) for day in days],
    )
    assert len(count_rows_per_partition(result_df)) == min(
        8, spark.sparkContext.defaultParallelism
    )
