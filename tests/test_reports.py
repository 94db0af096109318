"""Tests for the reports, using small inputs with hand-computed expected results."""

from datetime import datetime

import pytest

from geoenrich import schemas
from geoenrich.geocoding.town_names import fuzzy_match_towns
from geoenrich.operators.hotels import fill_coordinates
from geoenrich.operators.learning import k_means
from geoenrich.operators.repairs import diff_repaired_readings
from geoenrich.operators.revisions import build_cell_history
from geoenrich.reports import (
    cell_series,
    geocoder,
    grid,
    hotel_climate,
    surroundings,
    weather_quality,
)
from tests.building import (
    OFFSHORE,
    RIVERSIDE,
    SEASIDE,
    date_range,
    make_df,
    hotel,
    make_reading,
    make_revision,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.doubles import FakeStreetGeocoder

DAYS = date_range("2016-01-30", 12)
CELL_WIDTH = 360 / 1024


@pytest.fixture
def weather(spark):
    return lambda *rows: make_df(
        spark, schemas.WEATHER, [make_reading(*row) for row in rows]
    )


def test_site_bias_flags_biased_sensors_but_not_neighbours(weather):
    offsets = {0.01: 3.0, 0.02: 0.0, 0.03: 0.2, 1.01: -3.0, 1.02: 0.0, 1.03: 0.0}
    rows = [
        (day, (lat, 0.1), i + offset)
        for i, day in enumerate(DAYS)
        for lat, offset in offsets.items()
    ]
    assert_rows_equal(
        weather_quality.compute_site_bias(weather(*rows)).select(
            "lat", "days", "bias_c", "verdict"
        ),
        [
            *[
                (0.01, 12, 2.8, "warm"),
                (0.02, 12, -0.2, "sound"),
                (0.03, 12, 0.0, "sound"),
            ],
            *[
                (1.01, 12, -3.0, "cold"),
                (1.02, 12, 0.0, "sound"),
                (1.03, 12, 0.0, "sound"),
            ],
        ],
    )


def test_delivery_delay_cumulative_share_reaches_one_per_month(weather):
    arrivals = [(0, 1), (0, 1), (1, 2), (0, 5), (2, 3)]
    rows = [(DAYS[day], SEASIDE, None, DAYS[arrival]) for day, arrival in arrivals]
    result_df = weather_quality.compute_delivery_delays(
        weather(*rows, ("2016-02-30", SEASIDE, 1.0, DAYS[9]))
    )
    assert_rows_equal(
        result_df,
        [("2016-01", 1, 3, 0.75), ("2016-01", 5, 1, 1.0), ("2016-02", 1, 1, 1.0)],
    )


def test_repair_diff_lists_repaired_rows_and_changed_fields(spark):
    metadata = make_reading(DAYS[0], SEASIDE, None)[5:]
    rows = [
        (DAYS[0], 1.0, 2.0, 50.0, 10.0),
        ("30-01-2016", 1.0, 350.0, 50.0, 10.0),
        (DAYS[0], 1.0, 2.0, 10.0, 50.0),
        ("01-03-2016", 0.0, 0.0, 41.0, -9999.0),
    ]
    result_df = diff_repaired_readings(
        make_df(spark, schemas.WEATHER, [(*row, *metadata) for row in rows])
    )
    assert_rows_equal(
        result_df.select(*schemas.names(schemas.READING), "changed"),
        [
            (DAYS[0], 1.0, -10.0, 50.0, 10.0, "date,place"),
            (DAYS[0], 1.0, 2.0, 50.0, 10.0, "temperature"),
            (None, None, None, 41.0, 5.0, "date,place,temperature"),
        ],
    )


def test_geocoder_results_are_validated_against_known_coordinate_and_town(spark):
    hotels = [hotel(1, (0.0, None), "Near"), hotel(2, (1.0, None), "Near")]
    hotels += [
        hotel(3, (None, None), "Far"),
        (4, "Inn", "Far", "Elsewhere", None, None, None),
    ]
    result_df = geocoder.validate_geocoder_results(
        make_df(spark, schemas.HOTEL, hotels),
        FakeStreetGeocoder({"Near": (0.0, 0.0), "Far": (0.0, 1.0)}),
        make_df(spark, schemas.TOWN, [(1, "Norland", "Oldport", 0.0, 0.0, 9)]),
    )
    one_degree_km = 111.19492664455873
    assert_rows_equal(
        result_df.select("id", "own_side_km", "town_km", "verdict"),
        [
            (1, 0.0, 0.0, "confirmed"),
            (2, one_degree_km, 0.0, "contradicts_own_side"),
            (3, None, one_degree_km, "far_from_town"),
            (4, None, None, "unchecked"),
        ],
    )


def test_cell_history_starts_new_period_for_revisited_cell_across_blocks(
    spark, as_if_large
):
    points = [*[RIVERSIDE] * 4, *[SEASIDE] * 3, ("NA", 1), (None, 1), *[RIVERSIDE] * 3]
    rows = [
        make_revision(10 + k, DAYS[k], hotel(1, point))
        for k, point in enumerate(points)
    ]
    rows += [rows[0], make_revision(1, DAYS[2], hotel(1, OFFSHORE))]
    timestamps = [datetime.fromisoformat(day) for day in DAYS]
    assert_rows_equal(
        build_cell_history(make_df(spark, schemas.HOTEL_REVISION, rows)),
        [
            (1, timestamps[0], timestamps[4], "u2mw", 4),
            (1, timestamps[4], timestamps[7], "u4pr", 3),
            (1, timestamps[7], timestamps[9], None, 2),
            (1, timestamps[9], None, "u2mw", 3),
        ],
    )


def test_as_of_join_applies_revision_from_first_midnight_at_or_after_it(
    spark, as_if_large, weather
):
    rows = [
        make_revision(1, f"{DAYS[1]}T00:00:00", hotel(1, RIVERSIDE)),
        make_revision(2, f"{DAYS[2]}T00:00:01", hotel(1, SEASIDE)),
        make_revision(3, DAYS[4], hotel(1, ("NA", "NA"))),
        make_revision(4, "1990-01-01", hotel(2, OFFSHORE)),
        make_revision(5, "2030-01-01", hotel(3, OFFSHORE)),
    ]
    site_temperatures = {RIVERSIDE: 1.0, SEASIDE: 2.0}
    readings = [(day, *site) for day in DAYS[:5] for site in site_temperatures.items()]
    result_df = hotel_climate.join_weather_as_of(
        make_df(spark, schemas.HOTEL_REVISION, rows),
        weather(*readings, (DAYS[9], OFFSHORE, 3.0)),
    )
    assert_rows_equal(
        result_df.select("id", "wthr_date", "revision_id", "mean_c"),
        [
            (1, DAYS[1], 1, 1.0),
            (1, DAYS[2], 1, 1.0),
            (1, DAYS[3], 2, 2.0),
            (2, DAYS[9], 4, 3.0),
        ],
    )
    (join_node,) = (
        line
        for line in get_physical_plan(result_df).splitlines()
        if "Join" in line and "Inner" in line
    )
    assert "cell_month" in join_node.partition("Inner")[0]


def test_adaptive_grid_splits_cells_with_more_than_20_hotels(spark, weather):
    points = [*[OFFSHORE] * 20, *[RIVERSIDE] * 20, SEASIDE, *[(-90, -180)] * 21]
    hotels_df = make_df(spark, schemas.HOTEL, [hotel(1, point) for point in points])
    result_df = grid.build_adaptive_grid(
        hotels_df, weather((DAYS[0], SEASIDE, 1.0), (DAYS[0], (40, 40), 1.0))
    )
    assert_rows_equal(
        result_df, [("s", 20, 1), ("u2", 20, 0), ("u4", 1, 1), ("00000000", 21, 0)]
    )


def test_temperatures_propagate_at_most_five_cells(spark, weather):
    def point_east(cell_offset):
        return 0.1, 0.1 + cell_offset * CELL_WIDTH

    hotels_df = make_df(
        spark,
        schemas.HOTEL,
        [hotel(1, point_east(cell_offset)) for cell_offset in (-1, 0, 5, 6)],
    )
    readings_df = weather(
        (DAYS[0], point_east(0), 10.0), (DAYS[0], point_east(-2), 20.0)
    )
    result_df = surroundings.propagate_temperatures(hotels_df, readings_df).select(
        "mean_c", "filled_round"
    )
    assert_rows_equal(result_df, [(15.0, 1), (10.0, 0), (10.0, 5), (None, None)])


def test_hotel_in_two_cells_is_weighted_twice_but_counted_once(spark, weather):
    rows = [
        hotel(1, RIVERSIDE),
        hotel(1, SEASIDE),
        hotel(2, SEASIDE),
        hotel(2, SEASIDE),
    ]
    hotels_df = fill_coordinates(make_df(spark, schemas.HOTEL, rows))
    readings_df = weather(
        (DAYS[0], RIVERSIDE, 0), (DAYS[0], SEASIDE, 6), (DAYS[1], RIVERSIDE, 1)
    )
    daily_stats = [(DAYS[0], 2, 4.0, 0.0, 6.0), (DAYS[1], 1, 1.0, 1.0, 1.0)]
    group_keys = [("city", "norland", "oldport"), ("country", "norland", "")]
    expected = [(*key, *stats) for key in group_keys for stats in daily_stats]
    assert_rows_equal(
        hotel_climate.compute_city_country_temperatures(hotels_df, readings_df),
        expected,
    )


def test_missing_days_are_linearly_interpolated(weather):
    rows = [(DAYS[0], SEASIDE, 1.0), (DAYS[1], SEASIDE, 999.9), (DAYS[3], SEASIDE, 7.0)]
    assert_rows_equal(
        cell_series.interpolate_missing_days(weather(*rows)).select(
            "wthr_date", "mean_c", "gap_days"
        ),
        [(DAYS[0], 1.0, 0), (DAYS[1], 3.0, 2), (DAYS[2], 5.0, 2), (DAYS[3], 7.0, 0)],
    )


def test_fuzzy_match_towns_allows_up_to_two_unicode_character_edits(spark):
    towns = [
        (1, "Norland", "Ängby", None),
        (2, "Sudland", " ängby", 5),
        (3, "Norland", "Ängbo", 9),
    ]
    towns.append((4, "Norland", "Upper Oldport on Sea", 1))
    matches = {
        ("ÄNGBY ", "norland"): (1, 0, 1),
        ("Ängby", " "): (2, 0, 2),
        ("Ängb🌳", "Norland"): (3, 1, 2),
        ("Öngbyy", "Sudland"): (2, 2, 1),
        ("per Oldport on Sea", None): (4, 2, 1),
        ("Upper Oldport on Bog", None): (None, None, 0),
        ("Ängby", "Westland"): (None, None, 0),
        (None, None): (None, None, 0),
    }
    result_df = fuzzy_match_towns(
        make_df(
            spark,
            "id bigint, city string, country string",
            [(1, *names) for names in matches],
        ),
        make_df(
            spark,
            "place_id bigint, country string, city string, population bigint",
            towns,
        ),
    )
    expected = [(*names, *match) for names, match in matches.items()]
    assert_rows_equal(
        result_df.select("city", "country", "place_id", "edits", "best_candidates"),
        expected,
    )


def test_k_means_warns_when_not_converged(spark, caplog):
    k_means(
        make_df(spark, "x double, y double", [(0, 0), (1, 9), (2, 0)]),
        "x",
        "y",
        2,
        max_passes=1,
    )
    assert "still improving" in caplog.text


def test_geohash_precision_comparison_scales_partitions_with_input_size(spark, weather):
    site_temperatures = {OFFSHORE: 1.0, (0.1, 0.1 + CELL_WIDTH): 5.0}
    rows = [
        (day, *site)
        for day in date_range("2016-01-01", 40)
        for site in site_temperatures.items()
    ]
    readings_df = weather(
        *rows, *((day, point, celsius + 1) for day, point, celsius in rows)
    )
    hotels_df = make_df(spark, schemas.HOTEL, [hotel(1, OFFSHORE)] * 2)
    result_df = grid.compare_geohash_precisions(hotels_df, readings_df, task_rows=10)
    assert get_physical_plan(result_df).count(", 16), REPARTITION_BY_NUM") == 2
    same_cell_rows = [(length, 1, 40, 2, 80, 5.0) for length in (1, 2, 3)]
    assert_rows_equal(
        result_df,
        [*same_cell_rows, *((length, 2, 80, 2, 80, 1.0) for length in (4, 5, 6, 7))],
    )
