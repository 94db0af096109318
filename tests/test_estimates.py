"""Tests for approximate queries: sketches against exact values, and models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.geohash import geohash
from geoenrich.jobs.site_sketches import SiteSketches
from geoenrich.operators.learning import k_means
from geoenrich.plans import cells, weather
from geoenrich.plans.shared_sql import (
    DAILY_MEANS,
    PLAUSIBLE_READINGS,
    HOTELS_WITH_SOURCE_COORDINATES,
    VALID_READINGS,
)
from geoenrich.reports import models
from geoenrich.sources.tables import load, load_tables
from tests.building import RIVERSIDE, SEASIDE, make_df, make_reading
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)

HOLDOUT_GEOHASH_CHARS = "39fmtx"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows: list[tuple]) -> dict[tuple, tuple]:
    rows_by_key = {row[:2]: row[2:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def halve_temperatures_where(readings, condition):
    """Halve plausible temperatures where `condition` holds, preserving which rows are plausible."""
    celsius = F.col("avg_tmpr_c")
    should_halve = condition & celsius.between(-90, 60)
    return readings.withColumn(
        "avg_tmpr_c", F.when(should_halve, celsius / 2).otherwise(celsius)
    )


def test_approx_site_and_cell_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        select geohash[1], period, count(*), count(distinct (lat, lng)), count(distinct geohash)
        from (select *, unnest([wthr_date[:7], 'all']) as period from {VALID_READINGS}) group by all"""
    expected = index_by_first_two_columns(run_duckdb_query(sql, data_dir))
    actual = index_by_first_two_columns(
        collect_rows(weather.approx_site_cell_counts(spark, data_dir))
    )
    assert actual.keys() == expected.keys()
    for key, (reading_count, *distinct_counts) in expected.items():
        assert actual[key][0] == reading_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_monthly_sketches_merge_into_overall_distinct_counts(spark, tmp_path):
    sketches = SiteSketches(spark, str(tmp_path))
    for day, sites in {
        "2016-10-01": [RIVERSIDE],
        "2016-11-01": [RIVERSIDE, SEASIDE],
    }.items():
        sketches.summarise(
            make_df(
                spark, schemas.WEATHER, [make_reading(day, site, 1.0) for site in sites]
            )
        )
    expected = [
        ("u", "2016-10", 1, 1, 1),
        ("u", "2016-11", 2, 2, 2),
        ("u", "all", 3, 2, 2),
    ]
    assert_rows_equal(sketches.estimates(), expected)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"select geohash[:2], wthr_date[:7], list(avg_tmpr_c) from {PLAUSIBLE_READINGS} group by all"
    expected = index_by_first_two_columns(run_duckdb_query(sql, data_dir))
    actual = index_by_first_two_columns(
        collect_rows(cells.approx_temperature_quantiles(spark, data_dir))
    )
    assert actual.keys() == expected.keys()
    for key, (count, *quantiles) in actual.items():
        values = np.array(expected[key][0])
        assert (count, quantiles[0], quantiles[-1]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles[1:]):
            assert (values < quantile).sum() <= (probability + 0.01) * count + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * count - 1


def test_estimates_cover_held_out_cells_and_hotel_cells_without_weather(spark, odd_dir):
    sql = f"""
        with means as {DAILY_MEANS}
        select geohash, wthr_date, mean_c as actual_c, true as finite
        from means where contains('{HOLDOUT_GEOHASH_CHARS}', geohash[4])
        union select geohash, wthr_date, null, true
        from (select geohash from {HOTELS_WITH_SOURCE_COORDINATES} except select geohash from means),
            (select distinct wthr_date from means)"""
    estimates = cells.estimate_uncovered_cells(spark, odd_dir)
    is_finite = (F.abs("predicted_c") < np.inf).alias("finite")
    assert_matches_sql(
        estimates.select(*estimates.columns[:3], is_finite), sql, odd_dir
    )


def test_estimates_outperform_global_mean_baseline(spark, medium_dir):
    sql = f"select avg(mean_c) from {DAILY_MEANS} where not contains('{HOLDOUT_GEOHASH_CHARS}', geohash[4])"
    [(global_mean,)] = run_duckdb_query(sql, medium_dir)
    estimates = to_pandas(cells.estimate_uncovered_cells(spark, medium_dir)).dropna()
    mae = (estimates.predicted_c - estimates.actual_c).abs().mean()
    assert mae <= 0.35 * (global_mean - estimates.actual_c).abs().mean()


def test_held_out_cells_do_not_leak_into_estimates(spark, small_dir):
    readings, hotels = load_tables(spark, small_dir, "weather", "hotels")
    perturbed = halve_temperatures_where(
        readings, geohash("lat", "lng").rlike(f"[{HOLDOUT_GEOHASH_CHARS}]$")
    )
    before, after = (
        models.estimate_temperatures(df, hotels, HOLDOUT_GEOHASH_CHARS)
        for df in (readings, perturbed)
    )
    assert_rows_equal(before.drop("actual_c"), collect_rows(after.drop("actual_c")))


def test_forecasts_cover_test_dates_with_three_consecutive_days_of_history(
    spark, odd_dir
):
    sql = f"""
        select geohash, wthr_date, mean_c as actual_c, lag(mean_c) over days as previous_c,
            true as finite
        from {DAILY_MEANS} window days as (partition by geohash order by dated)
        qualify wthr_date >= '2017' and lag(dated, 3) over days = dated - 3"""
    forecasts = cells.forecast_next_day_temperature(spark, odd_dir)
    is_finite = (F.abs("predicted_c") < np.inf).alias("finite")
    assert_matches_sql(
        forecasts.select(*forecasts.columns[:4], is_finite), sql, odd_dir
    )


def test_forecasts_outperform_persistence_baseline(spark, medium_dir):
    forecasts = to_pandas(cells.forecast_next_day_temperature(spark, medium_dir))
    mse = (
        forecasts[["predicted_c", "previous_c"]]
        .sub(forecasts.actual_c, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_c < mse.previous_c


def test_same_day_and_future_readings_do_not_leak_into_forecasts(spark, small_dir):
    readings = load(spark, small_dir, "weather")
    day = "2017-01-01"
    before, after = (
        models.forecast_next_day(df, day)
        .filter(F.col("wthr_date") == day)
        .drop("actual_c")
        for df in (
            readings,
            halve_temperatures_where(readings, F.col("wthr_date") >= day),
        )
    )
    expected = collect_rows(after)
    assert expected
    assert_rows_equal(before, expected)


def test_zones_use_nearest_centroid_and_sse_is_no_worse_than_quantile_bins(
    spark, data_dir
):
    sql = f"""
        select geohash, avg(mean_c) as mean_c, stddev_pop(mean_c) as sd_c
        from {DAILY_MEANS} group by geohash having count(*) >= 10"""
    result = cells.climate_zones(spark, data_dir)
    assert_matches_sql(result.select(result.columns[:3]), sql, data_dir)

    assignments = to_pandas(result).sort_values("mean_c")
    points = assignments[["mean_c", "sd_c"]].to_numpy()
    zones = (
        assignments[["zone", "centre_mean_c", "centre_sd_c"]]
        .drop_duplicates()
        .sort_values("zone")
    )
    assert zones.zone.tolist() == list(range(6))
    squared_distances = ((points[:, None] - zones.to_numpy()[:, 1:]) ** 2).sum(axis=2)
    assert squared_distances.argmin(axis=1).tolist() == assignments.zone.tolist()
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 6)
    )
    assert squared_distances.min(axis=1).sum() <= baseline_sse


def test_k_means_returns_all_distinct_points_when_fewer_than_k(spark):
    points = make_df(
        spark, "x double, y double", [(1.0, 1.0)] * 20 + [(1.0, 2.0), (1.0, 9.0)]
    )
    assert k_means(points, "x", "y", 6) == [(1.0, 1.0), (1.0, 2.0), (1.0, 9.0)]
