"""Tests for the jobs that maintain the hotel and weather readings tables."""

import math
from datetime import datetime

import pyarrow.parquet as pq

from geoenrich import schemas
from geoenrich.jobs import compaction
from geoenrich.jobs.current_readings import CurrentReadingsTable
from geoenrich.jobs.hotel_table import HotelTable
from geoenrich.jobs.quarantine import split_weather
from geoenrich.sources import storage
from geoenrich.sources.partitioned import PartitionedTable
from geoenrich.sources.tables import load
from tests.building import (
    RIVERSIDE,
    SEASIDE,
    list_data_files,
    date_partition_path,
    date_range,
    make_df,
    hotel,
    simulate_interrupted_overwrite,
    make_reading,
    make_revision,
    write_table,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.doubles import stopped_in

FIRST, SECOND, THIRD = date_range("2016-01-01", 3)


def test_hotel_merge_ignores_stale_and_duplicate_revisions(spark, tmp_path):
    initial_rows = [hotel(1, RIVERSIDE), hotel(1, SEASIDE), *[hotel(2, SEASIDE)] * 2]
    latest_revisions = [
        make_revision(1, SECOND, hotel(1, (None, "NA"))),
        make_revision(2, FIRST, hotel(3, SEASIDE)),
    ]
    stale_revision = make_revision(3, FIRST, hotel(1, SEASIDE))
    table = HotelTable(spark, str(tmp_path))
    table.load(make_df(spark, schemas.HOTEL, initial_rows))
    with stopped_in(storage, "mark"):
        table.merge(make_df(spark, schemas.HOTEL_REVISION, latest_revisions))
    assert_rows_equal(table.read(), [(*row, None, None) for row in initial_rows])

    table.merge(make_df(spark, schemas.HOTEL_REVISION, latest_revisions))
    merged_files = list_data_files(tmp_path)
    table.merge(
        make_df(spark, schemas.HOTEL_REVISION, [stale_revision, *latest_revisions])
    )
    assert list_data_files(tmp_path) == merged_files
    assert_rows_equal(
        table.read(),
        [*latest_revisions, *((*row, None, None) for row in initial_rows[2:])],
    )


def test_readings_merge_counts_delivery_once_after_replay_or_interruption(
    spark, tmp_path
):
    initial_rows = [
        make_reading(FIRST, SEASIDE, 1.0, THIRD),
        make_reading(SECOND, SEASIDE, 9.0, THIRD),
    ]
    redelivered_rows = [
        make_reading(SECOND, SEASIDE, celsius, "2016-02-01")
        for celsius in (None, 2.0, math.nan)
    ]
    table = CurrentReadingsTable(spark, str(tmp_path))
    table.merge(make_df(spark, schemas.WEATHER, initial_rows))
    untouched_files = list_data_files(date_partition_path(tmp_path, FIRST))
    with stopped_in(PartitionedTable, "replace"):
        table.merge(make_df(spark, schemas.WEATHER, redelivered_rows))

    table.merge(make_df(spark, schemas.WEATHER, [*redelivered_rows, initial_rows[1]]))
    assert list_data_files(date_partition_path(tmp_path, FIRST)) == untouched_files
    assert_rows_equal(
        table.read().select("wthr_date", "avg_tmpr_c", "delivered_at", "deliveries"),
        [
            (FIRST, 1.0, datetime(2016, 1, 3), 1),
            (SECOND, math.nan, datetime(2016, 2, 1), 2),
        ],
    )


def test_quarantine_split_preserves_all_input_rows(spark, odd_dir, tmp_path):
    weather_df = load(spark, odd_dir, "weather")
    accepted_df, quarantined_df = split_weather(weather_df, str(tmp_path))
    assert_rows_equal(
        accepted_df.unionByName(quarantined_df.drop("reason")), collect_rows(weather_df)
    )
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()


def test_readings_merge_preserves_other_sites_in_same_partition(spark, tmp_path):
    table = CurrentReadingsTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            schemas.WEATHER,
            [make_reading(FIRST, (k, 1), 1.0) for k in range(50)],
        )
    )
    table.merge(
        make_df(spark, schemas.WEATHER, [make_reading(FIRST, (-0.0, 1), 2.0, THIRD)])
    )
    expected = [(0.0, 2.0, 2), *((float(lat), 1.0, 1) for lat in range(1, 50))]
    assert_rows_equal(table.read().select("lat", "avg_tmpr_c", "deliveries"), expected)


def test_compaction_rewrites_only_fragmented_partitions_and_is_resumable(
    spark, as_if_large, tmp_path
):
    row_counts_by_day = {FIRST: [1, 1, 18, 1, 0], SECOND: [30, 1], THIRD: [2, 2]}
    for day, row_counts in row_counts_by_day.items():
        for i, num_rows in enumerate(row_counts):
            file = date_partition_path(tmp_path, day) / f"part {i}.parquet"
            write_table(file, "note string, count double", [("", math.nan)] * num_rows)
    original_rows = collect_rows(spark.read.parquet(str(tmp_path)))
    untouched_files = list_data_files(date_partition_path(tmp_path, SECOND))
    with stopped_in(
        compaction,
        "_publish",
        lambda: simulate_interrupted_overwrite(date_partition_path(tmp_path, FIRST)),
    ):
        compaction.compact(spark, str(tmp_path), target_rows=10)

    compaction.compact(spark, str(tmp_path), target_rows=10)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), original_rows)
    assert list_data_files(date_partition_path(tmp_path, SECOND)) == untouched_files
    for day, row_counts in (FIRST, [7, 7, 7]), (THIRD, [4]):
        files = list_data_files(date_partition_path(tmp_path, day))
        assert [pq.read_metadata(file).num_rows for file in files] == row_counts
    all_files = list_data_files(tmp_path)
    assert compaction.compact(spark, str(tmp_path), target_rows=10) == 0
    assert list_data_files(tmp_path) == all_files


def test_compaction_writes_at_most_one_full_file_per_task(spark, tmp_path):
    for day in date_range(FIRST, 12):
        for name in ("a", "b"):
            write_table(
                date_partition_path(tmp_path, day) / f"{name}.parquet",
                "id int",
                [(1,)] * 5,
            )
    assert compaction.compact(spark, str(tmp_path), target_rows=10) == 12
    task_ids = [file.name.split("-")[1] for file in list_data_files(tmp_path)]
    assert len(task_ids) == len(set(task_ids)) == 12
