"""Tests for raw file ingestion and the stored tables that the jobs maintain."""

import gzip
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.operators import sieve
from geoenrich.sources import storage
from geoenrich.sources.archive import write_archive, read_archive, read_new_files
from geoenrich.sources.hotel_csv import land_by_header, land_hotels
from geoenrich.sources.partitioned import PartitionedTable
from tests.building import (
    RIVERSIDE,
    list_data_files,
    date_partition_path,
    make_df,
    simulate_interrupted_overwrite,
    make_reading,
    write_table,
)
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.doubles import stopped_in

HEADER = "Id,Name,Address,City,Country,Latitude,Longitude"
COUNTS_SCHEMA = "wthr_date string, site string, total bigint"
FIRST, SECOND = "2016-01-01", "2016-01-02"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable.by_date(spark, str(tmp_path / "counts"), COUNTS_SCHEMA)
    table.replace(
        make_df(
            spark, COUNTS_SCHEMA, [(FIRST, "a", 1), (SECOND, "a", 2), (SECOND, None, 3)]
        )
    )
    return table


def add_up(stored, changes):
    combined_df = stored.unionByName(changes)
    return combined_df.groupBy("wthr_date", "site").agg(F.sum("total").alias("total"))


def test_ingestion_stages_valid_hotels_and_quarantines_malformed_lines(spark, tmp_path):
    csv_dir, staging_dir, rejects_dir = (
        tmp_path / name for name in ("csv", "staged", "rejects")
    )
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        f'{HEADER}\r\n1,"Inn, Old",,B,C,NA,2\r\nx,Lost\r\n{HEADER}\r\n'
    )
    with gzip.open(csv_dir / "b.csv.gz", "wt") as gzip_file:
        gzip_file.write(f'{HEADER}\n"+2",Short\n{2**63},Big\n')
    for _ in range(2):
        staged_df = land_hotels(spark, str(csv_dir), str(staging_dir), str(rejects_dir))
    assert_rows_equal(
        staged_df,
        [(1, "Inn, Old", None, "B", "C", "NA", "2"), (2, "Short", *[None] * 5)],
    )
    rejected_df = spark.read.parquet(str(rejects_dir)).select(
        F.substring_index("file", "/", -1), "line"
    )
    assert_rows_equal(rejected_df, [("a.csv", "x,Lost"), ("b.csv.gz", f"{2**63},Big")])


def test_line_with_many_extra_fields_is_ingested_as_one_hotel(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        f'\ufeff{HEADER}\n1,"A,",B,C,D,1,2{"," * 21_000}\n'
    )
    for ingest in (land_hotels, land_by_header):
        staged_df = ingest(
            spark, *(str(tmp_path / name) for name in ("csv", "staged", "rejects"))
        )
        assert_rows_equal(staged_df, [(1, "A,", "B", "C", "D", "1", "2")])


@pytest.mark.parametrize(
    ("header", "complaint"),
    [(HEADER[:-10], "a.csv lacks longitude"), (f"{HEADER},ID", "twice")],
)
def test_ingestion_rejects_file_with_invalid_header(spark, tmp_path, header, complaint):
    (tmp_path / "a.csv").write_text(f"{header}\n1,A,B,C,D,1,2\n")
    with pytest.raises(ValueError, match=complaint):
        land_by_header(
            spark, str(tmp_path), str(tmp_path / "staged"), str(tmp_path / "rejects")
        )


def test_read_archive_prunes_partitions_by_year(spark, tmp_path):
    rows = [make_reading(day, RIVERSIDE, 1.0) for day in ("2016-01-05", "2017-01-05")]
    write_archive(make_df(spark, schemas.WEATHER, rows), str(tmp_path))
    # Deliberately corrupted for the test.
    (date_partition_path(tmp_path, "2017-01-05") / "broken.parquet").write_text(
        "not Parquet"
    )
    assert list_data_files(date_partition_path(tmp_path, "2016-01-05"))
    assert_rows_equal(read_archive(spark, str(tmp_path), 2016), rows[:1])
    assert_rows_equal(read_archive(spark, str(tmp_path), 2015), [])


def test_new_files_are_detected_by_path_not_modification_time(spark, tmp_path):
    for day in (FIRST, SECOND):
        row = make_reading(day, RIVERSIDE, 1.0)[:5]
        file = write_table(
            date_partition_path(tmp_path, day) / "part.parquet", schemas.READING, [row]
        )
    os.utime(file, (0, 0))
    processed_files_df = make_df(
        spark, "file string", [("year=2016/month=01/day=01/part.parquet",)]
    )
    result_df = read_new_files(spark, str(tmp_path), processed_files_df).select(
        "wthr_date", "day", "file"
    )
    assert_rows_equal(
        result_df, [(SECOND, 2, "year=2016/month=01/day=02/part.parquet")]
    )


def test_read_archive_casts_strings_and_allows_missing_delivery_times(spark, tmp_path):
    schema = schemas.READING.replace("lat double", "lat string")
    rows = [(FIRST, lat, 19.0, 50.0, 10.0) for lat in ("47.5", "NA")]
    write_table(date_partition_path(tmp_path, FIRST) / "part.parquet", schema, rows)
    expected = [
        (FIRST, lat, 19.0, 50.0, 10.0, 2016, 1, 1, None) for lat in (47.5, None)
    ]
    assert_rows_equal(read_archive(spark, str(tmp_path)), expected)


def test_read_archive_rejects_missing_path_or_incompatible_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path / "nowhere"))
    write_table(
        date_partition_path(tmp_path, FIRST) / "part.parquet", COUNTS_SCHEMA, []
    )
    with pytest.raises(ValueError, match="lacks avg_tmpr_c"):
        read_archive(spark, str(tmp_path))


def test_replace_overwrites_only_affected_partitions(spark, table):
    untouched_files = list_data_files(date_partition_path(table.path, FIRST))
    table.replace(make_df(spark, COUNTS_SCHEMA, [(SECOND, "b", 9)]))
    table.replace(make_df(spark, COUNTS_SCHEMA, []))
    assert_rows_equal(table.read(), [(FIRST, "a", 1), (SECOND, "b", 9)])
    assert list_data_files(date_partition_path(table.path, FIRST)) == untouched_files


def test_append_new_skips_existing_and_duplicate_rows(spark, table):
    batch_df = make_df(
        spark, COUNTS_SCHEMA, [(SECOND, None, 3), *[(SECOND, None, 4)] * 2]
    )
    table.append_new(batch_df)
    partition_paths = table.folders_of(batch_df)
    assert partition_paths == ["year=2016/month=01/day=02"]
    assert_rows_equal(
        table.read(partition_paths),
        [(SECOND, "a", 2), (SECOND, None, 3), (SECOND, None, 4)],
    )


def test_leftover_task_output_from_killed_append_creates_no_duplicates(spark, table):
    row = (FIRST, "b", 5)
    task_output_dir = date_partition_path(
        f"{table.path}/_temporary/0/task_1_0000_m_000000", FIRST
    )
    write_table(task_output_dir / "part.parquet", COUNTS_SCHEMA, [row])
    table.append_new(make_df(spark, COUNTS_SCHEMA, [row]))
    assert_rows_equal(table.read(["year=2016/month=01/day=01"]), [(FIRST, "a", 1), row])


def test_late_rows_exceeding_bloom_filter_capacity_are_appended_in_chunks(spark, table):
    existing_rows = collect_rows(table.read())
    new_rows = [(FIRST, "b", 1), (SECOND, "b", 1), ("2016-01-03", "b", 1)]
    batch_df = make_df(spark, COUNTS_SCHEMA, existing_rows + new_rows)
    with mock.patch.object(sieve, "CAPACITY", 2):
        assert len(list(table.portions(batch_df, table.columns))) == 2
        table.append_new(batch_df)
    assert_rows_equal(table.read(), existing_rows + new_rows)


def test_bloom_filter_flags_all_matches_with_few_false_positives(
    spark, as_if_large, table
):
    stored_df = spark.range(20_000).selectExpr(
        f"'{FIRST}' wthr_date", "'a' site", "id total"
    )
    table.replace(stored_df)
    ((_, flagged_df),) = table.portions(stored_df.filter("total < 400"), table.columns)
    assert "SortMergeJoin" not in get_physical_plan(flagged_df)
    candidates = {
        total for (total,) in flagged_df.filter("suspect").select("total").collect()
    }
    assert candidates >= set(range(400)) and len(candidates) < 600


def test_partially_deleted_staging_data_is_not_republished(spark, table):
    original_transient_folder = storage.transient_folder

    @contextmanager
    def fail_during_cleanup(session, parent, label):
        with original_transient_folder(session, parent, label) as path:
            yield path
            if list_data_files(path):
                simulate_interrupted_overwrite(path)
                write_table(
                    Path(path, "rows", "rest.parquet"),
                    COUNTS_SCHEMA,
                    [(SECOND, "a", 12)],
                )
                Path(path, "published").unlink()
                raise RuntimeError("stopped on purpose")

    changes_df = make_df(spark, COUNTS_SCHEMA, [(SECOND, "a", 10)])
    with mock.patch.object(
        storage, "transient_folder", fail_during_cleanup
    ), pytest.raises(RuntimeError):
        table.merge(changes_df, add_up, change_id="late")
    table.merge(changes_df, add_up, change_id="late")
    assert_rows_equal(
        table.read(), [(FIRST, "a", 1), (SECOND, "a", 12), (SECOND, None, 3)]
    )


def test_merge_recovers_from_interrupted_overwrite_and_is_idempotent(spark, table):
    changes_df = make_df(spark, COUNTS_SCHEMA, [(SECOND, "a", 10)])
    partition_path = date_partition_path(table.path, SECOND)
    with stopped_in(
        PartitionedTable,
        "replace",
        lambda: simulate_interrupted_overwrite(partition_path),
    ):
        table.merge(changes_df, add_up, change_id="late")
    for _ in range(2):
        table.merge(changes_df, add_up, change_id="late")
    assert_rows_equal(
        table.read(), [(FIRST, "a", 1), (SECOND, "a", 12), (SECOND, None, 3)]
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "foreign").touch()
    with mock.patch.object(
        spark.conf, "get", {storage.CHECKPOINT_SETTING: str(tmp_path)}.get
    ):
        with storage.own_scratch(spark):
            storage.materialize(spark.range(3), "outer")
            outer_files = list_data_files(tmp_path)
            with storage.own_scratch(spark):
                assert storage.materialize(spark.range(3), "inner").count() == 3
            assert outer_files and list_data_files(tmp_path) == outer_files
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "foreign")]


def test_cluster_requires_checkpoint_dir():
    session = mock.Mock(**{"conf.get.return_value": None})
    session.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.new_scratch_path(session, "numbers")


def test_date_partitioned_tables_use_zstd_compression(spark, tmp_path):
    readings_df = make_df(
        spark, schemas.READING, [make_reading("2016-01-01", RIVERSIDE, 1.0)[:5]]
    )
    table = PartitionedTable.by_date(spark, str(tmp_path), schemas.READING)
    table.replace(readings_df)
    (file,) = list_data_files(tmp_path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert_rows_equal(table.read(), collect_rows(readings_df))
