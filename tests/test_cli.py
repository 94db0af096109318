"""Tests for the CLI and its settings. All accounts and keys are fake."""

import os
from contextlib import nullcontext

import pytest

from geoenrich import cli, schemas
from geoenrich.plans.catalog import QUERIES
from geoenrich.settings import ENV_PREFIX, Settings
from geoenrich.sources.archive import write_archive
from tests.building import (
    OFFSHORE,
    RIVERSIDE,
    SEASIDE,
    answer,
    list_data_files,
    date_partition_path,
    make_df,
    hotel,
    make_reading,
    response,
    make_revision,
    write_table,
)
from tests.comparing import assert_rows_equal

AUTUMN, WINTER = "2016-10-01", "2017-01-05"
LOCATIONS = {
    "HOTELS": "wasbs://raw@source.blob.example/hotels",
    "WEATHER": "wasbs://raw@source.blob.example/weather",
    "OUTPUT": "abfss://enriched@target.dfs.example/",
    "WORK": "hdfs:///work",
}
HOTELS_CSV = """Id,Name,Address,City,Country,Latitude,Longitude
1,Inn,Quay 1,Oldport,Norland,47.4979,19.0402
2,Inn,Pier 2,Oldport,Norland,NA,
3,Inn,Quay 3,Oldport,Norland,"47,5",19.04 E
end of list
"""


def settings(**values: str) -> Settings:
    return Settings.from_environment(
        {ENV_PREFIX + name: value for name, value in values.items()}
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses a small test deployment and the shared Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda name, config: nullcontext(spark))
    for name in ("GEOCODER_URL", "GEOCODER_KEY", "REPAIR"):
        monkeypatch.delenv(ENV_PREFIX + name, raising=False)
    for name in ("hotels", "weather", "output", "work", "responses", "gazetteer"):
        monkeypatch.setenv(ENV_PREFIX + name.upper(), str(tmp_path / name))
    (tmp_path / "hotels").mkdir()
    (tmp_path / "hotels" / "list.csv").write_text(HOTELS_CSV)
    rows = [
        make_reading(AUTUMN, RIVERSIDE, 1.0),
        make_reading(AUTUMN, RIVERSIDE, -9999.0),
    ]
    rows += [make_reading(AUTUMN, OFFSHORE, 2.0), make_reading(WINTER, SEASIDE, 3.0)]
    write_archive(make_df(spark, schemas.WEATHER, rows), str(tmp_path / "weather"))
    write_table(
        tmp_path / "responses",
        schemas.RESPONSE,
        [response(1, "Pier 2", answer(SEASIDE))],
    )
    write_table(
        tmp_path / "gazetteer", schemas.TOWN, [(1, "Norland", "Oldport", *OFFSHORE, 9)]
    )
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def output(spark, tmp_path):
    return lambda: spark.read.parquet(f"{tmp_path}/output").select(
        "wthr_date", "avg_tmpr_c", "id"
    )


def test_enrich_revise_and_audit_end_to_end(run, output, tmp_path, capsys, caplog):
    with pytest.raises(SystemExit, match="no output"):
        run("audit")
    with pytest.raises(SystemExit, match="located_hotels"):
        run("days", AUTUMN)
    run("enrich", 2016)
    assert_rows_equal(output(), [(AUTUMN, -4999.0, 1), (AUTUMN, 2.0, 3)])
    assert "1 unusable rows were set aside" in caplog.text
    revisions = [make_revision(1, WINTER, hotel(3, RIVERSIDE))]
    run(
        "revise", write_table(tmp_path / "revisions", schemas.HOTEL_REVISION, revisions)
    )
    assert_rows_equal(
        output(), [(AUTUMN, -4999.0, 1), (AUTUMN, -4999.0, 3), (AUTUMN, 2.0, None)]
    )
    run("audit")
    assert "sound" in capsys.readouterr().out


@pytest.mark.parametrize("years", [(2016, 2017), (2017, 2016, 2016)])
def test_late_readings_in_next_year_partition_count_once_in_any_run_order(
    run, output, tmp_path, years
):
    late_readings = [
        make_reading(AUTUMN, OFFSHORE, 4.0)[:5],
        make_reading("2016-12-31", SEASIDE, 9.0)[:5],
    ]
    late_file = date_partition_path(tmp_path / "weather", WINTER) / "late.parquet"
    write_table(late_file, schemas.READING, late_readings)
    for year in years:
        run("enrich", year)
    expected = [
        (AUTUMN, -4999.0, 1),
        (AUTUMN, 3.0, 3),
        ("2016-12-31", 9.0, 2),
        (WINTER, 3.0, 2),
    ]
    assert_rows_equal(output(), expected)


def test_resolves_columns_by_name_and_preserves_extra_columns(spark, run, tmp_path):
    header = "Stars,ID,Name,Country,City,Address,Longitude,Latitude,Year"
    (tmp_path / "hotels" / "other.csv").write_text(
        f"{header}\n4,9,Spa,N,O,Q,19.04,47.5,07"
    )
    run("enrich", 2016)
    revisions = [make_revision(1, WINTER, hotel(3, RIVERSIDE))]
    run(
        "revise", write_table(tmp_path / "revisions", schemas.HOTEL_REVISION, revisions)
    )
    output_df = spark.read.parquet(f"{tmp_path}/output").filter("geohash = 'u2mw'")
    assert_rows_equal(
        output_df.select("id", "address", "stars", "hotel_year"),
        [(1, "Quay 1", None, None), (3, "Quay 1", None, None), (9, "Q", "4", "07")],
    )


@pytest.mark.parametrize(
    "command", [["backfill"], ["catch-up"], ["days", AUTUMN, WINTER]]
)
def test_processes_all_years_with_repair_enabled(run, output, monkeypatch, command):
    monkeypatch.setenv(f"{ENV_PREFIX}REPAIR", "true")
    run("load-hotels")
    run(*command)
    expected = [
        (AUTUMN, 1.0, 1),
        (AUTUMN, 1.0, 3),
        (AUTUMN, 2.0, None),
        (WINTER, 3.0, 2),
    ]
    assert_rows_equal(output(), expected)


def test_catch_up_processes_each_file_once_regardless_of_timestamps(
    run, output, tmp_path, capsys
):
    run("load-hotels")
    run("catch-up", "--before", WINTER)
    run("catch-up")
    # Deliberately corrupt the processed files to verify that they are not read again.
    for processed_file in list_data_files(tmp_path / "weather"):
        processed_file.write_text("not Parquet")
    same_ts_row = make_reading(WINTER, SEASIDE, 5.0)
    older_ts_row = make_reading(AUTUMN, OFFSHORE, 4.0, AUTUMN)
    late_file = date_partition_path(tmp_path / "weather", WINTER) / "late file.parquet"
    rows = [(*row[:5], row[-1]) for row in (same_ts_row, older_ts_row)]
    os.utime(
        write_table(late_file, f"{schemas.READING}, delivered_at timestamp_ntz", rows),
        (0, 0),
    )
    run("catch-up")
    run("catch-up")
    assert capsys.readouterr().out.split()[2::3] == ["1", "1", "2", "0"]
    assert_rows_equal(
        output(), [(AUTUMN, -4999.0, 1), (AUTUMN, 3.0, 3), (WINTER, 4.0, 2)]
    )


def test_merge_sketch_and_compact_commands_maintain_work_tables(
    spark, run, tmp_path, capsys
):
    run("load-hotels")
    revisions = [make_revision(1, WINTER, hotel(4, SEASIDE))]
    run(
        "merge-hotels",
        write_table(tmp_path / "revisions", schemas.HOTEL_REVISION, revisions),
    )
    run("merge-readings", tmp_path / "weather")
    run("sketch-sites")
    run("compact", "--table", tmp_path / "work" / "current_readings")
    assert capsys.readouterr().out == "folders rewritten: 0\n"
    for table, expected_count in (
        ("hotel_list/00000002", 4),
        ("current_readings", 3),
        ("site_sketches", 3),
    ):
        assert spark.read.parquet(f"{tmp_path}/work/{table}").count() == expected_count


def test_stream_enriches_inbox_files(run, output, tmp_path):
    write_table(
        tmp_path / "inbox" / "a.parquet",
        schemas.WEATHER,
        [make_reading(WINTER, SEASIDE, 5.0)],
    )
    run("load-hotels")
    run("stream", tmp_path / "inbox")
    assert_rows_equal(output(), [(WINTER, 5.0, 2)])


@pytest.mark.parametrize(
    ("name", "schema", "row", "stored"),
    [
        ("daily_cells", schemas.WEATHER, make_reading(WINTER, SEASIDE, 5.0), 1),
        (
            "clean_hotels",
            schemas.HOTEL_REVISION,
            make_revision(1, WINTER, hotel(3, ("", ""))),
            1,
        ),
        ("geocoder_health", schemas.RESPONSE, response(1, "Pier 2", None, None), 4),
    ],
)
def test_stream_writes_to_selected_work_table(
    spark, run, tmp_path, name, schema, row, stored
):
    write_table(tmp_path / "inbox" / "a.parquet", schema, [row, row])
    run("stream", tmp_path / "inbox", "--keep", name)
    table = f"{name}/base/*" if name == "clean_hotels" else name
    assert spark.read.parquet(f"{tmp_path}/work/{table}").count() == stored


def test_lists_and_runs_queries(spark, run, small_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run("query", "hotels_bad_coordinates", small_dir, "--to", tmp_path / "result")
    assert "latitude_state" in spark.read.parquet(f"{tmp_path}/result").columns


@pytest.mark.parametrize(
    "line",
    [
        "",
        "enrich 20166",
        "days 2016-11-31",
        "backfill --steps 0",
        "catch-up --before noon",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(line.split())


def test_storage_keys_are_set_per_account_and_hidden_from_repr():
    config = settings(**LOCATIONS, INPUT_KEY="made-up-in", OUTPUT_KEY="made-up-out")
    assert config.storage_config() == {
        "spark.hadoop.fs.azure.account.key.source.blob.example": "made-up-in",
        "spark.hadoop.fs.azure.account.key.target.dfs.example": "made-up-out",
    }
    assert "made-up" not in repr(config)


def test_geocoder_is_configured_from_environment():
    geocoder_env = {
        "GEOCODER_URL": "https://geocoder.invalid",
        "GEOCODER_KEY": "made-up",
    }
    assert settings(**LOCATIONS).provider is None
    assert (
        settings(
            **LOCATIONS, **geocoder_env, GEOCODER_RATE="15"
        ).provider.requests_per_second
        == 15
    )


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"WORK": ""}, "WORK"),
        ({"REPAIR": "1"}, "true or false"),
        ({"GEOCODER_KEY": "x"}, "both"),
    ],
)
def test_rejects_missing_or_invalid_settings(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        settings(**LOCATIONS | values)
