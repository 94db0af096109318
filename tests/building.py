"""Helpers for building small test tables. All names, addresses and keys in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from geoenrich import schemas

# Points in the geohash cells u2mw, u4pr and s000.
RIVERSIDE = (47.4979, 19.0402)
SEASIDE = (57.64911, 10.40744)
OFFSHORE = (0.1, 0.1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in schemas.get_column_types(schema).items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files. File names are unique per write, so equal sets mean nothing was rewritten."""
    return set(Path(directory).rglob("*.parquet"))


def simulate_interrupted_overwrite(directory: Path | str) -> None:
    """Delete a test directory's data files to simulate a job that failed mid-overwrite."""
    for file in list_data_files(directory):
        file.unlink()


def date_partition_path(table_path: Path | str, day: str) -> Path:
    return Path(table_path, date.fromisoformat(day).strftime("year=%Y/month=%m/day=%d"))


def date_range(start_date: str, count: int) -> list[str]:
    return [
        str(date.fromisoformat(start_date) + timedelta(days)) for days in range(count)
    ]


def make_reading(
    day: str, point: tuple, celsius: float | None, delivered_at: str | None = None
) -> tuple:
    """Build a weather row partitioned by the day before delivery, which defaults to the next morning."""
    arrival_time = datetime.fromisoformat(delivered_at or day) + timedelta(
        hours=0 if delivered_at else 30
    )
    partition_date = arrival_time - timedelta(days=1)
    fahrenheit = None if celsius is None else celsius * 1.8 + 32
    return (
        day,
        *point,
        fahrenheit,
        celsius,
        partition_date.year,
        partition_date.month,
        partition_date.day,
        arrival_time,
    )


def hotel(
    hotel_id: int, point: tuple, address: str | None = "Quay 1", name: str = "Inn"
) -> tuple:
    latitude, longitude = (None if coord is None else str(coord) for coord in point)
    return (hotel_id, name, address, "Oldport", "Norland", latitude, longitude)


def make_revision(revision: int, revised_at: str, hotel_row: tuple) -> tuple:
    return (*hotel_row, revision, datetime.fromisoformat(revised_at))


def answer(*points: tuple) -> str:
    """Build a geocoder JSON response body with one result per point."""
    return json.dumps(
        {"results": [{"geometry": {"lat": lat, "lng": lng}} for lat, lng in points]}
    )


def response(
    response_id: int,
    street: str,
    body: str | None,
    status: int | None = 200,
    timestamp: str = "2016-10-01",
) -> tuple:
    """Build a geocoder response log row for a `hotel` with the given street address."""
    return (
        response_id,
        f"{street}, Oldport, Norland",
        datetime.fromisoformat(timestamp),
        status,
        body,
    )
