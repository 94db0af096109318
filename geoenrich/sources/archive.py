"""The weather archive: Parquet files partitioned by archive date as year=YYYY/month=MM/day=DD."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.sources import storage
from geoenrich.sources.partitioned import PartitionedTable

_FILE_SCHEMA = f"{schemas.READING}, delivered_at timestamp_ntz"
_PARTITION_DIGITS = {"year": 4, "month": 2, "day": 2}
_RELATIVE_PATH_PATTERN = r".*/(year=.*)"

_log = logging.getLogger(__name__)


def format_partition_columns() -> dict[str, Column]:
    """Format the integer year, month and day columns as zero-padded partition values."""
    return {name: _zero_pad(name, digits) for name, digits in _PARTITION_DIGITS.items()}


def write_archive(weather: DataFrame, archive_path: str) -> None:
    """Write rows partitioned by year, month and day, overwriting only the affected partitions."""
    PartitionedTable(
        weather.sparkSession, archive_path, _FILE_SCHEMA, format_partition_columns()
    ).replace(weather)


def read_archive(
    spark: SparkSession, archive_path: str, year: int | None = None
) -> DataFrame:
    """Read the archive with its partition columns. If `year` is set, only that year is listed.

    Columns are cast to the declared types, and `delivered_at` is optional in the source files.
    """
    _require_archive(spark, archive_path)
    path = archive_path if year is None else f"{archive_path}/year={year:04d}"
    if not storage.exists(spark, path):
        _log.warning("no weather is filed under %s", path)
        return storage.create_empty_df(spark, schemas.WEATHER)
    return schemas.conform_to_schema(
        _read_archive_paths(spark, archive_path, path), schemas.WEATHER
    )


def read_new_files(
    spark: SparkSession, archive_path: str, known_files: DataFrame
) -> DataFrame:
    """Read the files not in `known_files`, adding each row's archive-relative path as `file`.

    Files are identified by path alone, so a new file with an old timestamp is still picked up.
    """
    _require_archive(spark, archive_path)
    schema = f"{schemas.WEATHER}, file string"
    relative_path = F.regexp_extract(
        "_metadata.file_path", _RELATIVE_PATH_PATTERN, 1
    ).alias("file")
    all_files = (
        spark.read.format("binaryFile").load(archive_path).select("path", relative_path)
    )
    new_paths = [
        row.path for row in all_files.join(known_files, "file", "left_anti").collect()
    ]
    if not new_paths:
        return storage.create_empty_df(spark, schema)
    # Merge schemas so that `delivered_at` is not dropped when only some files have it.
    df = _read_archive_paths(spark, archive_path, *new_paths, mergeSchema=True)
    return schemas.conform_to_schema(df.withColumn("file", relative_path), schema)


def _require_archive(spark: SparkSession, archive_path: str) -> None:
    if not storage.exists(spark, archive_path):
        raise FileNotFoundError(f"there is no weather archive at {archive_path}")


def _read_archive_paths(
    spark: SparkSession, archive_path: str, *paths: str, **options: bool
) -> DataFrame:
    df = spark.read.option("basePath", archive_path).parquet(*paths, **options)
    if missing := set(schemas.names(schemas.READING)) - set(df.columns):
        raise ValueError(
            f"the weather at {archive_path} lacks {', '.join(sorted(missing))}"
        )
    return df


def _zero_pad(column: str, digits: int) -> Column:
    text = F.col(column).cast("string")
    in_range = F.col(column).between(0, 10**digits - 1)
    return F.when(in_range, F.lpad(text, digits, "0")).otherwise(text)
