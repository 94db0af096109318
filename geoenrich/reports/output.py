"""Partition summaries and audits of the written enriched output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.dates import date_parts, partition_path, is_real_date
from geoenrich.functions.geohash import geohash
from geoenrich.operators.hotels import COORDINATE_COLUMNS
from geoenrich.session import small_tasks
from geoenrich.sources.storage import materialize

_AUDIT_ERROR_COLUMNS = (
    "misfiled_rows",
    "misplaced_hotels",
    "inconsistent_cells",
    "miscounted_cells",
)


def count_by_partition(enriched: DataFrame) -> DataFrame:
    """Count rows, distinct cells and rows with a hotel in each date partition."""
    daily_counts = enriched.groupBy("wthr_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("geohash").alias("cells"),
        F.count("id").alias("hotel_rows"),
    )
    return daily_counts.select(
        partition_path(date_parts()).alias("folder"), *daily_counts.columns[1:]
    )


def audit(output: DataFrame, located_hotels: DataFrame) -> DataFrame:
    """Count rows, cells and integrity errors per partition `folder`; a clean run has no errors.

    A row is misfiled if its date belongs in another partition. A hotel is misplaced if its
    coordinates are outside the row's cell. A cell is inconsistent if its rows have conflicting
    weather, or if a row without a hotel is not its only row; both indicate files from two runs in
    one partition. A cell is miscounted if its hotel row count differs from `located_hotels`, the
    table used to build the output, e.g. because a file is duplicated or missing.
    """
    weather_hash = F.xxhash64(*schemas.names(schemas.CELL_DAY))
    is_misplaced = F.isnotnull("id") & ~geohash(*COORDINATE_COLUMNS).eqNullSafe(
        F.col("geohash")
    )
    cell_stats = output.groupBy("folder", "wthr_date", "geohash").agg(
        F.count("*").alias("rows"),
        F.count("id").alias("hotels"),
        F.count_if(is_misplaced).alias("misplaced"),
        (F.min(weather_hash) != F.max(weather_hash)).alias("disagree"),
    )
    expected_counts = located_hotels.groupBy(
        geohash(*COORDINATE_COLUMNS).alias("geohash")
    ).agg(F.count("*").alias("listed"))
    cell_stats = cell_stats.join(expected_counts, "geohash", "left").fillna(
        {"listed": 0}
    )
    row_count = F.col("rows")
    in_correct_partition = is_real_date() & (
        F.col("folder") == partition_path(date_parts())
    )
    is_inconsistent = F.col("disagree") | (row_count > F.greatest("hotels", F.lit(1)))
    partition_stats = cell_stats.groupBy("folder").agg(
        F.sum(row_count).alias("row_count"),
        F.count("*").alias("cells"),
        F.sum(F.when(in_correct_partition, 0).otherwise(row_count)).alias(
            "misfiled_rows"
        ),
        F.sum("misplaced").alias("misplaced_hotels"),
        F.count_if(is_inconsistent).alias("inconsistent_cells"),
        F.count_if(F.col("hotels") != F.col("listed")).alias("miscounted_cells"),
    )
    # Use small tasks: with few hotels per cell, the aggregation has nearly one group per row.
    with small_tasks(output.sparkSession):
        return materialize(partition_stats, "audit")


def find_invalid_partitions(output: DataFrame, located_hotels: DataFrame) -> list[str]:
    """Return the sorted paths of the partitions that fail the `audit`."""
    invalid_partitions = audit(output, located_hotels).filter(
        F.greatest(*_AUDIT_ERROR_COLUMNS) > 0
    )
    return sorted(path for (path,) in invalid_partitions.select("folder").collect())
