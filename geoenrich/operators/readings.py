"""Validate weather readings and aggregate them by date and cell.

Every aggregate here has a fixed-size buffer and is combined on the map side, so even a site with
a third of all readings adds only one row per day to each task's shuffle output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.columns import built_once, first_matching_label
from geoenrich.functions.coordinates import is_finite
from geoenrich.functions.dates import is_date_in, is_real_date
from geoenrich.functions.geohash import cell_code, cell_name
from geoenrich.functions.temperatures import is_plausible
from geoenrich.session import small_tasks
from geoenrich.sources.storage import materialize

TEMPERATURE_COLUMNS = ("avg_tmpr_f", "avg_tmpr_c")


@built_once
def reject_reason() -> Column:
    """Return the reason a reading cannot be assigned a date and cell, or null if it is valid."""
    return first_matching_label(
        {
            "no_date": F.isnull("wthr_date"),
            "bad_date": ~is_real_date(),
            "no_coordinate": F.isnull("lat") | F.isnull("lng"),
            "not_finite": ~has_finite_coordinates(),
        }
    )


def has_finite_coordinates() -> Column:
    """Return whether both of a reading's coordinates are finite."""
    return is_finite("lat") & is_finite("lng")


def collect_distinct_dates(df: DataFrame) -> list[str]:
    """Collect the sorted distinct `wthr_date` values. Dates must be valid to bound the result."""
    return sorted(date for (date,) in df.select("wthr_date").distinct().collect())


def filter_located_readings(weather: DataFrame) -> DataFrame:
    """Keep readings with finite coordinates and add their `cell` code. Dates are not checked."""
    return weather.filter(has_finite_coordinates()).withColumn(
        "cell", cell_code("lat", "lng")
    )


def filter_valid_readings(weather: DataFrame) -> DataFrame:
    """Keep readings with finite coordinates and a valid date, and add their `cell` code."""
    return filter_located_readings(weather).filter(is_real_date())


def filter_plausible_readings(weather: DataFrame) -> DataFrame:
    """Keep valid readings with a plausible Celsius temperature."""
    return filter_valid_readings(weather.filter(is_plausible()))


def aggregate_by_date(
    readings: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Compute the `readings` count and `aggregates` per valid `wthr_date` and `keys`.

    Validating every reading's date doubles the cost of the pass, so dates are validated per group.
    Referencing the count in the filter prevents predicate pushdown below the aggregation.
    """
    groups = readings.groupBy("wthr_date", *keys).agg(
        F.count("*").alias("readings"), *aggregates
    )
    return groups.filter(is_real_date() | (F.col("readings") == 0))


def daily_means(
    weather: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("cell",)
) -> DataFrame:
    """Compute the count of plausible `readings` and their `mean_c` per `wthr_date` and `cell`.

    `extra_aggs` adds more aggregates, and `by` replaces `cell` with other grouping columns.
    """
    readings = filter_located_readings(weather.filter(is_plausible()))
    return aggregate_by_date(
        readings, list(by), F.avg("avg_tmpr_c").alias("mean_c"), *extra_aggs
    )


def daily_cells(weather: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid readings to one row per date and geohash.

    Each row has the `readings` count, both mean temperatures and a representative site.
    Temperatures are averaged without validation: nulls are ignored and NaN propagates.
    `extra_aggs` adds more aggregates. The input may be a streaming DataFrame.
    """
    readings = filter_located_readings(weather)
    return _with_geohash(
        aggregate_by_date(
            readings,
            ["cell"],
            *_mean_aggregates(),
            *_representative_site_aggregates(),
            *extra_aggs,
        )
    )


def as_delivered(reason: Column) -> Column:
    """Return a struct of a weather row's raw values and its reject `reason`."""
    return F.struct(*schemas.names(schemas.WEATHER), reason.alias("reason"))


def aggregate_cells_with_rejects(
    weather: DataFrame, expected_year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `compute_partial_aggregates` result and the rejected readings in a single pass.

    Rejects keep their raw values, even if `weather` has been repaired, along with their `reason`
    and the count of identical `readings`. Dates in `expected_year` take a fast path that skips
    parsing, which affects only performance.
    """
    has_valid_date = is_date_in(expected_year) | is_real_date()
    is_repaired = "as_delivered" in weather.columns
    raw_record = F.col("as_delivered") if is_repaired else as_delivered(reject_reason())
    groups = (
        weather.withColumn("cell", F.when(has_valid_date, cell_code("lat", "lng")))
        .groupBy(
            "wthr_date", "cell", F.when(F.isnull("cell"), raw_record).alias("reject")
        )
        .agg(
            F.count("*").alias("readings"),
            *_mean_aggregates(),
            *_representative_site_aggregates(),
            *_count_aggregates(),
        )
    )
    materialized = materialize_daily_cells(_with_geohash(groups))
    return (
        materialized.filter(F.isnotnull("geohash")).drop("reject"),
        materialized.filter(F.isnull("geohash")).select("reject.*", "readings"),
    )


def compute_partial_aggregates(weather: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `daily_cells` for a subset of readings, with the non-null count for each mean."""
    return daily_cells(weather, *_count_aggregates(), *extra_aggs)


def merge_partial_aggregates(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge `compute_partial_aggregates` results by date and geohash, adding `extra_aggs`."""

    def weighted_mean(column: str) -> Column:
        count = F.col(f"{column}_count")
        return F.try_divide(F.sum(F.col(column) * count), F.sum(count)).alias(column)

    count_columns = ("readings", *(f"{column}_count" for column in TEMPERATURE_COLUMNS))
    return partials.groupBy("wthr_date", "geohash").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        *map(weighted_mean, TEMPERATURE_COLUMNS),
        *_representative_site_aggregates(),
        *extra_aggs,
    )


def materialize_daily_cells(daily_df: DataFrame) -> DataFrame:
    """Materialize aggregates by date and cell, using small tasks to limit the groups per task."""
    with small_tasks(daily_df.sparkSession):
        return materialize(daily_df, "daily-cells")


def _count_aggregates() -> list[Column]:
    return [F.count(column).alias(f"{column}_count") for column in TEMPERATURE_COLUMNS]


def _mean_aggregates() -> list[Column]:
    return [F.avg(column).alias(column) for column in TEMPERATURE_COLUMNS]


def _representative_site_aggregates() -> list[Column]:
    # Pick the most south-westerly site for deterministic results. The irrational weight prevents
    # ties between sites on a grid, and a numeric key avoids a struct's sort-based aggregation.
    sort_key = F.col("lat") * math.pi + F.col("lng")
    return [F.min_by(column, sort_key).alias(column) for column in ("lat", "lng")]


def _with_geohash(cells: DataFrame) -> DataFrame:
    return cells.withColumn("cell", cell_name("cell")).withColumnRenamed(
        "cell", "geohash"
    )
