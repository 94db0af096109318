"""Queries on the geohash grid and per-cell temperature time series."""

from pyspark.sql import DataFrame, SparkSession

from geoenrich.reports import cell_series, grid, models
from geoenrich.sources.tables import load, load_tables


def geohash_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add geohashes to every reading, at the job's precision and at higher precisions."""
    return grid.add_reading_geohashes(load(spark, data_dir, "weather"))


def cell_bounds_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather cell's bounding box and neighbours, for maps and cross-cell joins."""
    return grid.weather_cells(load(spark, data_dir, "weather"))


def geohash_precision_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare geohash precisions by hotel coverage, output size and in-cell temperature range."""
    return grid.compare_geohash_precisions(
        *load_tables(spark, data_dir, "hotels", "weather")
    )


def weather_cell_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures at every geohash precision, from the job's to the coarsest."""
    return grid.build_cell_pyramid(load(spark, data_dir, "weather"))


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an adaptive join grid with finer cells where hotel density is high."""
    return grid.build_adaptive_grid(*load_tables(spark, data_dir, "hotels", "weather"))


def hotel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells that contain hotels into regions (connected components)."""
    return grid.regions(load(spark, data_dir, "hotels"))


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot cells that hold a large share of the readings and cause data skew."""
    return grid.find_hot_cells(load(spark, data_dir, "weather"))


def cell_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's 7-day moving average temperature and day-over-day change."""
    return cell_series.compute_moving_average(load(spark, data_dir, "weather"))


def cell_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each cell's daily temperature series by linear interpolation."""
    return cell_series.interpolate_missing_days(load(spark, data_dir, "weather"))


def cell_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive frost days in each cell and count the affected hotels."""
    return cell_series.find_frost_spells(
        *load_tables(spark, data_dir, "weather", "hotels")
    )


def cell_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear temperature trend for each cell."""
    return cell_series.fit_temperature_trend(load(spark, data_dir, "weather"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper temperature quantiles per area and month."""
    return cell_series.compute_temperature_quantiles(load(spark, data_dir, "weather"))


def estimate_uncovered_cells(
    spark: SparkSession, data_dir: str, held_out: str = "39fmtx"
) -> DataFrame:
    """Predict temperatures from location and date for held-out cells and cells without readings."""
    return models.estimate_temperatures(
        *load_tables(spark, data_dir, "weather", "hotels"), held_out
    )


def forecast_next_day_temperature(
    spark: SparkSession, data_dir: str, test_from: str = "2017-01-01"
) -> DataFrame:
    """Forecast each cell's next-day temperature for dates after the training period."""
    return models.forecast_next_day(load(spark, data_dir, "weather"), test_from)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into climate zones by temperature level and variability."""
    return models.cluster_climate_zones(load(spark, data_dir, "weather"))
