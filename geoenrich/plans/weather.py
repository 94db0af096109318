"""Query plans for archiving, validating and merging weather data."""

from pyspark.sql import DataFrame, SparkSession

from geoenrich.jobs.current_readings import CurrentReadingsTable
from geoenrich.jobs.quarantine import split_weather
from geoenrich.jobs.site_sketches import SiteSketches
from geoenrich.operators.readings import daily_cells
from geoenrich.operators.repairs import diff_repaired_readings
from geoenrich.plans.inputs import YEAR
from geoenrich.reports import weather_quality
from geoenrich.sources.archive import write_archive, read_archive
from geoenrich.sources.storage import new_scratch_path
from geoenrich.sources.tables import load, load_tables


def weather_daily_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid readings to one row per day and cell."""
    return daily_cells(load(spark, data_dir, "weather"))


def weather_archive_year_scan(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Write weather to a date-partitioned archive and summarise the partitions for `year`."""
    archive_path = new_scratch_path(spark, "weather-archive")
    write_archive(load(spark, data_dir, "weather"), archive_path)
    return weather_quality.summarise_archive_partitions(
        read_archive(spark, archive_path, year)
    )


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected readings separately and return the rejected rows with reasons."""
    _, rejected_readings = split_weather(
        load(spark, data_dir, "weather"), new_scratch_path(spark, "sifted")
    )
    return rejected_readings


def weather_date_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct weather dates with their partition paths, validity and late-arrival counts."""
    return weather_quality.build_date_catalog(load(spark, data_dir, "weather"))


def weather_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's cumulative completeness by days of delay, to help schedule runs."""
    return weather_quality.compute_delivery_delays(load(spark, data_dir, "weather"))


def weather_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for readings with a repaired date, location or temperature."""
    return diff_repaired_readings(load(spark, data_dir, "weather"))


def weather_temperature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's missing, implausible and inconsistent temperatures, which distort means."""
    return weather_quality.audit_temperatures(load(spark, data_dir, "weather"))


def site_temperature_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's systematic warm or cold bias relative to its cell."""
    return weather_quality.compute_site_bias(load(spark, data_dir, "weather"))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers for their day and cell."""
    return weather_quality.find_outlier_readings(load(spark, data_dir, "weather"))


def weather_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the original and reissued weather, keeping the latest reading per site and day."""
    readings_table = CurrentReadingsTable(
        spark, new_scratch_path(spark, "current-readings")
    )
    for batch in load_tables(spark, data_dir, "weather", "weather_reissue"):
        readings_table.merge(batch)
    return readings_table.read()


def weather_reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the reissued weather would change the daily cell means, without applying it."""
    return weather_quality.diff_reissued_weather(
        *load_tables(spark, data_dir, "weather", "weather_reissue")
    )


def approx_site_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites and cells per area, monthly and overall, from stored sketches."""
    sketches = SiteSketches(spark, new_scratch_path(spark, "site-sketches"))
    sketches.summarise(load(spark, data_dir, "weather"))
    return sketches.estimates()
