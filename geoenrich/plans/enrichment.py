"""The main enrichment job and strategies for keeping its output up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.dates import partition_path
from geoenrich.geocoding.towns import build_town_lookup
from geoenrich.jobs.backfill import backfill
from geoenrich.jobs.late_deliveries import (
    enrich_new_deliveries,
    summarize_output_by_run,
)
from geoenrich.operators.repairs import repair_hotels, repair_readings
from geoenrich.plans.inputs import (
    YEAR,
    create_empty_enrichment,
    located_hotels,
    create_enrichment_with_hotels,
    build_recorded_lookup,
)
from geoenrich.reports import coverage, output
from geoenrich.sources.archive import format_partition_columns
from geoenrich.sources.tables import load, load_tables


def enrich_hotel_weather(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Fill hotel coordinates, join a year's daily mean weather by cell, write date partitions."""
    job = create_enrichment_with_hotels(spark, data_dir)
    job.enrich_year(load(spark, data_dir, "weather"), year)
    return job.output.read()


def enrich_offline(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Run the enrichment job without a geocoder, filling bad coordinates from town centres."""
    job = create_empty_enrichment(spark)
    job.load_hotels(
        load(spark, data_dir, "hotels"),
        build_town_lookup(load(spark, data_dir, "gazetteer")),
    )
    job.enrich_year(load(spark, data_dir, "weather"), year)
    return job.output.read()


def enrich_repaired(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Run the enrichment job on repaired input to avoid losing rows to sensor or format errors."""
    job = create_empty_enrichment(spark)
    hotels = repair_hotels(load(spark, data_dir, "hotels"))
    job.load_hotels(hotels, build_recorded_lookup(spark, data_dir))
    job.enrich_year(repair_readings(load(spark, data_dir, "weather")), year)
    return job.output.read()


def enrich_replace_dates(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Run the enrichment job, then overwrite only the date partitions with reissued weather."""
    job = create_enrichment_with_hotels(spark, data_dir)
    for table_name in ("weather", "weather_reissue"):
        job.enrich_year(load(spark, data_dir, table_name), year, table_name)
    return job.output.read()


def enriched_day_extract(
    spark: SparkSession, data_dir: str, date: str = "2016-10-01"
) -> DataFrame:
    """Enrich a single date, as in a daily run or a single-partition rebuild."""
    job = create_enrichment_with_hotels(spark, data_dir)
    job.enrich_dates(load(spark, data_dir, "weather"), [date])
    return job.output.read()


def enrich_resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all years, stopping and resuming once, and return counts per partition."""
    job = create_enrichment_with_hotels(spark, data_dir)
    weather = load(spark, data_dir, "weather")
    backfill(job, weather, steps=2, stop_after=1)
    backfill(job, weather, steps=1)
    return output.count_by_partition(job.output.read())


def enrich_late_deliveries(
    spark: SparkSession, data_dir: str, first_run_at: str = "2017-01-01"
) -> DataFrame:
    """Run two incremental loads; the second rewrites only the dates with late-arriving data."""
    job = create_enrichment_with_hotels(spark, data_dir)
    weather = load(spark, data_dir, "weather")
    weather = weather.withColumn("file", F.col("_metadata.file_path"))
    enrich_new_deliveries(job, weather, delivered_before=first_run_at, run=1)
    enrich_new_deliveries(job, weather, run=2)
    return summarize_output_by_run(job)


def enrich_refresh_revised_hotels(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Run the enrichment job, then update its output with new, renamed and relocated hotels."""
    job = create_enrichment_with_hotels(spark, data_dir)
    job.enrich_year(load(spark, data_dir, "weather"), year)
    job.revise_hotels(
        load(spark, data_dir, "hotel_revisions"), build_recorded_lookup(spark, data_dir)
    )
    return job.output.read()


def enriched_output_audit(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Run the enrichment job, then audit each partition for misplaced and inconsistent rows."""
    job = create_enrichment_with_hotels(spark, data_dir)
    job.enrich_year(load(spark, data_dir, "weather"), year)
    return output.audit(job.output.read_filed(), job.hotels.read())


def stored_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition of previously written output against its source hotel list."""
    stored_output, hotels = load_tables(
        spark, data_dir, "stored_output", "stored_hotels"
    )
    return output.audit(
        stored_output.withColumn("folder", partition_path(format_partition_columns())),
        hotels,
    )


def run_reconciliation(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Reconcile hotel and reading row counts between the enrichment job's input and output."""
    weather = load(spark, data_dir, "weather").filter(F.col("year") == year)
    return coverage.reconcile_row_counts(located_hotels(spark, data_dir), weather)


def cell_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join fan-out per cell, with and without daily averaging."""
    return coverage.compute_join_fanout(
        *load_tables(spark, data_dir, "hotels", "weather")
    )


def hotel_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with weather data in each hotel's cell, including hotels the join drops."""
    weather = load(spark, data_dir, "weather")
    return coverage.compute_weather_coverage(located_hotels(spark, data_dir), weather)
