"""Queries that clean, validate and update the hotel data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.columns import first_matching_label
from geoenrich.jobs.hotel_table import HotelTable
from geoenrich.operators.revisions import build_cell_history
from geoenrich.plans.inputs import located_hotels, build_recorded_lookup
from geoenrich.reports import csv_quality, hotel_quality
from geoenrich.sources.storage import new_scratch_path
from geoenrich.sources.tables import load, load_tables


def clean_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hotel row's coordinates, fill in bad ones and add the geohash."""
    source = F.col("source")
    status = first_matching_label(
        {"kept": source == "own", "unresolved": source == "none"}, "filled"
    )
    return located_hotels(spark, data_dir).select(
        *schemas.names(schemas.LOCATED_HOTEL), status.alias("status"), "geohash"
    )


def hotel_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per hotel CSV file to show where numbers are read as strings."""
    return csv_quality.infer_column_types(load(spark, data_dir, "hotel_csv_lines"))


def hotel_csv_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed hotel CSV lines a permissive read would silently skip, pad or truncate."""
    return csv_quality.find_malformed_lines(load(spark, data_dir, "hotel_csv_lines"))


def hotels_bad_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels with a missing or malformed coordinate and report each coordinate's status."""
    return hotel_quality.find_bad_coordinates(load(spark, data_dir, "hotels"))


def hotel_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hotel ids and report how their rows differ."""
    return hotel_quality.find_duplicate_ids(load(spark, data_dir, "hotels"))


def hotel_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hotels without usable coordinates, and those the geocoder resolves, per country."""
    hotels = load(spark, data_dir, "hotels")
    return hotel_quality.summarise_quality_by_country(
        hotels, build_recorded_lookup(spark, data_dir)
    )


def hotel_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover coordinates stored in alternative formats, without using the geocoder."""
    return hotel_quality.suggest_coordinate_repairs(load(spark, data_dir, "hotels"))


def hotel_misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels whose parsed coordinates are far from their town and report the likely error."""
    return hotel_quality.find_misplaced_coordinates(
        *load_tables(spark, data_dir, "hotels", "gazetteer")
    )


def hotel_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same hotel to avoid double counting."""
    return hotel_quality.find_duplicate_groups(load(spark, data_dir, "hotels"))


def hotel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hotel table, then upsert revised and new hotels into it."""
    table = HotelTable(spark, new_scratch_path(spark, "hotel-table"))
    table.load(load(spark, data_dir, "hotels"))
    table.merge(load(spark, data_dir, "hotel_revisions"))
    return table.read()


def hotel_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each revised hotel's geohash cell history with validity intervals."""
    return build_cell_history(load(spark, data_dir, "hotel_revisions"))
