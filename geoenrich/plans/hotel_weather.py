"""Queries on the weather at hotel locations."""

from pyspark.sql import DataFrame, SparkSession

from geoenrich.plans.inputs import located_hotels
from geoenrich.reports import hotel_climate, surroundings
from geoenrich.sources.tables import load, load_tables


def hotel_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather at each hotel by month."""
    weather = load(spark, data_dir, "weather")
    return hotel_climate.compute_monthly_climate(
        located_hotels(spark, data_dir), weather
    )


def city_country_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily hotel temperatures by city and by country."""
    weather = load(spark, data_dir, "weather")
    return hotel_climate.compute_city_country_temperatures(
        located_hotels(spark, data_dir), weather
    )


def top_hotels_temperature_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hotels by temperature range per country and month."""
    weather = load(spark, data_dir, "weather")
    return hotel_climate.rank_temperature_swings(
        located_hotels(spark, data_dir), weather
    )


def hotel_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily weather to the hotel revision in effect on each date (as-of join)."""
    return hotel_climate.join_weather_as_of(
        *load_tables(spark, data_dir, "hotel_revisions", "weather")
    )


def hotel_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hotel's nearest weather site and flag whether the geohash join would match it."""
    return surroundings.nearest_sites(
        *load_tables(spark, data_dir, "hotels", "weather")
    )


def hotel_weather_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily hotel temperatures by inverse distance weighting of the nearest sites."""
    hotels, weather = load_tables(spark, data_dir, "hotels", "weather")
    return surroundings.compute_distance_weighted_temperatures(hotels, weather)


def hotel_weather_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hotel temperatures, filling missing values from neighbouring cells."""
    hotels, weather = load_tables(spark, data_dir, "hotels", "weather")
    return surroundings.fill_temperatures_from_neighbours(hotels, weather)


def weather_spread_to_hotel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively propagate monthly temperatures to hotel cells far from any weather site."""
    return surroundings.propagate_temperatures(
        *load_tables(spark, data_dir, "hotels", "weather")
    )
