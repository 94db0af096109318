"""Loaders for the input tables, stored in one directory as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from geoenrich import schemas

TABLES = {
    "weather": schemas.WEATHER,
    "weather_reissue": schemas.WEATHER,
    "hotels": schemas.HOTEL,
    "hotel_csv_lines": schemas.CSV_LINE,
    "hotel_revisions": schemas.HOTEL_REVISION,
    "geocoder_responses": schemas.RESPONSE,
    "gazetteer": schemas.TOWN,
    "stored_hotels": schemas.LOCATED_HOTEL,
    "stored_output": schemas.PARTITIONED_OUTPUT,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [load(spark, data_dir, name) for name in names]
