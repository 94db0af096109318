"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING = (
    "wthr_date string, lat double, lng double, avg_tmpr_f double, avg_tmpr_c double"
)
WEATHER = f"{READING}, year int, month int, day int, delivered_at timestamp_ntz"

HOTEL_ATTRIBUTES = "id bigint, name string, address string, city string, country string"
HOTEL = f"{HOTEL_ATTRIBUTES}, latitude string, longitude string"
LOCATED_HOTEL = f"{HOTEL_ATTRIBUTES}, latitude double, longitude double"
REVISION_METADATA = "revision_id bigint, revised_at timestamp_ntz"
HOTEL_REVISION = f"{HOTEL}, {REVISION_METADATA}"
STORED_HOTEL = f"{LOCATED_HOTEL}, geohash string, {REVISION_METADATA}"
CSV_LINE = "file_name string, line_no bigint, line_text string"

RESPONSE = (
    "response_id bigint, request_text string, fetched_at timestamp_ntz,"
    " http_status int, body string"
)
TOWN = "place_id bigint, country string, city string, lat double, lng double, population bigint"

CELL_DAY = "geohash string, wthr_date string, avg_tmpr_f double, avg_tmpr_c double, lat double, lng double"
PARTIAL_CELL_DAY = (
    f"{CELL_DAY}, readings bigint, avg_tmpr_f_count bigint, avg_tmpr_c_count bigint"
)
ENRICHED = f"{CELL_DAY}, {LOCATED_HOTEL}"
PARTITIONED_OUTPUT = f"{ENRICHED}, year int, month int, day int, file_name string"

# Extra hotel columns are strings. They carry this prefix until they are written to the output.
EXTRA_COLUMN_PREFIX = "further_"


def get_column_types(schema: str) -> dict[str, str]:
    """Map each column name in a flat DDL schema string to its data type."""
    return dict(field.split() for field in schema.split(","))


def names(schema: str) -> list[str]:
    """Return the column names in a flat DDL schema string."""
    return list(get_column_types(schema))


def map_extra_columns(hotels: DataFrame) -> dict[str, str]:
    """Map each extra hotel column to its unprefixed output name."""
    return {
        name: name.removeprefix(EXTRA_COLUMN_PREFIX)
        for name in hotels.columns
        if name.startswith(EXTRA_COLUMN_PREFIX)
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns, using null for missing columns and failed casts."""
    return df.select(
        *(
            (F.col(name) if name in df.columns else F.lit(None))
            .try_cast(data_type)
            .alias(name)
            for name, data_type in get_column_types(schema).items()
        )
    )
