"""Date expressions. The weather data stores dates as yyyy-MM-dd strings."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich.functions.columns import built_once

# A cast alone is too permissive: it also accepts '2016-10', '2016-10-5' and a trailing time.
# This pattern checks only what the cast misses, which is much cheaper than matching every digit.
_ISO_SHAPE_PATTERN = r"^\d...-..-.\d\z"
# Alternate formats: 2016/10/05 and 2016-10-5, with or without a time, and 05-10-2016.
_YEAR_FIRST_PATTERN = r"^([1-9]\d{3})[-/](\d\d?)[-/](\d\d?)(?:[ T]\d\d:[\d:.+Z-]*)?\z"
_DAY_FIRST_PATTERN = r"^(\d\d?)[-.](\d\d?)[-.]([1-9]\d{3})\z"


def as_date(column: str = "wthr_date") -> Column:
    """Cast a string column already validated by `is_real_date` to a date."""
    return F.col(column).try_cast("date")


@built_once
def is_real_date(column: str = "wthr_date") -> Column:
    """Check that a string is a valid date in strict yyyy-MM-dd format. Returns false for null."""
    date_str = F.col(column)
    return (
        as_date(column).isNotNull()
        & date_str.rlike(_ISO_SHAPE_PATTERN)
        & (date_str >= "0001")
    )


@built_once
def is_date_in(year: int, column: str = "wthr_date") -> Column:
    """Check that a string is a date in `year`, using a set lookup far cheaper than `is_real_date`."""
    date_literals = (
        f"'{date(year, month, day)}'"
        for month in range(1, 13)
        for day in range(1, monthrange(year, month)[1] + 1)
    )
    return F.expr(f"{column} in ({', '.join(date_literals)})")


def parse_date_lenient(column: str = "wthr_date") -> Column:
    """Parse a date in any supported format. Returns null if it is incomplete or invalid."""
    date_str = F.trim(column)
    year_first = F.when(
        date_str.rlike(_YEAR_FIRST_PATTERN),
        F.regexp_replace(date_str, _YEAR_FIRST_PATTERN, "$1-$2-$3"),
    )
    day_first = F.when(
        date_str.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(date_str, _DAY_FIRST_PATTERN, "$3-$2-$1"),
    )
    return F.coalesce(year_first, day_first).try_cast("date")


def to_epoch_day(column: str = "wthr_date") -> Column:
    """Convert a date string to days since 1970-01-01, for date arithmetic and range windows."""
    return F.unix_date(as_date(column))


def format_epoch_day(epoch_day: Column | str) -> Column:
    """Format a `to_epoch_day` value as yyyy-MM-dd."""
    return F.date_from_unix_date(epoch_day).cast("string")


def year_month(column: str = "wthr_date") -> Column:
    """Extract yyyy-MM from a date string."""
    return F.substring(column, 1, 7).alias("year_month")


def day_of_month_bitmask(column: str = "wthr_date") -> Column:
    """Encode the day of the month as one bit, so `bit_or` can aggregate dates in constant space."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.dayofmonth(as_date(column))
    )


def to_timestamp_utc(timestamp_str: str | None) -> Column:
    """Build a UTC timestamp literal like those in the tables, ignoring the session time zone."""
    return F.to_timestamp_ntz(F.lit(timestamp_str))


def date_parts(column: str = "wthr_date") -> dict[str, Column]:
    """Split a date string into zero-padded year, month and day partition values."""
    return {
        "year": F.substring(column, 1, 4),
        "month": F.substring(column, 6, 2),
        "day": F.substring(column, 9, 2),
    }


def partition_path(partition_values: dict[str, Column]) -> Column:
    """Build a relative partition path, such as 'year=2016/month=10/day=01'."""
    return F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{name}="), value)
            for name, value in partition_values.items()
        ),
    )
