"""Expressions for free-text hotel and town fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def normalize_place_name(place_name: Column | str) -> Column:
    """Trim and lowercase a place name for comparison, preserving nulls."""
    return F.lower(F.trim(place_name))


def place_group_key(column: str) -> Column:
    """Build a report grouping key with `normalize_place_name`, replacing null with ''."""
    return F.coalesce(normalize_place_name(column), F.lit("")).alias(column)


def request_text() -> Column:
    """Build a hotel's geocoding query from its address, city and country, skipping nulls."""
    return F.concat_ws(", ", "address", "city", "country")
