"""Expressions for converting and validating daily mean temperatures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum and maximum daily means accepted as valid.
PLAUSIBLE_RANGE_C = (-90.0, 60.0)
PLAUSIBLE_RANGE_F = (-130.0, 140.0)
# Allowed discrepancy between the Celsius and Fahrenheit values, each rounded to one decimal.
UNIT_TOLERANCE_C = 0.15


def to_celsius(fahrenheit: Column) -> Column:
    """Convert Fahrenheit to Celsius."""
    return (fahrenheit - 32) / 1.8


def to_fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to Fahrenheit."""
    return celsius * 1.8 + 32


def units_agree(fahrenheit: Column, celsius: Column) -> Column:
    """Check that the temperatures match within rounding tolerance. Returns null if either is null."""
    return F.abs(celsius - to_celsius(fahrenheit)) <= UNIT_TOLERANCE_C


def is_plausible(celsius_col: str = "avg_tmpr_c") -> Column:
    """Check whether a Celsius temperature is within `PLAUSIBLE_RANGE_C`."""
    return F.col(celsius_col).between(*PLAUSIBLE_RANGE_C)


def is_frost(mean_col: str) -> Column:
    """Check whether a mean is below 0 at six decimals, so floating-point error is not flagged."""
    return F.col(mean_col) <= -5e-7
