"""Join hotels with daily weather by location, on Spark."""

__version__ = "0.1.0"
