"""Sessionize each weather site's readings into reporting spells to find outages and inactive sites.

Spells are stored as intervals split at month boundaries, with the reported days in a bitmask. Row
size is therefore fixed however long a site reports, and a batch rewrites only the affected months.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoenrich.functions.dates import (
    day_of_month_bitmask,
    to_epoch_day,
    format_epoch_day,
    year_month,
)
from geoenrich.operators.readings import filter_valid_readings
from geoenrich.sources.partitioned import PartitionedTable
from geoenrich.streaming.runner import StreamRun

# A site's successive reporting dates are in the same spell if at most this many days apart.
MAX_STEP_DAYS = 3

_SITE_KEYS = ["lat", "lng"]
_SITE_MONTH_KEYS = [*_SITE_KEYS, "year_month"]
_INTERVAL_SCHEMA = (
    "lat double, lng double, year_month string, first int, last int, day_bits bigint,"
    " readings bigint"
)


class ReportingSpellStream:
    """Maintains the spells table. It deduplicates batches by ID, so is tied to one checkpoint."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, path, _INTERVAL_SCHEMA, {"month": F.col("year_month")}
        )

    def start(self, weather: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that merges each micro-batch's reporting dates into the spells."""
        run.check_owns(self.table.spark, self.table.path)
        return run.start(
            filter_valid_readings(weather).select(*_SITE_KEYS, "wthr_date"), self.store
        )

    def store(self, readings: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Counts are additive, so the batch ID prevents double counting."""
        self.table.merge(
            _preaggregate_intervals(readings),
            _merge_intervals,
            change_id=f"batch-{batch_id}",
        )

    def read(self) -> DataFrame:
        """Return the date range, distinct day count and reading count for each site and spell."""
        return (
            _with_spell_id(self.table.read(), _SITE_KEYS)
            .groupBy(*_SITE_KEYS, "spell")
            .agg(
                format_epoch_day(F.min("first")).alias("first_date"),
                format_epoch_day(F.max("last")).alias("last_date"),
                F.sum(F.bit_count("day_bits")).alias("days_reported"),
                F.sum("readings").alias("readings"),
            )
            .drop("spell")
        )


def _preaggregate_intervals(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings map-side into date buckets too short to span a gap between spells."""
    interval_columns = {
        "first": F.col("last"),
        "spell": F.floor(F.col("last") / (MAX_STEP_DAYS + 1)),
        "day_bits": day_of_month_bitmask(),
        "readings": F.lit(1),
    }
    dated_readings = readings.select("*", year_month(), to_epoch_day().alias("last"))
    return _aggregate_by_spell(dated_readings.withColumns(interval_columns))


def _merge_intervals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _aggregate_by_spell(
        _with_spell_id(stored.unionByName(arrived), _SITE_MONTH_KEYS)
    )


def _with_spell_id(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Give overlapping or nearby intervals one `spell` ID. The date range bounds window size."""
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "breaks", F.col("first") - max_previous_end > MAX_STEP_DAYS
    )
    return flagged.withColumn("spell", F.count_if("breaks").over(window))


def _aggregate_by_spell(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy(*_SITE_MONTH_KEYS, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bit_or("day_bits").alias("day_bits"),
            F.sum("readings").alias("readings"),
        )
        .drop("spell")
    )
