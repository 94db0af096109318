"""Maintain the latest reading per site and day across duplicate and corrected deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.operators.readings import filter_valid_readings
from geoenrich.sources.partitioned import PartitionedTable

KEY = ["wthr_date", "lat", "lng"]
_DELIVERED_READING_SCHEMA = f"{schemas.READING}, delivered_at timestamp_ntz"


class CurrentReadingsTable:
    """A date-partitioned table with one row per site, day and delivery. The latest is current.

    Only the current row has a `deliveries` count. Superseded rows are retained so that the count
    stays exact when deliveries are merged out of order or more than once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable.by_date(
            spark, path, f"{_DELIVERED_READING_SCHEMA}, deliveries bigint"
        )

    def read(self) -> DataFrame:
        """Return the latest reading per date and site, with its count of distinct `deliveries`.

        Ties go to the highest Celsius, then Fahrenheit value, with NaN highest and null lowest.
        """
        return self.table.read().filter(F.isnotnull("deliveries"))

    def merge(self, weather: DataFrame) -> None:
        """Merge a delivery's valid readings, rewriting only the affected date partitions.

        Existing rows for unaffected sites are copied without a shuffle.
        """
        columns = schemas.names(_DELIVERED_READING_SCHEMA)
        publisher = self.table.drafts(clustered=True)
        publisher.recover()
        for incoming, existing in self.table.portions(
            filter_valid_readings(weather).select(columns), KEY
        ):
            merged = _deduplicate_and_count_deliveries(
                incoming.unionByName(existing.filter("suspect").select(columns))
            )
            if existing.select(KEY).isEmpty():
                self.table.replace(merged, clustered=True)
            else:
                publisher.submit(
                    merged.unionByName(existing.filter("not suspect").drop("suspect"))
                )


def _deduplicate_and_count_deliveries(readings: DataFrame) -> DataFrame:
    """Keep the highest reading per key and delivery, clustered by date.

    The latest row for each key gets the `deliveries` count.
    """
    site_day_window = Window.partitionBy(*KEY)
    is_latest = F.col("delivered_at").eqNullSafe(
        F.max("delivered_at").over(site_day_window)
    )
    return (
        readings.groupBy(*KEY, "delivered_at")
        .agg(F.max(F.struct("avg_tmpr_c", "avg_tmpr_f")).alias("best"))
        .select(*KEY, "delivered_at", "best.*")
        .repartitionByRange(*KEY)
        .withColumn(
            "deliveries",
            F.when(is_latest, F.count("delivered_at").over(site_day_window)),
        )
    )
