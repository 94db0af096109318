"""Mergeable distinct-count sketches of reporting sites and cells, per coarse area and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.dates import year_month
from geoenrich.functions.geohash import PRECISION, cell_name, coarsen
from geoenrich.operators.readings import filter_valid_readings
from geoenrich.sources.partitioned import PartitionedTable

# HyperLogLog with 2^14 registers has about 0.8% relative error and uses at most about 16 KB.
_HLL_LG_CONFIG_K = 14
_SKETCH_SCHEMA = (
    "area string, year_month string, readings bigint, sites binary, cells binary"
)


class SiteSketches:
    """HyperLogLog sketches per one-character geohash prefix and month, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, path, _SKETCH_SCHEMA, {"month": F.col("year_month")}
        )

    def summarise(self, weather: DataFrame) -> None:
        """Build and overwrite the sketches for the months covered by `weather`."""
        area = coarsen("cell", PRECISION, 1).alias("area")
        sketches = (
            filter_valid_readings(weather)
            .groupBy(area, year_month())
            .agg(
                F.count("*").alias("readings"),
                F.hll_sketch_agg(F.xxhash64("lat", "lng"), _HLL_LG_CONFIG_K).alias(
                    "sites"
                ),
                F.hll_sketch_agg("cell", _HLL_LG_CONFIG_K).alias("cells"),
            )
        )
        self.table.replace(sketches.withColumn("area", cell_name("area", 1)))

    def estimates(self) -> DataFrame:
        """Return reading counts and approximate distinct sites and cells per area and `period`.

        `period` is a month, or 'all' for the rollup across months.
        """
        periods = F.explode(F.array("year_month", F.lit("all")))
        distinct_counts = [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("sites", "cells")
        ]
        return (
            self.table.read()
            .withColumn("period", periods)
            .groupBy("area", "period")
            .agg(F.sum("readings").alias("readings"), *distinct_counts)
        )
