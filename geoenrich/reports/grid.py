"""Geohash grid reports: cell metadata, cell density and alternative grid resolutions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.dates import day_of_month_bitmask, to_epoch_day, year_month
from geoenrich.functions.geohash import (
    MAX_PRECISION,
    PRECISION,
    ancestor_name,
    ancestors,
    bounds,
    cell_code,
    cell_name,
    coarsen,
    neighbourhood,
    neighbours,
)
from geoenrich.operators.components import connected_components
from geoenrich.operators.hotels import COORDINATE_COLUMNS, get_hotels_with_coordinates
from geoenrich.operators.joins import skew_join
from geoenrich.operators.readings import (
    daily_means,
    filter_located_readings,
    filter_plausible_readings,
)
from geoenrich.session import get_shuffle_parallelism
from geoenrich.sources.storage import materialize


def add_reading_geohashes(weather: DataFrame) -> DataFrame:
    """Add geohashes of precision 4, 7 and 12 to each reading; null without finite coordinates."""
    encoded = weather.withColumn("cell", cell_code("lat", "lng", MAX_PRECISION))
    return encoded.withColumn("geohash_12", cell_name("cell", MAX_PRECISION)).select(
        *schemas.names(schemas.READING),
        F.substring("geohash_12", 1, PRECISION).alias("geohash"),
        F.substring("geohash_12", 1, 7).alias("geohash_7"),
        "geohash_12",
    )


def weather_cells(weather: DataFrame) -> DataFrame:
    """Return each weather cell's bounds, site count, neighbours and reporting neighbour count."""
    site_counts = (
        filter_located_readings(weather.select("lat", "lng").distinct())
        .groupBy("cell")
        .count()
    )
    # Position 0 is the cell itself; the remaining positions are its neighbours.
    exploded = site_counts.select(
        F.posexplode(neighbourhood("cell")).alias("place", "cell"), "count"
    )
    cells = exploded.groupBy("cell").agg(
        F.max(F.when(F.col("place") == 0, F.col("count"))).alias("sites"),
        F.count_if(F.col("place") > 0).cast("int").alias("reporting_neighbours"),
    )
    neighbour_codes = F.sort_array(neighbours("cell"))
    return cells.filter(F.isnotnull("sites")).select(
        cell_name("cell").alias("geohash"),
        *(bound.alias(name) for name, bound in bounds("cell").items()),
        "sites",
        F.transform(neighbour_codes, lambda code: cell_name(code)).alias("neighbours"),
        "reporting_neighbours",
    )


def find_hot_cells(weather: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return cells holding at least `min_share` of all readings, with cell and total counts.

    The grid has about a million cells, so a full map-side count is as cheap as an approximate
    sketch, and `readings_estimate` is exact.
    """
    counts = materialize(
        filter_located_readings(weather).groupBy("cell").count(), "cell-counts"
    )
    return counts.select(
        cell_name("cell").alias("geohash"),
        F.col("count").alias("readings_estimate"),
        counts.agg(F.sum("count")).scalar().alias("total_readings"),
    ).filter(F.col("readings_estimate") / F.col("total_readings") >= min_share)


def build_cell_pyramid(weather: DataFrame) -> DataFrame:
    """Roll up monthly temperature statistics for each cell and all of its geohash ancestors."""
    monthly_stats = (
        daily_means(weather, *_min_max_aggregates())
        .groupBy(year_month(), "cell")
        .agg(
            F.sum("readings").alias("count"),
            F.bit_or(day_of_month_bitmask()).alias("day_bits"),
            F.sum(F.col("mean_c") * F.col("readings")).alias("sum_c"),
            F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"),
        )
    )
    ancestor_geohash = ancestor_name("area.cell", "area.length")
    return (
        monthly_stats.withColumn("area", F.explode(ancestors("cell")))
        .groupBy("year_month", ancestor_geohash.alias("geohash"))
        .agg(
            F.sum("count").alias("readings"),
            F.count("*").alias("cells"),
            F.bit_count(F.bit_or("day_bits")).cast("long").alias("days"),
            (F.sum("sum_c") / F.sum("count")).alias("mean_c"),
            F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"),
        )
    )


def compare_geohash_precisions(
    hotels: DataFrame,
    weather: DataFrame,
    max_precision: int = 7,
    *,
    task_rows: int = 400_000,
) -> DataFrame:
    """Report hotel coverage, join size and within-cell temperature range per geohash precision.

    Each task aggregates about `task_rows` readings; this affects only memory use and speed.
    """
    weather_stats = _compute_spread_by_precision(weather, max_precision, task_rows)
    hotel_counts = (
        _explode_by_precision(
            get_hotels_with_coordinates(hotels), *COORDINATE_COLUMNS, max_precision
        )
        .groupBy("length", "cell")
        .count()
    )
    count_exprs = {
        "weather_cells": F.count("*"),
        "cell_days": F.sum("days"),
        "hotels_covered": F.sum("count"),
        "hotel_days": F.sum(F.col("count") * F.col("days")),
    }
    totals = (
        weather_stats.join(hotel_counts, ["length", "cell"], "left")
        .groupBy(F.col("length").alias("hash_length"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            (F.sum("spread") / F.sum("days")).alias("mean_spread_c"),
        )
    )
    precisions = weather.sparkSession.range(1, max_precision + 1).select(
        F.col("id").cast("int").alias("hash_length")
    )
    return precisions.join(totals, "hash_length", "left").fillna(0, list(count_exprs))


def build_adaptive_grid(
    hotels: DataFrame, weather: DataFrame, *, capacity: int = 20, max_precision: int = 8
) -> DataFrame:
    """Return the coarsest cells containing 1 to `capacity` hotel rows, with their reading counts.

    Cells at `max_precision` are not split further. All precisions are counted in one pass: a
    cell is a leaf if it is within capacity but its parent (the cell and up to 31 siblings) is not.
    """
    hotel_points = (
        get_hotels_with_coordinates(hotels)
        .select(*COORDINATE_COLUMNS, F.lit(1))
        .toDF("lat", "lng", "hotel_rows")
    )
    sites = (
        filter_located_readings(weather)
        .groupBy("lat", "lng")
        .agg(F.count("*").alias("readings"))
    )
    points = hotel_points.unionByName(sites, allowMissingColumns=True)
    hotel_cells = (
        _explode_by_precision(points, "lat", "lng", max_precision)
        .groupBy("length", "cell")
        .agg(
            F.sum("hotel_rows").alias("hotel_rows"), F.sum("readings").alias("readings")
        )
        .filter(F.isnotnull("hotel_rows"))
    )
    precision = F.col("length")
    parent_window = Window.partitionBy(precision, F.shiftright("cell", 5))
    return (
        hotel_cells.withColumn("in_parent", F.sum("hotel_rows").over(parent_window))
        .filter((precision == 1) | (F.col("in_parent") > capacity))
        .filter((precision == max_precision) | (F.col("hotel_rows") <= capacity))
        .select(
            ancestor_name("cell", "length", max_precision).alias("geohash"),
            "hotel_rows",
            "readings",
        )
        .fillna({"readings": 0})
    )


def regions(hotels: DataFrame) -> DataFrame:
    """Assign each cell with hotels to a region: a connected component of adjacent hotel cells."""
    hotel_cells = materialize(
        get_hotels_with_coordinates(hotels).select("id", "cell").distinct(),
        "hotel-cells",
    )
    cells = hotel_cells.groupBy("cell").agg(F.count("*").alias("hotels"))
    adjacent_pairs = cells.select("cell", F.explode(neighbours("cell"))).toDF("a", "b")
    edges = adjacent_pairs.filter(F.col("a") < F.col("b")).join(
        cells.select(F.col("cell").alias("b")), "b", "left_semi"
    )
    components = connected_components(edges).withColumnRenamed("node", "cell")
    cell_regions = materialize(
        cells.join(components, "cell", "left").select(
            "cell",
            "hotels",
            F.coalesce("component", "cell").alias("region"),
            F.coalesce("size", F.lit(1)).alias("region_cells"),
        ),
        "regions",
    )
    region_totals = (
        skew_join(hotel_cells, cell_regions.select("cell", "region"), ["cell"])
        .groupBy("region")
        .agg(F.count_distinct("id").alias("region_hotels"))
    )
    return skew_join(cell_regions, region_totals, ["region"]).select(
        cell_name("cell").alias("geohash"),
        "hotels",
        cell_name("region").alias("region"),
        "region_cells",
        "region_hotels",
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("avg_tmpr_c").alias("min_c"), F.max("avg_tmpr_c").alias("max_c")]


def _compute_spread_by_precision(
    weather: DataFrame, max_precision: int, task_rows: int
) -> DataFrame:
    """Count `days` with readings and sum their temperature `spread` per `length` and `cell`.

    Each reading can create a group at every precision. Spark would size tasks by compressed input,
    which is far smaller than the aggregation state, so the partition count is based on row count.
    """
    num_partitions = max(
        get_shuffle_parallelism(weather.sparkSession),
        math.ceil(weather.count() / task_rows),
    )
    min_max_exprs = [F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c")]
    spread = F.col("max_c") - F.col("min_c")
    # Salt with the input partition id to distribute skewed (site, day) keys.
    readings = filter_plausible_readings(weather).select(
        to_epoch_day().alias("day"),
        cell_code("lat", "lng", max_precision).alias("finest"),
        F.spark_partition_id().alias("origin"),
        "avg_tmpr_c",
    )
    keys = ["day", "finest", "origin"]
    partial_stats = (
        readings.repartition(num_partitions, *keys)
        .groupBy(keys)
        .agg(*_min_max_aggregates())
    )

    # Each partition key covers at most 32^3 of the finest cells and 32 days, which limits skew.
    area_precision = max(1, max_precision - 3)
    partition_keys = {
        "area": coarsen("finest", max_precision, area_precision),
        "period": F.shiftright("day", 5),
    }
    cell_days = (
        partial_stats.withColumns(partition_keys)
        .repartition(num_partitions, *partition_keys)
        .select("*", F.inline(ancestors("finest", max_precision)))
        .groupBy(*partition_keys, "day", "length", "cell")
        .agg(*min_max_exprs)
    )
    # Cells within an area are fully aggregated per day. Coarser cells still have partial results.
    is_complete = F.col("length") >= area_precision
    return (
        cell_days.groupBy("length", "cell", F.when(~is_complete, F.col("day")))
        .agg(F.count("*").alias("days"), F.sum(spread).alias("spread"), *min_max_exprs)
        .groupBy("length", "cell")
        .agg(
            F.sum(F.when(is_complete, F.col("days")).otherwise(1)).alias("days"),
            F.sum(F.when(is_complete, F.col("spread")).otherwise(spread)).alias(
                "spread"
            ),
        )
    )


def _explode_by_precision(
    df: DataFrame, lat_col: str, lng_col: str, max_precision: int
) -> DataFrame:
    """Explode each row into one per geohash `length` up to `max_precision`, with its `cell`."""
    encoded = df.drop("cell").withColumn(
        "finest", cell_code(lat_col, lng_col, max_precision)
    )
    return encoded.select("*", F.inline(ancestors("finest", max_precision)))
