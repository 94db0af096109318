"""Nearest-neighbour lookups and temperature interpolation for hotels across cell boundaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coordinates import on_globe
from geoenrich.functions.dates import as_date, year_month
from geoenrich.functions.geohash import (
    MAX_PRECISION,
    cell_code,
    cell_name,
    neighbourhood,
)
from geoenrich.functions.text import is_blank
from geoenrich.operators.hotels import (
    COORDINATE_COLUMNS,
    get_hotels_with_valid_coordinates,
    get_hotels_with_coordinates,
)
from geoenrich.operators.joins import (
    skew_join,
    block_join,
    fan_out_join,
    assign_range_blocks,
)
from geoenrich.operators.nearest import find_nearest_targets
from geoenrich.operators.readings import daily_means, filter_plausible_readings
from geoenrich.session import get_shuffle_parallelism
from geoenrich.sources.storage import materialize

_MONTH_DAYS = range(1, 32)
# Target number of monthly temperature arrays per task, with one per (hotel, selected site, month).
_MONTHS_PER_TASK = 200_000


def nearest_towns(
    hotels: DataFrame, gazetteer: DataFrame, within_km: float = 50.0
) -> DataFrame:
    """Join each located hotel row to its nearest town, using it to fill a blank city or country."""
    towns = gazetteer.filter(on_globe("lat", "lng"))
    centres = towns.groupBy("lat", "lng").agg(F.min("place_id").alias("place_id"))
    valid_hotels = get_hotels_with_valid_coordinates(hotels).select(
        "id", *COORDINATE_COLUMNS, "city", "country"
    )
    nearest = find_nearest_targets(
        valid_hotels, centres.select("place_id", "lat", "lng"), within_km=within_km
    )
    town_names = towns.select("place_id", F.struct("city", "country").alias("town"))
    matched_towns = materialize(
        skew_join(nearest, town_names, ["place_id"]), "nearest-towns"
    )
    filled_cols = (
        F.when(is_blank(name), F.col("town")[name]).otherwise(F.col(name)).alias(name)
        for name in ("city", "country")
    )
    return skew_join(
        valid_hotels, matched_towns, list(COORDINATE_COLUMNS), "left"
    ).select("id", *COORDINATE_COLUMNS, "place_id", "distance_km", *filled_cols)


def nearest_sites(
    hotels: DataFrame, weather: DataFrame, within_km: float = 100.0
) -> DataFrame:
    """Join each hotel location to its nearest weather site and flag whether they share a cell."""
    points = (
        get_hotels_with_valid_coordinates(hotels)
        .select("id", *COORDINATE_COLUMNS)
        .distinct()
    )
    sites = weather.filter(on_globe("lat", "lng")).select("lat", "lng").distinct()
    nearest = materialize(
        find_nearest_targets(points, sites, within_km=within_km), "nearest-sites"
    )
    return skew_join(points, nearest, list(COORDINATE_COLUMNS), "left").select(
        "id",
        *COORDINATE_COLUMNS,
        F.col("lat").alias("site_lat"),
        F.col("lng").alias("site_lng"),
        "distance_km",
        (cell_code(*COORDINATE_COLUMNS) == cell_code("lat", "lng")).alias("same_cell"),
    )


def compute_distance_weighted_temperatures(
    hotels: DataFrame,
    weather: DataFrame,
    *,
    num_sites: int = 3,
    within_km: float = 50.0,
) -> DataFrame:
    """Interpolate daily hotel temperatures by inverse distance weighting (1/distance^2).

    The nearest sites are selected once, not per day. Distances are clamped to at least 1 km.
    Temperatures are shuffled as monthly arrays, once per block of nearby hotels, and are
    replicated to individual hotels only after the last shuffle.
    """
    site_months = materialize(_aggregate_site_months(weather), "site-months")
    points = materialize(
        get_hotels_with_valid_coordinates(hotels)
        .select("id", *COORDINATE_COLUMNS)
        .distinct(),
        "hotel-points",
    )
    nearest = find_nearest_targets(
        points,
        site_months.select("lat", "lng").distinct(),
        within_km=within_km,
        count=num_sites,
    )
    site_weights = nearest.withColumn(
        "weight", F.pow(F.greatest("distance_km", F.lit(1.0)), -2)
    )
    site_weights = materialize(site_weights.drop("distance_km"), "chosen-sites")
    estimated_rows = (
        points.count() * num_sites * site_months.select("year_month").distinct().count()
    )
    num_blocks = max(
        get_shuffle_parallelism(hotels.sparkSession),
        math.ceil(estimated_rows / _MONTHS_PER_TASK),
    )
    hotel_sites = skew_join(points, site_weights, list(COORDINATE_COLUMNS))
    hotel_blocks = assign_range_blocks(
        hotel_sites,
        num_blocks,
        cell_code(*COORDINATE_COLUMNS, MAX_PRECISION),
        *COORDINATE_COLUMNS,
        "id",
    )
    hotel_months = (
        block_join(hotel_blocks, site_months, ["lat", "lng"], num_blocks)
        .groupBy("block", "id", *COORDINATE_COLUMNS, "year_month")
        .agg(F.collect_list(F.struct("weight", "means")).alias("chosen"))
    )
    hotel_days = hotel_months.select(
        "*",
        F.posexplode(F.lit([f"-{day:02d}" for day in _MONTH_DAYS])).alias(
            "place", "suffix"
        ),
    )
    selected_sites = [F.get("chosen", i) for i in range(num_sites)]
    terms = [(site["weight"], site["means"][F.col("place")]) for site in selected_sites]
    sites_used = sum(mean.isNotNull().cast("int") for _, mean in terms)
    weighted_sum = sum(F.coalesce(weight * mean, F.lit(0.0)) for weight, mean in terms)
    total_weight = sum(
        F.when(mean.isNotNull(), weight).otherwise(0.0) for weight, mean in terms
    )
    return hotel_days.filter(sites_used > 0).select(
        "id",
        *COORDINATE_COLUMNS,
        F.concat("year_month", "suffix").alias("wthr_date"),
        sites_used.alias("sites_used"),
        F.try_divide(weighted_sum, total_weight).alias("estimate_c"),
    )


def fill_temperatures_from_neighbours(
    hotels: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each hotel's daily cell mean, imputing missing days from adjacent cells."""
    hotel_cells = get_hotels_with_coordinates(hotels).select("id", "cell").distinct()
    target_cell = F.col("home")
    source_cells = (
        hotel_cells.select(F.col("cell").alias("home"))
        .distinct()
        .withColumn("cell", F.explode(neighbourhood("home")))
    )
    neighbourhood_means = (
        daily_means(weather)
        .join(source_cells, "cell")
        .groupBy("home", "wthr_date")
        .agg(
            F.max(F.when(F.col("cell") == target_cell, F.col("mean_c"))).alias("own"),
            F.avg("mean_c").alias("around"),
            F.count("*").cast("int").alias("cells"),
        )
    )
    is_imputed = F.isnull("own")
    filled_means = neighbourhood_means.select(
        target_cell.alias("cell"),
        cell_name("home").alias("geohash"),
        "wthr_date",
        F.coalesce("own", "around").alias("mean_c"),
        F.when(is_imputed, "neighbours").otherwise("own").alias("source"),
        F.when(is_imputed, F.col("cells")).otherwise(1).alias("cells_used"),
    )
    return fan_out_join(hotel_cells, filled_means).drop("cell")


def propagate_temperatures(
    hotels: DataFrame, weather: DataFrame, max_rings: int = 5
) -> DataFrame:
    """Return each hotel cell's monthly mean, filling gaps breadth-first from cells with readings.

    An empty cell gets the mean of its neighbours in the previous ring, and `filled_round` is its
    ring number. Both are null beyond `max_rings`. Only the outermost ring propagates values,
    because inner cells have no empty neighbours left.
    """
    cell, mean = F.col("cell"), F.col("mean_c")
    weighted_mean = F.sum(mean * F.col("readings")) / F.sum("readings")
    observed = materialize(
        daily_means(weather)
        .groupBy(year_month(), "cell")
        .agg(weighted_mean.alias("mean_c"), F.lit(0).alias("ring")),
        "cell-months",
    )
    neighbourhood_cells = neighbourhood("cell")
    is_same_cell = F.col("to") == cell
    filled_means = observed
    for ring in range(1, max_rings + 1):
        destinations = F.when(F.col("ring") == ring - 1, neighbourhood_cells).otherwise(
            F.array(cell)
        )
        filled_means = (
            filled_means.withColumn("to", F.explode(destinations))
            .groupBy("year_month", "to")
            .agg(
                F.coalesce(F.max(F.when(is_same_cell, mean)), F.avg(mean)).alias(
                    "mean_c"
                ),
                F.min(F.when(is_same_cell, F.col("ring")).otherwise(ring)).alias(
                    "ring"
                ),
            )
            .withColumnRenamed("to", "cell")
        )
    months = observed.agg(F.collect_set("year_month")).scalar()
    hotel_cell_months = (
        get_hotels_with_coordinates(hotels)
        .select("cell")
        .distinct()
        .withColumn("months", months)
        .select("cell", F.explode("months").alias("year_month"))
    )
    return hotel_cell_months.join(filled_means, ["year_month", "cell"], "left").select(
        cell_name("cell").alias("geohash"),
        "year_month",
        mean,
        F.col("ring").alias("filled_round"),
    )


def _aggregate_site_months(weather: DataFrame) -> DataFrame:
    """Build an array of daily `means` per site and month, with null for days without readings."""
    mean_exprs = (
        F.avg(F.when(F.col("nth") == day, F.col("avg_tmpr_c"))) for day in _MONTH_DAYS
    )
    return (
        filter_plausible_readings(weather)
        .filter(on_globe("lat", "lng"))
        .withColumn("nth", F.dayofmonth(as_date()))
        .groupBy("lat", "lng", year_month())
        .agg(F.array(*mean_exprs).alias("means"))
    )
