"""Hotel climate reports based on the weather in each hotel's geohash cell.

Temperatures depend only on the cell, so they are aggregated per cell before the join to hotels.
`located_hotels` is a hotel table returned by `fill_coordinates`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.dates import to_epoch_day, year_month
from geoenrich.functions.geohash import cell_name
from geoenrich.functions.temperatures import is_frost
from geoenrich.functions.text import place_group_key
from geoenrich.operators.joins import skew_join, fan_out_join
from geoenrich.operators.readings import daily_means
from geoenrich.operators.revisions import build_daily_versions
from geoenrich.sources.storage import materialize


def compute_monthly_climate(located_hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate daily means into mean, min, max and frost days per hotel, cell and month."""
    monthly_stats = _aggregate_monthly_cells(weather)
    hotels = located_hotels.filter(F.isnotnull("cell")).select("id", "cell").distinct()
    return skew_join(hotels, monthly_stats, ["cell"]).select(
        "id", cell_name("cell").alias("geohash"), *monthly_stats.drop("cell").columns
    )


def rank_temperature_swings(
    located_hotels: DataFrame, weather: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` hotels per country and month by range of daily means, then by id."""
    hotels = located_hotels.filter(F.isnotnull("cell")).select(
        place_group_key("country"), "id", "cell"
    )
    # Hotels in a cell have the same swing, so only the lowest `top_n` ids per cell can qualify.
    rank_in_cell = F.row_number().over(
        Window.partitionBy("country", "cell").orderBy("id")
    )
    candidates = (
        hotels.distinct()
        .withColumn("place", rank_in_cell)
        .filter(F.col("place") <= top_n)
    )
    swings = _aggregate_monthly_cells(weather).select(
        "cell",
        cell_name("cell").alias("geohash"),
        "year_month",
        F.round(F.col("max_c") - F.col("min_c"), 6).alias("swing_c"),
    )
    ranking_window = Window.partitionBy("country", "year_month").orderBy(
        F.desc("swing_c"), "id", "cell"
    )
    return (
        skew_join(candidates, swings, ["cell"])
        .withColumn("ranking", F.row_number().over(ranking_window))
        .filter(F.col("ranking") <= top_n)
        .select("country", "year_month", "ranking", "id", "geohash", "swing_c")
    )


def compute_city_country_temperatures(
    located_hotels: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count hotels with weather and aggregate their daily temperatures by city and by country.

    Each distinct (hotel, cell) pair has equal weight. Hotels are pre-aggregated by cell before the
    join to daily means. Only ids that span several cells are retained, so they are counted once.
    """
    location_keys = ["level", "country", "city"]
    levels = F.array(
        F.struct(
            F.lit("city").alias("level"),
            place_group_key("country"),
            place_group_key("city"),
        ),
        F.struct(
            F.lit("country").alias("level"),
            place_group_key("country"),
            F.lit("").alias("city"),
        ),
    )
    hotel_cells = (
        located_hotels.filter(F.isnotnull("cell"))
        .select("id", "cell", F.inline(levels))
        .distinct()
    )
    has_multiple_cells = F.count("*").over(Window.partitionBy(*location_keys, "id")) > 1
    hotel_groups = hotel_cells.withColumn(
        "id", F.when(has_multiple_cells, F.col("id"))
    ).groupBy(*location_keys, "id", "cell")
    weight, mean = F.col("count"), F.col("mean_c")
    single_cell_hotel_count = F.sum(F.when(F.isnull("id"), weight).otherwise(0))
    return (
        fan_out_join(hotel_groups.count(), daily_means(weather))
        .groupBy(*location_keys, "wthr_date")
        .agg(
            (single_cell_hotel_count + F.count_distinct("id")).alias("hotels"),
            (F.sum(weight * mean) / F.sum(weight)).alias("mean_c"),
            F.min(mean).alias("min_c"),
            F.max(mean).alias("max_c"),
        )
    )


def join_weather_as_of(revisions: DataFrame, weather: DataFrame) -> DataFrame:
    """Join daily cell means to the hotel version in effect at the start of each day.

    The join key includes the month, so a version matches only months in its validity period.
    """

    def to_month_index(day: Column | str) -> Column:
        date = F.date_from_unix_date(day)
        return 12 * F.year(date) + F.month(date)

    means = materialize(
        daily_means(weather).withColumn("day", to_epoch_day()), "daily-means"
    )
    min_month, max_month = means.agg(
        F.min(to_month_index("day")), F.max(to_month_index("day"))
    ).first()
    start_month = F.greatest(to_month_index("from_day"), F.lit(min_month or 0))
    end_month = F.least(to_month_index(F.col("until_day") - 1), F.lit(max_month or 0))
    versions = (
        build_daily_versions(revisions)
        .filter(F.isnotnull("cell") & (start_month <= end_month))
        .withColumn("month", F.explode(F.sequence(start_month, end_month)))
        .withColumn("cell_month", F.struct("cell", "month"))
    )
    join_key = F.struct("cell", to_month_index("day").alias("month"))
    daily_weather = means.withColumns(
        {"geohash": cell_name("cell"), "cell_month": join_key}
    ).drop("cell")
    day = F.col("day")
    is_effective = (day >= F.col("from_day")) & (
        F.isnull("until_day") | (day < F.col("until_day"))
    )
    return (
        fan_out_join(versions, daily_weather, "cell_month")
        .filter(is_effective)
        .select("id", "wthr_date", "revision_id", "name", "geohash", "mean_c")
    )


def _aggregate_monthly_cells(weather: DataFrame) -> DataFrame:
    return (
        daily_means(weather)
        .groupBy("cell", year_month())
        .agg(
            F.count("*").alias("days"),
            F.avg("mean_c").alias("mean_c"),
            F.min("mean_c").alias("min_c"),
            F.max("mean_c").alias("max_c"),
            F.count_if(is_frost("mean_c")).alias("frost_days"),
        )
    )
