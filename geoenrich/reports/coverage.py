"""Coverage and fan-out of the hotel-weather join, derived from counts without running it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.dates import to_epoch_day, format_epoch_day, is_real_date
from geoenrich.functions.geohash import cell_code, cell_name
from geoenrich.operators.hotels import get_hotels_with_coordinates
from geoenrich.operators.joins import skew_join
from geoenrich.operators.readings import aggregate_by_date, filter_located_readings
from geoenrich.sources.storage import materialize


def compute_join_fanout(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the join's output row count per cell, with and without daily pre-aggregation."""
    hotel_counts = (
        get_hotels_with_coordinates(hotels)
        .groupBy("cell")
        .agg(F.count("*").alias("hotel_rows"))
    )
    reading_counts = _count_readings_by_cell(weather).filter(F.col("days") > 0)
    fanout = F.greatest("hotel_rows", F.lit(1))
    return (
        reading_counts.join(hotel_counts, "cell", "full")
        .fillna(0)
        .select(
            cell_name("cell").alias("geohash"),
            "readings",
            "days",
            "hotel_rows",
            (fanout * F.col("readings")).alias("raw_rows"),
            (fanout * F.col("days")).alias("averaged_rows"),
        )
    )


def reconcile_row_counts(located_hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of a run's input hotels, input readings and output rows."""
    hotel_counts = located_hotels.groupBy("cell").agg(
        F.count("*").alias("hotels"), F.count_if(F.col("source") != "own").alias("bad")
    )
    cell_counts = hotel_counts.join(
        _count_readings_by_cell(weather), "cell", "full"
    ).fillna(0, ["hotels", "bad", "readings", "days"])
    hotels = F.col("hotels")
    readings = F.col("readings")
    days = F.col("days")
    is_null_cell = F.isnull("cell")
    metrics = {
        "hotels_in": hotels,
        "hotels_bad": F.col("bad"),
        "hotels_unresolved": F.when(is_null_cell, hotels),
        "readings_in": readings,
        "readings_rejected": F.when(is_null_cell, readings),
        "cell_days": days,
        "hotels_without_weather": F.when(~is_null_cell & (days == 0), hotels),
        "rows_without_hotel": F.when(hotels == 0, days),
        "rows_out": days * F.greatest(hotels, F.lit(1)),
    }
    return cell_counts.agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in metrics.items()
        )
    )


def compute_weather_coverage(
    located_hotels: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count days with and without readings per hotel and cell over the full weather date range."""
    day = F.col("day")
    gap = day - F.lag(day).over(Window.partitionBy("cell").orderBy(day)) - 1
    cell_coverage = materialize(
        aggregate_by_date(filter_located_readings(weather), ["cell"])
        .select("cell", to_epoch_day().alias("day"))
        .withColumn("gap", gap)
        .groupBy("cell")
        .agg(
            F.count("*").alias("days_covered"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
            F.max("gap").alias("inner_gap"),
        ),
        "cell-coverage",
    )
    start_day, end_day = cell_coverage.agg(F.min("first"), F.max("last")).first()
    total_days = 0 if start_day is None else end_day - start_day + 1
    longest_gap = F.greatest(
        "inner_gap", F.col("first") - start_day, end_day - F.col("last")
    )

    hotel_cells = (
        located_hotels.filter(F.isnotnull("cell")).select("id", "cell").distinct()
    )
    return (
        skew_join(hotel_cells, cell_coverage, ["cell"], "left")
        .fillna({"days_covered": 0})
        .select(
            "id",
            cell_name("cell").alias("geohash"),
            "days_covered",
            (total_days - F.col("days_covered")).alias("days_missing"),
            F.coalesce(longest_gap, F.lit(total_days))
            .cast("long")
            .alias("longest_gap"),
            format_epoch_day("first").alias("first_date"),
            format_epoch_day("last").alias("last_date"),
        )
    )


def _count_readings_by_cell(weather: DataFrame) -> DataFrame:
    """Count valid `readings` and distinct `days` per cell; invalid readings get a null cell."""
    return (
        weather.groupBy("wthr_date", cell_code("lat", "lng").alias("cell"))
        .count()
        .withColumn("cell", F.when(is_real_date(), F.col("cell")))
        .groupBy("cell")
        .agg(F.sum("count").alias("readings"), F.count("cell").alias("days"))
    )
