"""Temperature time series for each geohash cell.

Window functions run over daily means, so each window partition has at most one row per day,
regardless of how many readings the cell has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geoenrich.functions.dates import to_epoch_day, format_epoch_day, year_month
from geoenrich.functions.geohash import cell_code, cell_name
from geoenrich.functions.temperatures import is_frost
from geoenrich.operators.hotels import get_hotels_with_coordinates
from geoenrich.operators.readings import daily_means, filter_plausible_readings


def compute_moving_average(weather: DataFrame) -> DataFrame:
    """Return daily means with a trailing seven-calendar-day average and day-over-day change."""
    week_window = _cell_day_window().rangeBetween(-6, 0)
    previous_day_window = _cell_day_window().rangeBetween(-1, -1)
    return _build_daily_series(weather).select(
        cell_name("cell").alias("geohash"),
        "wthr_date",
        "mean_c",
        F.count("*").over(week_window).cast("int").alias("window_days"),
        F.avg("mean_c").over(week_window).alias("week_mean_c"),
        (F.col("mean_c") - F.first("mean_c").over(previous_day_window)).alias(
            "change_c"
        ),
    )


def interpolate_missing_days(weather: DataFrame) -> DataFrame:
    """Fill missing days between each cell's first and last date by linear interpolation."""
    segments = _build_daily_series(weather).withColumns(
        {
            "span": F.coalesce(
                F.lead("day").over(_cell_day_window()) - F.col("day"), F.lit(1)
            ),
            "rise": F.coalesce(
                F.lead("mean_c").over(_cell_day_window()) - F.col("mean_c"), F.lit(0.0)
            ),
        }
    )
    step, span = F.col("step"), F.col("span")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        cell_name("cell").alias("geohash"),
        format_epoch_day(F.col("day") + step).alias("wthr_date"),
        (F.col("mean_c") + F.col("rise") * step / span).alias("mean_c"),
        F.when(step == 0, 0).otherwise(span - 1).alias("gap_days"),
    )


def find_frost_spells(
    weather: DataFrame, hotels: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive frost days per cell, with its hotel count."""
    # Gaps and islands: day minus row number is constant within a run of consecutive days.
    spell_id = F.col("day") - F.row_number().over(_cell_day_window())
    spells = (
        _build_daily_series(weather)
        .filter(is_frost("mean_c"))
        .withColumn("spell", spell_id)
        .groupBy("cell", "spell")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.count("*").cast("int").alias("days"),
            F.min("mean_c").alias("lowest_c"),
        )
        .filter(F.col("days") >= min_days)
    )
    hotel_counts = (
        get_hotels_with_coordinates(hotels)
        .groupBy("cell")
        .agg(F.count_distinct("id").alias("hotels"))
    )
    return spells.join(hotel_counts, "cell", "left").select(
        cell_name("cell").alias("geohash"),
        format_epoch_day("first").alias("first_date"),
        format_epoch_day("last").alias("last_date"),
        "days",
        "lowest_c",
        F.coalesce("hotels", F.lit(0)).alias("hotels"),
    )


def fit_temperature_trend(weather: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares line to each cell's daily means; return its slope, intercept and RMSE."""
    cell_window = Window.partitionBy("cell")
    with_coefficients = (
        _build_daily_series(weather)
        .withColumn("elapsed", F.col("day") - F.min("day").over(cell_window))
        .withColumns(
            {
                "slope_c_per_day": F.regr_slope("mean_c", "elapsed").over(cell_window),
                "start_c": F.regr_intercept("mean_c", "elapsed").over(cell_window),
            }
        )
    )
    # Compute RMSE from the residuals: subtracting variances loses precision on a near-perfect fit.
    residual = (
        F.col("mean_c") - F.col("start_c") - F.col("slope_c_per_day") * F.col("elapsed")
    )
    fits = with_coefficients.groupBy("cell", "slope_c_per_day", "start_c").agg(
        F.count("*").alias("days"), F.sqrt(F.avg(residual * residual)).alias("rmse_c")
    )
    return fits.filter(F.col("days") >= min_days).select(
        cell_name("cell").alias("geohash"),
        "days",
        "slope_c_per_day",
        "start_c",
        "rmse_c",
    )


def compute_temperature_quantiles(
    weather: DataFrame, area_precision: int = 2
) -> DataFrame:
    """Compute the exact min and max and approximate percentiles per area and month.

    The 5th, 50th and 95th percentiles have a rank error of at most 0.1%.
    """
    quantiles = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    area_stats = (
        filter_plausible_readings(weather)
        .groupBy(cell_code("lat", "lng", area_precision).alias("area"), year_month())
        .agg(
            F.count("*").alias("readings"),
            F.min("avg_tmpr_c").alias("min_c"),
            F.percentile_approx("avg_tmpr_c", list(quantiles.values()), 1000).alias(
                "points"
            ),
            F.max("avg_tmpr_c").alias("max_c"),
        )
    )
    return area_stats.select(
        cell_name("area", area_precision).alias("area"),
        "year_month",
        "readings",
        "min_c",
        *(F.col("points")[index].alias(name) for index, name in enumerate(quantiles)),
        "max_c",
    )


def _build_daily_series(weather: DataFrame) -> DataFrame:
    return daily_means(weather).withColumn("day", to_epoch_day())


def _cell_day_window() -> WindowSpec:
    return Window.partitionBy("cell").orderBy("day")
