"""Models trained on daily cell means: spatial estimation, forecasting and climate clustering."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.dates import to_epoch_day
from geoenrich.functions.geohash import ALPHABET, PRECISION, cell_name, centre, coarsen
from geoenrich.operators.hotels import get_hotels_with_coordinates
from geoenrich.operators.learning import (
    fit_linear_regression,
    k_means,
    nearest_centroid,
)
from geoenrich.operators.readings import daily_means
from geoenrich.sources.storage import materialize

# Shrinkage strength: the parent area's estimate carries the weight of this many observed cells.
_PRIOR_CELLS = 0.5


def estimate_temperatures(
    weather: DataFrame, hotels: DataFrame, holdout_chars: str
) -> DataFrame:
    """Estimate daily temperatures for hotel cells without weather and for holdout cells.

    Cells whose geohash ends in one of `holdout_chars` are excluded from training and returned with
    `actual_c` for evaluation. The model is a regression on latitude and season, corrected by the
    same day's residuals in successively smaller enclosing geohash areas.
    """
    observed = materialize(
        daily_means(weather).select(
            "cell", "wthr_date", F.col("mean_c").alias("actual_c")
        ),
        "daily-means",
    )
    unobserved = (
        get_hotels_with_coordinates(hotels)
        .select("cell")
        .distinct()
        .join(observed.select("cell").distinct(), "cell", "left_anti")
        .withColumn("dates", observed.agg(F.collect_set("wthr_date")).scalar())
        .select("cell", F.explode("dates").alias("wthr_date"))
    )
    is_holdout = (
        F.col("cell")
        .bitwiseAND(31)
        .isin([ALPHABET.index(char) for char in holdout_chars])
    )
    is_train = F.isnotnull("actual_c") & ~is_holdout
    inputs = {
        "north": centre("cell")[0] / 90,
        "season": to_epoch_day() * (2 * math.pi / 365.25),
    }
    scaled_lat = F.col("north")
    season = F.col("season")
    features = [
        scaled_lat,
        F.abs(scaled_lat),
        scaled_lat * scaled_lat,
        scaled_lat * F.sin(season),
        scaled_lat * F.cos(season),
    ]
    baseline = fit_linear_regression(
        observed.filter(is_train).withColumns(inputs), features, F.col("actual_c")
    )

    predictions = observed.unionByName(
        unobserved, allowMissingColumns=True
    ).withColumns(inputs)
    predictions = predictions.withColumn("predicted_c", baseline)
    residual = F.when(is_train, F.col("actual_c") - F.col("predicted_c"))
    area_cols = []
    for precision in range(1, PRECISION):
        # An area has at most 32^3 cells, and nesting the keys lets all windows share one shuffle.
        area_cols.append(f"area_{precision}")
        area_window = Window.partitionBy("wthr_date", *area_cols)
        correction = F.sum(residual).over(area_window) / (
            F.count(residual).over(area_window) + _PRIOR_CELLS
        )
        predictions = predictions.withColumn(
            area_cols[-1], coarsen("cell", PRECISION, precision)
        ).withColumn(
            "predicted_c", F.col("predicted_c") + F.coalesce(correction, F.lit(0.0))
        )
    return predictions.filter(~is_train).select(
        cell_name("cell").alias("geohash"), "wthr_date", "actual_c", "predicted_c"
    )


def forecast_next_day(weather: DataFrame, test_start_date: str) -> DataFrame:
    """Return one-day-ahead forecasts from `test_start_date` onward, trained on earlier dates.

    A date is included only if its cell has a mean for each of the three preceding days. The daily
    change is regressed on the previous day's differences from the two days before it, from the
    three-day median (robust to one faulty day) and from the 14-day rolling mean.
    """
    cell_window = Window.partitionBy("cell").orderBy("day")
    history_cols = {
        "recent": F.array(
            *(F.lag("mean_c", offset).over(cell_window) for offset in (1, 2, 3))
        ),
        "fortnight": F.avg("mean_c").over(cell_window.rangeBetween(-14, -1)),
        "unbroken": F.col("day") - F.lag("day", 3).over(cell_window) == 3,
    }
    series = (
        daily_means(weather).withColumn("day", to_epoch_day()).withColumns(history_cols)
    )
    examples = materialize(
        series.filter("unbroken").select(
            "cell", "wthr_date", "mean_c", "recent", "fortnight"
        ),
        "forecast-examples",
    )
    lag_1, lag_2, lag_3 = (F.col("recent")[offset] for offset in range(3))
    baselines = [lag_2, lag_3, F.sort_array("recent")[1], F.col("fortnight")]
    is_test = F.col("wthr_date") >= test_start_date
    predicted_change = fit_linear_regression(
        examples.filter(~is_test),
        [baseline - lag_1 for baseline in baselines],
        F.col("mean_c") - lag_1,
    )
    return examples.filter(is_test).select(
        cell_name("cell").alias("geohash"),
        "wthr_date",
        F.col("mean_c").alias("actual_c"),
        lag_1.alias("previous_c"),
        (lag_1 + predicted_change).alias("predicted_c"),
    )


def cluster_climate_zones(
    weather: DataFrame, count: int = 6, min_days: int = 10
) -> DataFrame:
    """Cluster cells by the mean and standard deviation of their daily means; zone 0 is coldest."""
    cell_stats = materialize(
        daily_means(weather)
        .groupBy("cell")
        .agg(
            F.count("*").alias("days"),
            F.avg("mean_c").alias("mean_c"),
            F.stddev_pop("mean_c").alias("sd_c"),
        )
        .filter(F.col("days") >= min_days),
        "cell-climates",
    )
    centroids = k_means(cell_stats, "mean_c", "sd_c", count)
    return cell_stats.withColumn(
        "centre", nearest_centroid("mean_c", "sd_c", centroids)
    ).select(
        cell_name("cell").alias("geohash"),
        "mean_c",
        "sd_c",
        "centre.zone",
        F.col("centre.x").alias("centre_mean_c"),
        F.col("centre.y").alias("centre_sd_c"),
    )
