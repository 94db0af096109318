"""Weather data quality reports: partition errors, late data, bad values, outliers and reissues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.coordinates import is_finite
from geoenrich.functions.dates import (
    as_date,
    date_parts,
    partition_path,
    is_real_date,
    year_month,
)
from geoenrich.functions.geohash import cell_name
from geoenrich.functions.temperatures import (
    PLAUSIBLE_RANGE_C,
    PLAUSIBLE_RANGE_F,
    units_agree,
)
from geoenrich.operators.joins import skew_join
from geoenrich.operators.medians import with_median_and_mad
from geoenrich.operators.readings import (
    daily_means,
    collect_distinct_dates,
    has_finite_coordinates,
    aggregate_by_date,
    filter_located_readings,
    filter_plausible_readings,
)
from geoenrich.sources.storage import materialize


def summarise_archive_partitions(archive: DataFrame) -> DataFrame:
    """Report rows, distinct date strings, misfiled rows and last delivery per archive partition."""
    partition_cols = ["year", "month", "day"]
    date_stats = archive.groupBy(*partition_cols, "wthr_date").agg(
        F.count("*").alias("readings"), F.max("delivered_at").alias("delivered_at")
    )
    in_correct_partition = F.col("wthr_date") == F.format_string(
        "%04d-%02d-%02d", *partition_cols
    )
    return date_stats.groupBy(partition_cols).agg(
        F.sum("readings").alias("readings"),
        F.count("wthr_date").alias("dates"),
        F.sum(F.when(in_correct_partition, 0).otherwise(F.col("readings"))).alias(
            "misfiled"
        ),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def build_date_catalog(weather: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Count rows per date string (null as ''), adding partition path and delays for valid dates."""
    arrivals = weather.groupBy(
        F.coalesce("wthr_date", F.lit("")).alias("wthr_date"),
        F.col("delivered_at").cast("date").alias("arrived"),
    ).count()
    is_valid = is_real_date()
    delay = F.when(is_valid, F.datediff("arrived", as_date()))
    date_stats = arrivals.groupBy("wthr_date").agg(
        F.sum("count").alias("readings"),
        F.sum((delay > late_after_days).cast("int") * F.col("count")).alias(
            "late_readings"
        ),
        F.max(delay).alias("max_delay_days"),
    )
    return date_stats.select(
        "wthr_date",
        is_valid.alias("is_valid"),
        *(
            F.when(is_valid, part).alias(f"date_{name}")
            for name, part in date_parts().items()
        ),
        F.when(is_valid, partition_path(date_parts())).alias("folder"),
        "readings",
        "late_readings",
        "max_delay_days",
    )


def compute_delivery_delays(weather: DataFrame) -> DataFrame:
    """Count usable readings per month and `delay_days`, with the cumulative share delivered.

    This shows how long to wait before a date is complete enough to publish.
    """
    arrivals = filter_located_readings(weather).withColumn(
        "arrived", F.col("delivered_at").cast("date")
    )
    counts = (
        aggregate_by_date(arrivals, ["arrived"])
        .groupBy(year_month(), F.datediff("arrived", as_date()).alias("delay_days"))
        .agg(F.sum("readings").alias("readings"))
    )
    month_window = Window.partitionBy("year_month")
    cumulative_share = F.sum("readings").over(
        month_window.orderBy("delay_days")
    ) / F.sum("readings").over(month_window)
    return counts.withColumn("arrived_share", cumulative_share)


def audit_temperatures(weather: DataFrame) -> DataFrame:
    """Count each site's readings by first failed temperature check, or as `sound` if all pass."""
    celsius = F.col("avg_tmpr_c")
    fahrenheit = F.col("avg_tmpr_f")
    error_conditions = {
        "both_missing": celsius.isNull() & fahrenheit.isNull(),
        "one_missing": celsius.isNull() | fahrenheit.isNull(),
        "implausible": ~(
            celsius.between(*PLAUSIBLE_RANGE_C) & fahrenheit.between(*PLAUSIBLE_RANGE_F)
        ),
        "mismatched": ~units_agree(fahrenheit, celsius),
    }
    count_exprs = [
        F.count_if(F.col("state") == state).alias(state)
        for state in (*error_conditions, "sound")
    ]
    return (
        weather.filter(has_finite_coordinates())
        .withColumn("state", first_matching_label(error_conditions, otherwise="sound"))
        .groupBy("lat", "lng")
        .agg(F.count("*").alias("readings"), *count_exprs)
    )


def compute_site_bias(
    weather: DataFrame, min_days: int = 10, min_bias_c: float = 1.5
) -> DataFrame:
    """Return each site's bias relative to its cell, with the standard deviation and a `verdict`.

    A miscalibrated sensor escapes outlier detection but shifts its cell's mean every day. Sites are
    compared with the cell's median, which is robust to such a sensor, on days with three or more
    sites; at least `min_days` such days are required. A site is 'warm' or 'cold' if the magnitude
    of `bias_c` exceeds `min_bias_c` by more than three standard errors, and 'sound' otherwise.
    """
    keys = ["wthr_date", "cell"]
    means = daily_means(weather, by=["cell", "lat", "lng"]).withColumnRenamed(
        "mean_c", "value"
    )
    site_days = materialize(means.withColumn("count", F.lit(1)), "site-days")
    deviation = F.col("value") - F.col("median")
    bias = F.col("bias_c")
    threshold = min_bias_c + 3 * F.col("sd_c") / F.sqrt("days")
    bias_label = first_matching_label(
        {"warm": bias > threshold, "cold": bias < -threshold}, otherwise="sound"
    )
    return (
        with_median_and_mad(site_days, keys, min_count=3)
        .groupBy("lat", "lng", "cell")
        .agg(
            F.count("*").alias("days"),
            F.avg(deviation).alias("bias_c"),
            F.stddev_pop(deviation).alias("sd_c"),
        )
        .filter(F.col("days") >= min_days)
        .select(
            "lat", "lng", cell_name("cell").alias("geohash"), "days", "bias_c", "sd_c"
        )
        .withColumn("verdict", bias_label)
    )


def find_outlier_readings(
    weather: DataFrame,
    *,
    min_readings: int = 5,
    min_degrees: float = 5.0,
    min_mads: float = 6.0,
) -> DataFrame:
    """Return outlier readings with the exact median and MAD of their date and cell.

    An outlier differs from the median by more than both `min_degrees` and `min_mads` times the
    median absolute deviation (MAD). Groups smaller than `min_readings` are skipped. Outliers are
    detected among each group's distinct temperatures, then joined back to the readings.
    """
    keys = ["wthr_date", "cell"]
    readings = filter_located_readings(weather.filter(is_finite("avg_tmpr_c"))).select(
        *keys, "lat", "lng", F.col("avg_tmpr_c").alias("value")
    )
    value_counts = aggregate_by_date(readings, ["cell", "value"]).withColumnRenamed(
        "readings", "count"
    )
    histogram = materialize(value_counts, "histogram")
    value_stats = with_median_and_mad(
        histogram, keys, min_count=min_readings, min_range=min_degrees
    )

    abs_deviation = F.round(F.abs(F.col("value") - F.col("median")), 6)
    is_outlier = (abs_deviation > min_degrees) & (
        abs_deviation > F.round(F.col("mad") * min_mads, 6)
    )
    outlier_values = materialize(
        value_stats.filter(is_outlier).drop("count"), "outlying-values"
    )
    return skew_join(
        readings, outlier_values, [*keys, "value"], key_counts=histogram
    ).select(
        "wthr_date",
        cell_name("cell").alias("geohash"),
        "lat",
        "lng",
        F.col("value").alias("avg_tmpr_c"),
        F.col("median").alias("median_c"),
        F.col("mad").alias("mad_c"),
    )


def diff_reissued_weather(
    weather: DataFrame, reissue: DataFrame, tolerance_c: float = 1e-6
) -> DataFrame:
    """Compare old and new daily cell means on reissued dates; `verdict` holds the change type."""
    original_readings = weather.filter(
        F.col("wthr_date").isin(
            collect_distinct_dates(filter_plausible_readings(reissue))
        )
    )

    def compute_prefixed_means(prefix: str, readings: DataFrame) -> DataFrame:
        column_mapping = {"readings": f"{prefix}_readings", "mean_c": f"{prefix}_c"}
        return daily_means(readings).withColumnsRenamed(column_mapping)

    change_type = first_matching_label(
        {
            "added": F.isnull("old_c"),
            "removed": F.isnull("new_c"),
            "changed": F.abs(F.col("new_c") - F.col("old_c")) > tolerance_c,
        },
        otherwise="same",
    )
    joined = compute_prefixed_means("old", original_readings).join(
        compute_prefixed_means("new", reissue), ["cell", "wthr_date"], "full"
    )
    return joined.fillna(0, ["old_readings", "new_readings"]).select(
        "wthr_date",
        cell_name("cell").alias("geohash"),
        "old_readings",
        "new_readings",
        "old_c",
        "new_c",
        change_type.alias("verdict"),
    )
