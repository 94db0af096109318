"""Exact medians of groups of any size, computed from their histograms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize


def with_median_and_mad(
    histogram: DataFrame,
    keys: list[str],
    *,
    min_count: int = 1,
    min_range: float = 0.0,
    values_per_task: int = 100_000,
) -> DataFrame:
    """Add each group's `median` and `mad` (median absolute deviation).

    `histogram` has one row per group and finite `value`, with its `count`. Only groups with a
    total count of at least `min_count` and a value range of at least `min_range` are returned.

    Measurements repeat, so even a huge group usually has few distinct values and fits in a window
    partition. Groups with more than `values_per_task` values use `distributed_median` instead.
    """
    is_eligible = (F.sum("count") >= min_count) & (
        F.max("value") - F.min("value") >= min_range
    )
    is_large = F.col("count") > values_per_task
    group_sizes = histogram.groupBy(keys).agg(
        is_eligible.alias("wanted"), F.count("*").alias("count")
    )
    groups = materialize(group_sizes.filter(F.col("wanted") | is_large), "groups")

    def join_on_keys(df: DataFrame, group_df: DataFrame) -> DataFrame:
        return skew_join(df, group_df, keys, key_counts=groups)

    small_group_stats = _windowed_median_and_mad(
        join_on_keys(histogram, groups.filter(~is_large).select(keys)), keys
    )
    large_groups = groups.filter(F.col("wanted") & is_large).select(keys)
    if large_groups.isEmpty():
        return small_group_stats
    medians = materialize(
        distributed_median(join_on_keys(histogram, large_groups), keys), "medians"
    )
    with_median = join_on_keys(histogram, medians)
    deviations = with_median.withColumn(
        "value", F.abs(F.col("value") - F.col("median"))
    )
    mads = distributed_median(deviations, keys).withColumnRenamed("median", "mad")
    return small_group_stats.unionByName(
        join_on_keys(with_median, materialize(mads, "mads"))
    )


def distributed_median(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's `median` of `value`, weighted by `count`.

    Values are range-partitioned into evenly sized blocks, so no task has to hold a whole group.
    Cumulative counts give each block's offset within its group, which locates the middle values.
    """
    blocks = materialize(
        histogram.select(*keys, "value", "count")
        .repartitionByRange(*keys, "value")
        .withColumn("block", F.spark_partition_id()),
        "value-blocks",
    )
    group_window = Window.partitionBy(*keys)
    block_offsets = (
        blocks.groupBy(*keys, "block")
        .agg(F.sum("count").alias("held"))
        .withColumn("total", F.sum("held").over(group_window))
        .withColumn(
            "before", F.sum("held").over(group_window.orderBy("block")) - F.col("held")
        )
    )
    # The middle values are those whose cumulative count range includes the group's midpoint.
    spans_midpoint = F.col("total").between(
        2 * F.col("before"), 2 * (F.col("before") + F.col("held"))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("value")
    running_count = F.sum("count").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(block_offsets.filter(spans_midpoint), [*keys, "block"])
        .withColumns(
            {
                "before": F.col("before") + running_count - F.col("count"),
                "held": F.col("count"),
            }
        )
        .filter(spans_midpoint)
        .groupBy(keys)
        .agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))
    )


def _windowed_median_and_mad(histogram: DataFrame, keys: list[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    weight = F.col("count")
    with_median = histogram.withColumn(
        "median", F.percentile("value", 0.5, weight).over(group_window)
    )
    deviation = F.abs(F.col("value") - F.col("median"))
    return with_median.withColumn(
        "mad", F.percentile(deviation, 0.5, weight).over(group_window)
    )
