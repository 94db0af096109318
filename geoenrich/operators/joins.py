"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and never on the nullable side of an outer join. Hotels per cell are skewed in the cases it misses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.session import fits_broadcast, get_shuffle_partitions
from geoenrich.sources.storage import materialize

# Salt only the largest keys to bound the hot key list. Any other key has under 0.1% of the rows.
_SPLIT_KEYS = 1_000
_MAX_SHARDS = 4_096


def skew_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    shard_rows: int = 10_000,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `skewed_df`, which may have hot keys, to `other_df`, which has few rows per key.

    If Spark can broadcast a side, there is no shuffle and skew is harmless. Otherwise each hot key
    is salted into shards of about `shard_rows` rows, and its matching rows are replicated to each.
    `how` is 'inner' or 'left'. Pass precomputed `key_counts` for `skewed_df` (the join keys and a
    `count`) to skip the counting pass.
    """
    broadcast_candidates = {"inner": [other_df, skewed_df], "left": [other_df]}[how]
    if any(map(fits_broadcast, broadcast_candidates)):
        return skewed_df.join(other_df, keys, how)
    salted, replicated = _salt_join_inputs(
        skewed_df, other_df, keys, shard_rows, key_counts
    )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    how: str,
    shard_rows: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like `skew_join`, but force a sort-merge join even if a side could be broadcast."""
    salted, replicated = _salt_join_inputs(
        skewed_df, other_df, keys, shard_rows, key_counts
    )
    return salted.join(replicated.hint("merge"), [*keys, "_shard"], how).drop("_shard")


def fan_out_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str = "cell",
    per: str = "wthr_date",
    *,
    shard_rows: int = 2_000,
) -> DataFrame:
    """Inner join like `skew_join`, where `other_df` has one row for each (`key`, `per`) pair.

    Spark would size the tasks by their input, which here is a small fraction of their output, so
    the join is spread over all of the session's shuffle partitions.
    """

    def repartition(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)

    if fits_broadcast(skewed_df):
        return F.broadcast(skewed_df).join(repartition(other_df, [key, per]), key)
    if fits_broadcast(other_df):
        return repartition(skewed_df, skewed_df.columns).join(
            F.broadcast(other_df), key
        )
    salted, replicated = _salt_join_inputs(skewed_df, other_df, [key], shard_rows)
    join_keys = [key, "_shard"]
    return (
        repartition(salted, join_keys)
        .join(repartition(replicated, join_keys), join_keys)
        .drop("_shard")
    )


def assign_range_blocks(
    rows: DataFrame, num_blocks: int, *order: Column | str
) -> DataFrame:
    """Range-partition rows by `order` and materialize them with the partition id as `block`.

    Blocks are roughly equal in size, and rows that tie on `order` share a block.
    """
    partitioned = rows.repartitionByRange(num_blocks, *order)
    return materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )


def block_join(
    blocked_df: DataFrame, other_df: DataFrame, keys: list[str], num_blocks: int
) -> DataFrame:
    """Inner join the output of `assign_range_blocks` to `other_df`, with one task per block.

    Each `other_df` row is sent once to each block that needs it, however many rows it matches
    there. The result can be grouped by `block` and any other columns without another shuffle.
    """
    replicated = blocked_df.select("block", *keys).distinct().join(other_df, keys)
    left, right = (
        df.repartitionById(num_blocks, "block") for df in (blocked_df, replicated)
    )
    return left.join(right.hint("merge"), ["block", *keys])


def _salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    shard_rows: int,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt `skewed_df` with a `_shard` and replicate `other_df` rows to all shards of their key."""
    counts = skewed_df.groupBy(keys).count() if key_counts is None else key_counts
    num_shards = F.least(F.ceil(F.col("count") / shard_rows), F.lit(_MAX_SHARDS))
    hot_keys = (
        counts.filter(F.col("count") > shard_rows)
        .orderBy(F.desc("count"), *keys)
        .limit(_SPLIT_KEYS)
        .select(F.struct(*keys).alias("_key"), num_shards.alias("_shards"))
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        # Join on a struct so that null keys match and are salted like any other hot key.
        joined = df.withColumn("_key", F.struct(*keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.drop("_key").fillna({"_shards": 1})

    # The partition id spreads duplicate rows and, unlike a random salt, is stable across retries.
    salt = F.xxhash64(F.spark_partition_id(), *skewed_df.columns)
    all_shards = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    return (
        with_shard_count(skewed_df)
        .withColumn("_shard", F.pmod(salt, "_shards"))
        .drop("_shards"),
        with_shard_count(other_df).withColumn("_shard", all_shards).drop("_shards"),
    )
