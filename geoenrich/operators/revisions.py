"""Upsert hotel revisions and build their change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.coordinates import decimal_degrees
from geoenrich.functions.geohash import cell_code, cell_name
from geoenrich.operators.hotels import COORDINATE_COLUMNS
from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize


def revision_order_key() -> Column:
    """Return the sort key for a hotel's revisions: effective time, then revision id."""
    return F.struct("revised_at", "revision_id")


def with_null_revision(hotels: DataFrame) -> DataFrame:
    """Add null revision metadata to the initial hotel rows, so they sort before any revision."""
    fields = schemas.get_column_types(schemas.REVISION_METADATA).items()
    return hotels.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in fields}
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per id, aggregating to combine hot keys before the shuffle."""
    latest = F.max_by(F.struct(*revisions.columns), revision_order_key())
    return revisions.groupBy("id").agg(latest.alias("newest")).select("newest.*")


def get_newer_revisions(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision per id, unless `target` already has it or a newer one."""
    existing = target.filter(F.isnotnull("revision_id")).select(
        "id", revision_order_key().alias("held")
    )
    joined = get_latest_revisions(revisions).join(existing, "id", "left")
    return joined.filter(
        F.isnull("held") | (revision_order_key() > F.col("held"))
    ).drop("held")


def flag_replaced(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Add a `replaced` flag for rows whose id is in `updates`, which must have one row per id."""
    updated_ids = updates.select("id", F.lit(True).alias("replaced"))
    return skew_join(target, updated_ids, ["id"], "left").fillna({"replaced": False})


def upsert_by_id(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `target`, replacing all rows with a matching id and inserting new ids.

    Columns missing from `updates` are null in the upserted rows.
    """
    unchanged = flag_replaced(target, updates).filter(~F.col("replaced"))
    return unchanged.unionByName(updates, allowMissingColumns=True).select(
        target.columns
    )


def build_daily_versions(revisions: DataFrame) -> DataFrame:
    """Return the revisions in effect at any midnight, with their `cell` and validity range.

    `from_day` is the first such day, in days since the epoch. `until_day` is the next version's
    `from_day`, or null. Deduplicating to one revision per id and day first limits each window
    partition to one row per day.
    """
    revision_date = F.col("revised_at").cast("date")
    after_midnight = F.col("revised_at") > revision_date.cast("timestamp_ntz")
    version = F.struct("revision_id", "name", "cell")
    return (
        _with_revision_cell(revisions)
        .groupBy(
            "id",
            (F.unix_date(revision_date) + after_midnight.cast("int")).alias("from_day"),
        )
        .agg(F.max_by(version, revision_order_key()).alias("version"))
        .withColumn(
            "until_day",
            F.lead("from_day").over(Window.partitionBy("id").orderBy("from_day")),
        )
        .select("id", "from_day", "until_day", "version.*")
    )


def build_cell_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period a hotel was in a cell.

    A null cell counts as its own value, and the highest revision id breaks timestamp ties. One
    hotel may have a third of all revisions, so no window spans a hotel's full history. Revisions
    are range-partitioned into evenly sized blocks and merged into periods within each block. Only
    the periods at block boundaries are then merged across blocks.
    """
    deduplicated = (
        _with_revision_cell(revisions)
        .groupBy("id", F.col("revised_at").alias("valid_from"))
        .agg(F.max_by("cell", "revision_id").alias("cell"))
    )
    blocks = deduplicated.repartitionByRange("id", "valid_from").withColumns(
        {
            "block": F.spark_partition_id(),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "revisions": F.lit(1),
        }
    )
    block_periods = materialize(_merge_periods(blocks, ["id", "block"]), "periods")
    is_boundary = (F.col("period") == 1) | F.isnull("valid_to")
    periods = (
        block_periods.filter(~is_boundary)
        .drop("block")
        .unionByName(_merge_periods(block_periods.filter(is_boundary), ["id"]))
    )
    return periods.select(
        "id", "valid_from", "valid_to", cell_name("cell").alias("geohash"), "revisions"
    )


def _merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Close each open-ended period at the start of the next, merging them if their cells match."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_open_ended = F.isnull("valid_to")
    continues_previous = F.lag(is_open_ended, 1, False).over(window) & F.col(
        "cell"
    ).eqNullSafe(F.lag("cell").over(window))
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        periods.withColumns({"starts": ~continues_previous, "valid_to": valid_to})
        .withColumn("period", F.count_if("starts").over(window))
        .groupBy(*keys, "period", "cell")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("revisions").alias("revisions"),
        )
    )


def _with_revision_cell(revisions: DataFrame) -> DataFrame:
    parsed = revisions.withColumns(
        {name: decimal_degrees(name) for name in COORDINATE_COLUMNS}
    )
    return parsed.withColumn("cell", cell_code(*COORDINATE_COLUMNS))
