"""An exact geospatial k-nearest-neighbour join whose cost does not grow with density.

A grid join compares each point with every target within the search radius, which is quadratic in
dense areas. This join indexes targets in a hierarchical grid of cubes and, for each point, prunes
the cubes that cannot contain one of its nearest targets. Nearby points are processed in the same
task, so their many candidate pairs with cubes and targets are never shuffled.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geoenrich.functions import sphere
from geoenrich.functions.columns import as_column, built_once
from geoenrich.functions.geohash import MAX_PRECISION, cell_code
from geoenrich.operators.joins import block_join, assign_range_blocks
from geoenrich.session import get_shuffle_parallelism
from geoenrich.sources.storage import materialize

_POINT_COLUMNS = ("latitude", "longitude")
# The cube edge length shrinks by this factor at each level.
_SPLIT_FACTOR = 4
# Deep enough to separate any two positions that are distinct in double precision.
_MAX_DEPTH = 22


def find_nearest_targets(
    points: DataFrame,
    targets: DataFrame,
    *,
    within_km: float,
    count: int = 1,
    cube_targets: int = 64,
    block_points: int = 10_000,
) -> DataFrame:
    """Find the `count` nearest targets for each distinct (latitude, longitude) in `points`.

    Targets must be unique on (lat, lng), and all coordinates must be in range. Distances are
    compared in whole metres, with ties broken by the target's columns from left to right. Returns
    the point, the target's columns and `distance_km`. The search radius is `within_km`, and points
    with no target inside it are omitted.

    Cubes are split until none has more than `cube_targets` targets, and each task processes about
    `block_points` points. Neither setting affects the result.
    """
    target_positions = materialize(
        targets.select(
            F.struct(*targets.columns, sphere.position("lat", "lng").alias("at")).alias(
                "target"
            )
        ),
        "targets",
    )
    cube_sizes = [
        2.001 * within_km / _SPLIT_FACTOR**level for level in range(_MAX_DEPTH + 1)
    ]
    depth = _choose_grid_depth(target_positions, cube_sizes, cube_targets)

    distinct_points = materialize(points.select(*_POINT_COLUMNS).distinct(), "points")
    num_blocks = max(
        get_shuffle_parallelism(points.sparkSession),
        math.ceil(distinct_points.count() / block_points),
    )
    blocked_points = assign_range_blocks(
        distinct_points,
        num_blocks,
        cell_code(*_POINT_COLUMNS, MAX_PRECISION),
        *_POINT_COLUMNS,
    )

    frontier = _find_cubes_in_range(blocked_points, within_km, cube_sizes[0])
    for cube_size, subcube_size in itertools.pairwise(cube_sizes[: depth + 1]):
        candidates = block_join(
            frontier,
            _summarize_subcubes(target_positions, cube_size, subcube_size),
            ["cube"],
            num_blocks,
        )
        frontier = materialize(_prune_subcubes(candidates, within_km, count), "search")

    leaf_targets = target_positions.withColumn(
        "cube", sphere.cube_of("target.at", cube_sizes[depth])
    )
    return (
        block_join(frontier, leaf_targets, ["cube"], num_blocks)
        .withColumn("distance_km", sphere.distance_km("at", "target.at"))
        .filter(_in_bounds("distance_km", within_km))
        .withColumn("place", F.row_number().over(_nearest_first_window()))
        .filter(F.col("place") <= count)
        .select(
            *_POINT_COLUMNS,
            *(f"target.{name}" for name in targets.columns),
            "distance_km",
        )
    )


def _choose_grid_depth(
    target_positions: DataFrame, cube_sizes: list[float], cube_targets: int
) -> int:
    """Find the first level where no cube exceeds `cube_targets`, checking a few levels per pass."""
    for start in range(0, _MAX_DEPTH, 4):
        candidate_sizes = cube_sizes[start : min(start + 4, _MAX_DEPTH)]
        exploded = target_positions.select(
            "target.at", F.explode(F.lit(candidate_sizes)).alias("edge")
        )
        target_counts = exploded.groupBy(
            "edge", sphere.cube_of("at", F.col("edge"))
        ).count()
        num_overfull_levels = (
            target_counts.filter(F.col("count") > cube_targets)
            .select("edge")
            .distinct()
            .count()
        )
        if num_overfull_levels < len(candidate_sizes):
            return start + num_overfull_levels
    return _MAX_DEPTH


def _find_cubes_in_range(
    points: DataFrame, within_km: float, cube_size: float
) -> DataFrame:
    low, high = (
        sphere.cube_of("at", cube_size, offset) for offset in (-within_km, within_km)
    )
    return (
        points.withColumn("at", sphere.position("latitude", "longitude"))
        .withColumns({"low": low, "high": high})
        .withColumn("cube", F.explode(sphere.cubes_between("low", "high")))
        .withColumn("bound", _to_metres(F.lit(within_km)))
        .drop("low", "high")
    )


def _summarize_subcubes(
    target_positions: DataFrame, cube_size: float, subcube_size: float
) -> DataFrame:
    """Return each subcube's target bounding box and its first target in tie-break order."""
    return target_positions.groupBy(
        sphere.cube_of("target.at", cube_size).alias("cube"),
        sphere.cube_of("target.at", subcube_size).alias("part"),
    ).agg(
        F.min("target").alias("target"), sphere.bounding_box("target.at").alias("box")
    )


def _prune_subcubes(candidates: DataFrame, within_km: float, count: int) -> DataFrame:
    """Drop subcubes whose minimum possible distance ranks behind `count` known targets."""

    def sort_key(kilometres: str) -> Column:
        return F.struct(_to_metres(kilometres).alias("metres"), "target")

    unbounded_window = _nearest_first_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumn("spot", sphere.point_bounding_box("at"))
        .withColumn("least_km", sphere.least_km("spot", "box"))
        .filter(_in_bounds("least_km", within_km))
        .withColumn("distance_km", sphere.distance_km("at", "target.at"))
        .withColumn(
            "last", F.nth_value(sort_key("distance_km"), count).over(unbounded_window)
        )
        .filter(F.isnull("last") | (sort_key("least_km") <= F.col("last")))
        .withColumn("bound", F.least("bound", "last.metres"))
        .select("block", *_POINT_COLUMNS, "at", "bound", F.col("part").alias("cube"))
    )


def _in_bounds(kilometres: str, within_km: float) -> Column:
    """Return whether a distance is within the search radius and the `bound` from known targets."""
    return (F.col(kilometres) <= within_km) & (_to_metres(kilometres) <= F.col("bound"))


def _nearest_first_window() -> WindowSpec:
    return Window.partitionBy("block", *_POINT_COLUMNS).orderBy(
        _to_metres("distance_km"), "target"
    )


@built_once
def _to_metres(kilometres: Column | str) -> Column:
    return F.floor(as_column(kilometres) * 1000 + 0.5)
