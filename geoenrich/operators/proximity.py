"""Build a proximity graph without enumerating every pair of nearby points."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import sphere
from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize

# A cube's diagonal is just under the distance threshold, so linked points are at most two cubes
# apart on each axis.
_CUBES_PER_DISTANCE = 1.75
_NEIGHBOUR_RADIUS = 2
# Cubes are joined to their neighbours within blocks of this many cubes per axis.
_BLOCK_SIZE = 8
# The cube edge length shrinks by this factor at each level, down to the limit of double precision.
_SPLIT_FACTOR = 4
_MAX_DEPTH = 20


def build_proximity_edges(points: DataFrame, within_km: float) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `within_km`.

    `points` has `id`, `label`, `latitude` and `longitude`. Only points with equal labels are
    linked. All points in a cube are within range of each other, so each is linked to the cube's
    lowest id, its anchor. Two nearby cubes are linked if their bounding boxes guarantee a pair
    within range. If the boxes are inconclusive, both cubes are split until the pair is resolved.
    """
    cube_size = within_km / _CUBES_PER_DISTANCE
    positions = points.select(
        "id", "label", sphere.position("latitude", "longitude").alias("at")
    )
    positions = positions.withColumn("cube", sphere.cube_of("at", cube_size))
    cubes = materialize(
        positions.groupBy("label", "cube").agg(
            F.min("id").alias("anchor"),
            (F.min("id") < F.max("id")).alias("shared"),
            sphere.bounding_box("at").alias("box"),
        ),
        "cubes",
    )
    anchors = cubes.filter("shared").select("label", "cube", "anchor")
    members = skew_join(positions.drop("at"), anchors, ["label", "cube"])
    edge_dfs = [members.select(F.col("anchor").alias("a"), F.col("id").alias("b"))]

    pairs = _find_nearby_cube_pairs(cubes)
    for level in range(_MAX_DEPTH + 1):
        is_match = sphere.greatest_km("a_box", "b_box") <= within_km
        if level == _MAX_DEPTH:
            is_match = sphere.distance_km("a_box.low", "b_box.low") <= within_km
        candidates = pairs.filter(sphere.least_km("a_box", "b_box") <= within_km)
        evaluated = materialize(
            candidates.select(
                "label", "a", "b", "a_cube", "b_cube", is_match.alias("proven")
            ),
            "pairs",
        )
        edge_dfs.append(evaluated.filter("proven").select("a", "b").distinct())
        unresolved = evaluated.filter(~F.col("proven")).join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if level == _MAX_DEPTH or unresolved.isEmpty():
            break
        cube_size /= _SPLIT_FACTOR
        positions = _split_cubes(positions, unresolved, cube_size)
        pairs = _expand_to_subcube_pairs(unresolved, positions)
    return reduce(DataFrame.unionByName, edge_dfs)


def _find_nearby_cube_pairs(cubes: DataFrame) -> DataFrame:
    """Return candidate pairs of cubes that share a block. Cubes per block are bounded."""

    def block_key(offset: int) -> Column:
        return sphere.cube_of("cube", _BLOCK_SIZE, offset)

    def build_join_side(side: str, blocks: Column) -> DataFrame:
        renames = {"anchor": side, "cube": f"{side}_cube", "box": f"{side}_box"}
        return block_ranges.select(
            "label", *renames, blocks.alias("block")
        ).withColumnsRenamed(renames)

    block_ranges = cubes.withColumns(
        {"low": block_key(-_NEIGHBOUR_RADIUS), "high": block_key(_NEIGHBOUR_RADIUS)}
    )
    nearby_blocks = F.explode(sphere.cubes_between("low", "high"))
    pairs = build_join_side("a", block_key(0)).join(
        build_join_side("b", nearby_blocks), ["label", "block"]
    )
    return pairs.filter(F.col("a") < F.col("b"))


def _split_cubes(positions: DataFrame, pairs: DataFrame, cube_size: float) -> DataFrame:
    """Keep points in the paired cubes and assign each a smaller `cube`, with parent `whole`."""
    paired_cubes = pairs.select(
        "label", F.explode(F.array("a_cube", "b_cube")).alias("cube")
    ).distinct()
    matched = skew_join(
        positions.select("label", "cube", "at"), paired_cubes, ["label", "cube"]
    )
    subcube_points = matched.withColumns(
        {"whole": F.col("cube"), "cube": sphere.cube_of("at", cube_size)}
    )
    return materialize(subcube_points, "undecided-points")


def _expand_to_subcube_pairs(pairs: DataFrame, subcube_points: DataFrame) -> DataFrame:
    """Expand each pair of cubes into all pairs of their non-empty subcubes."""
    subcubes = subcube_points.groupBy("label", "whole", "cube").agg(
        sphere.bounding_box("at").alias("box")
    )
    for side in ("a", "b"):
        renamed = subcubes.withColumnsRenamed(
            {"cube": f"{side}_cube", "box": f"{side}_box"}
        )
        pairs = pairs.withColumnRenamed(f"{side}_cube", "whole").join(
            renamed, ["label", "whole"]
        )
        pairs = pairs.drop("whole")
    return pairs
