"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), except
that each iteration merges all nodes connected within an edge partition, not just direct neighbours.
"""

import math
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize, create_empty_df

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return (node, component, size) for each integer node with an edge (a, b) to another node.

    `component` is the smallest node id in the component. Each iteration shrinks the graph by a
    constant factor in expectation, so the iteration count is logarithmic in the graph's size,
    regardless of its diameter. Each task processes at most about `edges_per_task` edges,
    regardless of component size.
    """
    graph = _normalize_edges(edges)
    mappings = []
    while edge_count := graph.count():
        blocks = graph.repartitionByRange(
            math.ceil(edge_count / edges_per_task), "a", "b"
        )
        roots = blocks.mapInArrow(
            _make_block_root_mapper(seed=len(mappings)),
            "node bigint, root bigint, priority bigint",
        )
        mapping = roots.groupBy("node").agg(F.min_by("root", "priority").alias("root"))
        mappings.append(materialize(mapping, "roots"))
        if edge_count <= edges_per_task:
            break
        graph = _normalize_edges(
            _relabel_nodes(_relabel_nodes(graph, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return create_empty_df(
            edges.sparkSession, "node bigint, component bigint, size bigint"
        )

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(previous_mapping, "root", labels), "labels")
    component_stats = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, component_stats, ["root"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").cast("long").alias("a"),
        F.greatest("a", "b").cast("long").alias("b"),
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct(), "edges")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(F.col("node").alias(column), F.col("root").alias("renamed"))
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _make_block_root_mapper(seed: int) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that maps each node to its component's root within a block."""
    # Multiplying by a random odd number permutes the node order consistently across tasks.
    multiplier = np.int64(random.Random(seed).getrandbits(63) | 1)

    def find_roots(batches: Batches) -> Batches:
        chunks = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not chunks:
            return
        endpoints = np.concatenate(chunks, axis=1).ravel()
        priorities, first_idx, ranks = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        ranks = ranks.reshape(2, -1)
        parent = np.arange(len(priorities))
        while ((edge_roots := parent[ranks])[0] != edge_roots[1]).any():
            np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints[first_idx]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[parent], "priority": priorities[parent]}
        )

    return find_roots
