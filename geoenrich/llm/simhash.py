"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Distinct fingerprints
are bucketed by blocks of their bits, as in Manku, Jain and Das Sarma, "Detecting near-duplicates
for web crawling" (WWW 2007), and compared within each bucket on bit planes (see `bit_slices`).
No pair within the radius is missed.
"""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from geoenrich.llm.arrays import Batches
from geoenrich.llm.bit_slices import FINGERPRINT_BITS, find_component_roots
from geoenrich.llm.corpus import (
    KEY,
    with_document_key,
    configure_workers,
    checkpoint_to_scratch,
    skew_shuffle_join,
    join_document_results,
    with_group_aggregates,
)
from geoenrich.operators.components import connected_components
from geoenrich.session import get_shuffle_partitions

_SEED = 42
_MAX_RANDOM_COLLISIONS = 256
_HASHES_PER_BATCH = 1 << 14


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, with `fingerprint` as a signed integer.

    Documents are connected if their fingerprints are within Hamming distance `radius`.
    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and blank texts have fingerprint zero and are matched like any other. Texts are
    never truncated, duplicate rows get the same result, other columns are ignored, and an empty
    corpus returns no rows.
    """
    return _assign_groups(docs, shingle, radius).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the earliest row of each group from `find_near_duplicate_groups`, with all columns."""
    representatives = (
        _assign_groups(docs, shingle, radius)
        .select("leader.rank", "leader.tie")
        .distinct()
    )
    distinct_docs = with_document_key(docs).select(*KEY, "row").dropDuplicates(KEY)
    return join_document_results(distinct_docs, representatives, "left_semi").select(
        "row.*"
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is `shingle` words joined by spaces, or all words if there are fewer. Repeated
    shingles count each time. Words are split on ASCII whitespace, and only A-Z is lowercased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    *,
    key_parts: int | None = None,
    shard_size: int = 1_024,
) -> DataFrame:
    """Build edges (a, b) between distinct `fingerprint` values for connected components.

    The edges yield the same components as linking every pair within `radius`. With the bits split
    into `radius + key_parts` blocks, such a pair matches on at least `key_parts` of them, so each
    combination of that many is a bucket key; see `choose_key_parts` for the default. Buckets larger
    than `shard_size` are sharded, and each pair of shards forms a tile that any task can process.
    A tile emits at most one edge per member. Neither setting changes the components.
    """
    key_parts = key_parts or choose_key_parts(fingerprints.count(), radius)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _build_key_masks(radius, key_parts)
    ]
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    shards = (
        with_group_aggregates(members, ["bucket"])
        .withColumn("shards", F.ceil(F.col("count") / shard_size))
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tiles = (
        shards.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .filter((F.col("other") != F.col("shard")) | (F.col("shards") == 1))
        .select(
            "bucket", F.sort_array(F.array("shard", "other")).alias("tile"), "members"
        )
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "bucket", "tile"
        )
        .groupBy("bucket", "tile")
        # Sort so that the edges are deterministic across task retries.
        .agg(F.sort_array(F.flatten(F.collect_list("members"))).alias("members"))
    )
    return tiles.select("members").mapInArrow(
        partial(_emit_bucket_edges, radius=radius), "a bigint, b bigint"
    )


def choose_key_parts(count: int, radius: int) -> int:
    """Return the fewest key parts (at least 2) to bound random collisions of `count` fingerprints."""
    key_parts = 2
    while count > _MAX_RANDOM_COLLISIONS << FINGERPRINT_BITS * key_parts // (
        radius + key_parts
    ):
        key_parts += 1
    return key_parts


def _assign_groups(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Return each row's id, key, fingerprint and `leader` (key and id of its group's first row)."""
    configure_workers(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_col = simhash(F.col("text").cast("binary")).alias("fingerprint")
    fingerprints = checkpoint_to_scratch(
        with_document_key(docs).select("doc_id", *KEY, fingerprint_col)
    )
    first_doc = F.min(F.struct(*KEY, "doc_id")).alias("first")
    distinct = checkpoint_to_scratch(
        fingerprints.groupBy("fingerprint").agg(first_doc, F.count("*").alias("count"))
    )

    components = connected_components(build_similarity_edges(distinct, radius))
    components = components.select(F.col("node").alias("fingerprint"), "component")
    component_members = join_document_results(
        distinct.drop("count"), components, "inner", ["fingerprint"]
    )
    representatives = with_group_aggregates(
        component_members, ["component"], F.min("first").alias("leader")
    )
    representatives = representatives.select("fingerprint", "leader")
    labels = join_document_results(distinct, representatives, "left", ["fingerprint"])
    labels = checkpoint_to_scratch(
        labels.select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    )
    return skew_shuffle_join(fingerprints, labels, ["fingerprint"], key_counts=distinct)


def _build_key_masks(radius: int, key_parts: int) -> list[int]:
    n_blocks = radius + key_parts
    bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    key_masks = np.array(
        [sum(subset) for subset in combinations(block_masks, key_parts)], np.uint64
    )
    return key_masks.view(np.int64).tolist()


def _emit_bucket_edges(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        roots = members[find_component_roots(members.view(np.uint64), sizes, radius)]
        yield pa.record_batch({"a": roots, "b": members}).filter(roots != members)
