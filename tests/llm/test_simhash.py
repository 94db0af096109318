"""Tests for SimHash near-duplicate clustering, using an all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from geoenrich.llm.bit_slices import find_close_pairs
from geoenrich.llm.queries import near_duplicates, table
from geoenrich.llm.simhash import (
    drop_near_duplicates,
    choose_key_parts,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    corpus,
    make_prose,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def close(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]


def reference_simhash_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(values, close(values, 4))
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in fingerprints_with_id
                    if other in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def generate_random_walk(n_steps):
    rng, values = random.Random(n_steps), [2**63]
    for _ in range(n_steps - 1):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        values.append(rng.choice(values[-9:]) ^ flip_mask)
    return values


@pytest.mark.parametrize("radius", [0, 3, 4, 8])
def test_bit_sliced_search_matches_brute_force_within_each_group(radius):
    values = generate_random_walk(320)
    group_sizes = np.array([1, 63, 2, 190, 64])
    group_ids = np.repeat(range(len(group_sizes)), group_sizes)
    actual = np.hstack(
        list(find_close_pairs(np.array(values, np.uint64), group_sizes, radius))
    )
    assert sorted(zip(*actual.tolist())) == [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if group_ids[i] == group_ids[j]
        and (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_key_parts_increase_with_corpus_size():
    assert [
        choose_key_parts(count, 4) for count in (0, 10**8, 10**10, 10**12)
    ] == [2, 2, 3, 4]


@pytest.mark.parametrize("key_parts", [2, 3])
def test_sharding_large_buckets_preserves_connected_components(
    spark, as_if_large, key_parts
):
    values = sorted(set(generate_random_walk(400)))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    signed_edges = build_similarity_edges(
        fingerprints_df, 4, key_parts=key_parts, shard_size=3
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert find_connected_components(values, edges) == find_connected_components(
        values, close(values, 4)
    )


def test_edge_cases_match_reference(spark):
    actual = find_near_duplicate_groups(corpus(spark, EDGE_CASE_ROWS)).collect()
    assert sort_rows(
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in actual
    ) == sort_rows(reference_simhash_clusters(EDGE_CASE_ROWS))


def test_keeps_one_row_per_cluster(spark):
    text = make_prose(1, 2_000)
    other_text = make_prose(2)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (4, text.upper()),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(None, make_prose(3)), (7, None), (6, " ")]
    expected = [rows[1], rows[3], rows[5], rows[7]]
    assert sort_rows(drop_near_duplicates(corpus(spark, rows))) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_handles_empty_corpus(spark):
    assert sort_rows(find_near_duplicate_groups(corpus(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = sort_rows(table(spark, small_dir, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_simhash_clusters(rows)
    ]
    assert sort_rows(near_duplicates(spark, small_dir)) == sort_rows(expected)
