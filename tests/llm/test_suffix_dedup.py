"""Tests for exact substring deduplication, using a brute-force scan of all byte windows as the reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoenrich.llm.queries import repeated_substrings, table
from geoenrich.llm.suffix_dedup import cut_fragments, remove_repeated_substrings
from geoenrich.llm.suffix_sort import encode_qgrams, find_repeated_starts, sort_suffixes
from tests.llm.building import (
    EDGE_CASE_ROWS,
    sort_rows,
    corpus,
    sort_distinct_documents,
    make_prose,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"ab" * 9, b"\0" * 11, b"c" * 30]), min_size=40
)


def reference_suffix_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        deduped_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id, text] = doc_id, len(data), spans, deduped_bytes
    return [results[row] for row in rows]


def run_suffix_dedup(spark, rows, length, **options):
    results = remove_repeated_substrings(
        corpus(spark, rows), length, **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in results
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(8, 40))
def test_sorts_suffixes_and_finds_repeated_windows(data, depth):
    block = np.frombuffer(data, np.uint8)
    has_full_window = np.arange(len(data)) + depth <= len(data)
    suffix_array, _ = sort_suffixes(encode_qgrams(block), depth)
    windows = [
        data[start : start + depth] for start in suffix_array if has_full_window[start]
    ]
    assert sorted(suffix_array) == list(range(len(data))) and windows == sorted(windows)
    expected = [
        in_bounds and data.find(data[pos : pos + depth]) < pos
        for pos, in_bounds in enumerate(has_full_window)
    ]
    assert find_repeated_starts(block, has_full_window, depth).tolist() == expected


def test_fragments_cover_each_window_once_and_span_many_windows():
    text = make_prose(1, 20_000).encode()
    batch = pa.record_batch({"rank": [1], "tie": [2], "start": [0], "bytes": [text]})
    (fragments,) = cut_fragments([batch], length=100, gram=32, with_bytes=False)
    starts = fragments["start"].to_pylist()
    ends = fragments["end"].to_pylist()
    assert [0, *(end - 99 for end in ends)] == [*starts, len(text) - 99]
    assert len(fragments) < len(text) / 30


def test_edge_cases_and_duplicate_span_boundaries_match_reference(spark):
    passage = make_prose(1)
    rows = [
        *EDGE_CASE_ROWS,
        (1, passage),
        (2, f"#{passage[:99]}#"),
        (3, f"%{passage[:100]}%"),
        (4, passage[100:160]),
        (5, passage[160:220]),
        (6, "a" * 70_000),
        (7, "é" * 51),
        (8, "spam eggs " * 30),
    ]
    actual = run_suffix_dedup(spark, rows, 100)
    assert actual == sort_rows(reference_suffix_dedup(rows, 100))
    spans = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans[k] for k in range(2, 8)] == [
        [],
        [(1, 101)],
        [],
        [],
        [(1, 70_000)],
        [(2, 102)],
    ]


def test_splitting_oversized_buckets_preserves_results(spark, as_if_large):
    rng = random.Random(2)
    noise = ("".join(rng.choices("ab", k=12)) for _ in range(600))
    rows = [(k, f"{next(noise)} much used {next(noise)}") for k in range(300)]
    rows += [(300 + k, "ho hum " * k) for k in range(40)]
    assert run_suffix_dedup(spark, rows, 12, bucket_bytes=64) == sort_rows(
        reference_suffix_dedup(rows, 12)
    )


def test_handles_empty_corpus_and_rejects_invalid_length(spark):
    assert run_suffix_dedup(spark, [], 100) == []
    with pytest.raises(ValueError):
        remove_repeated_substrings(corpus(spark, []), 7)


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = sort_rows(table(spark, small_dir, "documents").select("doc_id", "text"))
    assert sort_rows(repeated_substrings(spark, small_dir)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in reference_suffix_dedup(rows, 100)
    )
