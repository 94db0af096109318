"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from geoenrich.llm.byte_bpe import BytePairCodec, decode_token_ids, round_trip
from geoenrich.llm.queries import (
    BYTE_RANKS,
    byte_pair_round_trip,
    table,
    resolve_vocabulary_path,
)
from geoenrich.llm.tokens import TOKEN_ID_DTYPE, PieceCache, token_ids
from tests.llm.building import EDGE_CASE_ROWS, sort_rows, corpus, make_prose


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(codec):
    entries = map(bytes.split, codec.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "own", pat_str=codec.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference.encode_ordinary(text or ""), TOKEN_ID_DTYPE
    ).tobytes()


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("aab 's\n\t\x1c\x85\u00a0é1!"), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_long_pieces_and_pieces_at_tree_size_boundaries(codec, expected_ids):
    texts = ["a" * size for size in (*range(1, 70), 255, 256, 257, 50_001)]
    texts += [
        make_prose(n_words, n_words).replace(" ", "") for n_words in (30, 60, 61, 9_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_merges_leftmost_pair_first_on_ties():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa"]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    small_codec = BytePairCodec(b"\n".join(lines))
    assert np.frombuffer(
        small_codec.encode(pa.array(["aaaaa"]))[0].as_py(), TOKEN_ID_DTYPE
    ).tolist() == [256, 256, 97]
    with pytest.raises(IndexError):
        small_codec.decode(pa.array([np.array([257], TOKEN_ID_DTYPE).tobytes()]))


@pytest.mark.parametrize(
    ("max_bytes", "asked"), [(1_000, ["a", "b", "c"]), (0, [*"ab", *"cb"])]
)
def test_full_cache_returns_same_token_ids(max_bytes, asked):
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pieces.cast(pa.binary())

    cache = PieceCache(encode, max_bytes)
    assert cache.encode(pa.array([["a", "b", "a"], []])).to_pylist() == [b"aba", b""]
    assert cache.encode(pa.array([["c", "b"]])).to_pylist() == [b"cb"]
    assert cache_misses == asked


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "blank", "empty"]
)
def test_edge_case_rows_round_trip(spark, codec, expected_ids, rows):
    encoded_df = corpus(spark, rows).withColumn("token_ids", token_ids(codec))
    expected = sort_rows(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    assert (
        sort_rows(encoded_df.select("doc_id", "token_ids", decode_token_ids(codec)))
        == expected
    )
    assert sort_rows(round_trip(corpus(spark, rows), codec)) == expected


def test_query_matches_reference_on_sample_data(spark, small_dir, expected_ids):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    rows = sort_rows(table(spark, small_dir, "documents").select("doc_id", "text"))
    assert sort_rows(byte_pair_round_trip(spark, small_dir)) == sort_rows(
        make_expected_row(*row) for row in rows
    )
