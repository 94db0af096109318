"""Tests for lossless token file round trips, using the tokenizers library for reference token IDs."""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geoenrich.llm.library_tokenizer import LibraryTokenizer
from geoenrich.llm.patched_blocks import BLOCK_SIZE, pack, unpack
from geoenrich.llm.queries import (
    WORD_TOKENIZER,
    table,
    token_file_round_trip,
    resolve_vocabulary_path,
)
from geoenrich.llm.token_files import read_token_files, write_token_files
from geoenrich.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.building import EDGE_CASE_ROWS, sort_rows, corpus

END_TOKEN_BYTES = np.array([1], TOKEN_ID_DTYPE).tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return LibraryTokenizer.from_file(
        resolve_vocabulary_path(WORD_TOKENIZER), by_word=True
    )


@pytest.fixture(scope="module")
def expected_ids():
    reference = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))
    reference.encode_special_tokens = True
    encode = partial(reference.encode, add_special_tokens=False)
    return lambda text: np.array(encode(text or "").ids, TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([0, 50, 90, 100])
)
def test_packing_round_trips_arbitrary_values(value_pool, percentile):
    values = np.random.default_rng(0).choice(
        np.array(value_pool, np.uint32), 3 * BLOCK_SIZE
    )
    values[BLOCK_SIZE : 2 * BLOCK_SIZE] >>= 20
    data, offsets = pack(values, percentile)
    assert (unpack(data, offsets[:-1]) == values).all()
    assert (unpack(data, offsets[1:2]) == values[BLOCK_SIZE : 2 * BLOCK_SIZE]).all()


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 70_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[5] += 2**18
    data, _ = pack(values, 90)
    assert data[:7].tobytes() == (70_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[7 + 3 * 16 :].tobytes() == bytes([5]) + (2**15).to_bytes(2, "little")
    assert len(pack(np.full(BLOCK_SIZE, 9, np.uint32), 90)[0]) == 7


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("aΣİ 's\n\x0b\x1c\x85\u0301\u00a01!"), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, expected_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        LibraryTokenizer.from_file(
            resolve_vocabulary_path("byte_bpe_50k.json"), by_word=True
        )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "blank", "empty"]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, expected_ids, rows
):
    output_dir = str(tmp_path / "token files")
    write_token_files(corpus(spark, rows), output_dir, tokenizer, 1, n_files=3)
    actual = (
        read_token_files(spark, output_dir, docs_per_read=2).orderBy("start").collect()
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        (doc_id, expected_ids(text) + END_TOKEN_BYTES) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    offsets = np.cumsum([0, *(len(row.token_ids) // 4 for row in actual)])
    assert [row.start for row in actual] == offsets[:-1].tolist()


def test_rejects_writing_to_non_empty_directory_and_reading_incomplete_output(
    spark, tmp_path, tokenizer
):
    (tmp_path / "part-00000000.tokens").write_bytes(b"")
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, EDGE_CASE_ROWS), str(tmp_path), tokenizer, 1)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_query_matches_reference_on_sample_data(spark, small_dir, expected_ids):
    expected, start = [], 0
    for row in table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = expected_ids(row.text) + END_TOKEN_BYTES
        expected.append((row.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sort_rows(token_file_round_trip(spark, small_dir)) == sort_rows(expected)
