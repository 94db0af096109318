"""Exact substring deduplication using suffix arrays built over bounded-size blocks.

A window is a substring of `length` bytes. Its bucket is its minimizer, the minimum hash of the
shorter n-grams it contains, so identical windows share a bucket. Consecutive windows of a text with
the same bucket form a fragment.

1. Count fragments per bucket using only their metadata. Most are singletons and are filtered out.
2. Extract the bytes of the remaining fragments. Identical fragments have identical suffixes, so
   only the first occurrence is sorted.
3. Build suffix arrays over blocks of whole buckets (see `suffix_sort`). Identical windows are
   adjacent in the suffix array, and all but the earliest are duplicates.
4. Sort oversized buckets in chunks, and re-split the windows that are not duplicates within their
   chunk using a longer n-gram. This terminates: once the n-gram spans the whole window, a bucket's
   fragments are identical and deduplicate to one.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.llm import arrays
from geoenrich.llm.arrays import Batches
from geoenrich.llm.corpus import (
    KEY,
    with_document_key,
    configure_workers,
    checkpoint_to_scratch,
    checkpoint_result,
    join_document_results,
    with_group_aggregates,
)
from geoenrich.llm.suffix_sort import Q, encode_qgrams, find_repeated_starts
from geoenrich.operators.joins import skew_join
from geoenrich.session import get_shuffle_partitions

_POSITION_COLUMNS = [*KEY, "start"]
# `loops` flags a fragment whose minimizer occurs twice; only then can it have internal duplicates.
_FRAGMENT_METADATA_SCHEMA = (
    "bucket bigint, rank bigint, tie bigint, start bigint, end bigint, loops boolean"
)
_FRAGMENT_SCHEMA = f"{_FRAGMENT_METADATA_SCHEMA}, bytes binary"
_SPAN_SCHEMA = "rank bigint, tie bigint, start bigint, end bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"

_MAX_FRAGMENT_LENGTH = 1 << 14
_BLOCK_BYTES = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, *, bucket_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    Returns (doc_id, n_bytes, spans, kept) per row: the UTF-8 size of the text, its merged and
    sorted removed spans [start, end), and the remaining bytes, which may be cut mid-character.
    Substrings never cross documents, may overlap, and are matched against the original input. Null
    texts and texts shorter than `length` lose nothing. No task sorts a bucket over `bucket_bytes`.

    Rows with the same id and text count as one document and are not deduplicated against each
    other; see `corpus` for other tie-breaking rules. Texts may be of any length, other columns are
    ignored, and an empty corpus returns no rows.
    """
    if length < Q:
        raise ValueError(f"length must be at least {Q}")
    configure_workers(spark := docs.sparkSession)
    texts = with_document_key(docs).select(
        F.col("doc_id").cast("long"), *KEY, F.col("text").cast("binary").alias("bytes")
    )
    gram = max(Q, length // 3 // Q * Q)
    fragments = checkpoint_result(spark, _find_candidate_fragments, texts, length, gram)
    spans = checkpoint_result(
        spark, _find_repeated_spans, fragments, length, gram, bucket_bytes
    )
    spans_by_doc = spans.groupBy(KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return join_document_results(texts, spans_by_doc, "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def _find_candidate_fragments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the fragments that may contain a duplicate window or its first occurrence."""
    full_texts = texts.select(*KEY, F.lit(0).cast("long").alias("start"), "bytes")
    extract_metadata = partial(
        cut_fragments, length=length, gram=gram, with_bytes=False
    )
    candidates = with_group_aggregates(
        checkpoint_to_scratch(
            full_texts.mapInArrow(extract_metadata, _FRAGMENT_METADATA_SCHEMA)
        ),
        ["bucket"],
        F.bool_or("loops").alias("any_loops"),
        having="count > 1 or any_loops",
    )
    candidates_by_doc = candidates.groupBy(KEY).agg(
        F.collect_set(F.struct("bucket", "start", "end", "loops")).alias("wanted")
    )
    return join_document_results(
        texts.drop("doc_id"), candidates_by_doc, "inner"
    ).mapInArrow(_extract_requested_fragments, _FRAGMENT_SCHEMA)


def _find_repeated_spans(
    fragments: DataFrame, length: int, gram: int, bucket_bytes: int
) -> DataFrame:
    """Return spans whose union covers exactly the duplicate windows in `fragments`."""
    n_partitions = get_shuffle_partitions(fragments.sparkSession)
    span_dfs = []
    while True:
        earliest = F.min(F.struct(*_POSITION_COLUMNS, "end", "loops")).alias("earliest")
        distinct = fragments.groupBy("bucket", "bytes").agg(earliest)
        distinct = checkpoint_to_scratch(
            distinct.select("bucket", "earliest.*", "bytes")
        )
        span_dfs.append(
            fragments.join(distinct, _POSITION_COLUMNS, "left_anti").select(
                *_POSITION_COLUMNS, "end"
            )
        )

        size = F.sum(F.col("end") - F.col("start")).alias("size")
        bucket_sizes = distinct.groupBy("bucket").agg(size, F.count("*").alias("count"))
        oversized_buckets = checkpoint_to_scratch(
            bucket_sizes.filter((F.col("size") > bucket_bytes) & F.lit(gram < length))
        )
        flagged = skew_join(
            distinct,
            oversized_buckets,
            ["bucket"],
            "left",
            key_counts=oversized_buckets,
        )
        span_dfs.append(
            flagged.filter(F.col("size").isNull())
            .select(distinct.columns)
            .repartition(n_partitions, "bucket")
            .sortWithinPartitions("bucket", *_POSITION_COLUMNS)
            .mapInArrow(partial(_find_repeats_in_buckets, length=length), _SPAN_SCHEMA)
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        gram = (gram + length + 1) // 2
        resplit = partial(_deduplicate_locally_and_resplit, length=length, gram=gram)
        resplit_df = checkpoint_to_scratch(
            flagged.filter(F.col("size").isNotNull()).mapInArrow(
                resplit, _FRAGMENT_SCHEMA
            )
        )
        span_dfs.append(
            resplit_df.filter(F.isnull("bucket")).select(*_POSITION_COLUMNS, "end")
        )
        fragments = resplit_df.filter(F.isnotnull("bucket"))


def cut_fragments(
    batches: Batches, length: int, gram: int, with_bytes: bool
) -> Batches:
    """Split (rank, tie, start, bytes) rows into fragments, independently of batch boundaries."""
    for batch in batches:
        data, offsets = arrays.flatten_binary(batch["bytes"])
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        row_indices, chunk_indices = arrays.expand_counts(
            -(-window_counts // _MAX_FRAGMENT_LENGTH)
        )
        chunk_starts = offsets[row_indices] + chunk_indices * _MAX_FRAGMENT_LENGTH
        chunk_ends = np.minimum(
            chunk_starts + _MAX_FRAGMENT_LENGTH,
            (offsets[:-1] + window_counts)[row_indices],
        )
        runs = [
            _find_minimizer_runs(
                data, chunk_starts[block], chunk_ends[block], length, gram
            )
            for block in arrays.blocks(
                np.diff(chunk_starts, append=len(data)), _BLOCK_BYTES
            )
        ]
        if not runs:
            continue
        buckets, starts, ends, has_repeated_minimizer = map(np.concatenate, zip(*runs))
        span_columns = _to_document_spans(batch, offsets, starts, ends)
        columns = {
            "bucket": buckets.view(np.int64),
            **span_columns,
            "loops": has_repeated_minimizer,
        }
        if with_bytes:
            columns["bytes"] = _slice_bytes(data, starts, ends)
        yield pa.record_batch(columns)


def _find_minimizer_runs(
    data: np.ndarray,
    chunk_starts: np.ndarray,
    chunk_ends: np.ndarray,
    length: int,
    gram: int,
) -> tuple[np.ndarray, ...]:
    """Return (bucket, start, end, loops) for fragments whose windows start in a half-open chunk."""
    base_offset = chunk_starts[0]
    chunk_starts = chunk_starts - base_offset
    chunk_ends = chunk_ends - base_offset
    codes = encode_qgrams(data[base_offset:][: chunk_ends[-1] + length - 1])[: 1 - Q]
    hashes = arrays.mix64(
        _widen_windows(codes, Q, gram, lambda a, b: arrays.mix64(a) + b)
    )
    minimizers = _widen_windows(hashes, 1, length - gram + 1, np.minimum)

    bounds = np.union1d(
        arrays.run_bounds(minimizers), np.concatenate([chunk_starts, chunk_ends])
    )
    in_chunk = (
        bounds[:-1]
        < chunk_ends[np.searchsorted(chunk_starts, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][in_chunk]
    ends = bounds[1:][in_chunk]
    repeat_positions = (
        np.flatnonzero(hashes[length - gram + 1 :] == minimizers[:-1]) + 1
    )
    has_repeated_minimizer = np.searchsorted(repeat_positions, ends) > np.searchsorted(
        repeat_positions, starts, "right"
    )
    return (
        minimizers[starts],
        base_offset + starts,
        base_offset + ends + length - 1,
        has_repeated_minimizer,
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _to_document_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Convert byte ranges in a batch to document keys and document-relative offsets."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    keys = {key: batch[key].take(row_indices) for key in KEY}
    return keys | {"start": starts + shift, "end": ends + shift}


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _extract_requested_fragments(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = arrays.flatten_binary(batch["bytes"])
        row_indices, _ = arrays.expand_counts(
            batch["wanted"].value_lengths().to_numpy()
        )
        bucket, start, end, has_repeated_minimizer = batch["wanted"].flatten().flatten()
        content = _slice_bytes(
            data,
            offsets[row_indices] + start.to_numpy(),
            offsets[row_indices] + end.to_numpy(),
        )
        columns = {"bucket": bucket} | {
            key: batch[key].take(row_indices) for key in KEY
        }
        yield pa.record_batch(
            columns
            | dict(start=start, end=end, loops=has_repeated_minimizer, bytes=content)
        )


def _find_repeats_in_buckets(batches: Batches, length: int) -> Batches:
    """Yield duplicate spans from fragments that are already sorted by bucket and position."""
    for batch in _rebatch_by_bucket(batches):
        fragment_counts = np.diff(arrays.run_bounds(batch["bucket"].to_numpy()))
        batch = batch.filter(
            np.repeat(fragment_counts > 1, fragment_counts) | np.asarray(batch["loops"])
        )
        bounds = arrays.run_bounds(batch["bucket"].to_numpy())
        offsets = arrays.sizes_to_offsets(
            batch["end"].to_numpy() - batch["start"].to_numpy()
        )
        for block in arrays.blocks(np.diff(offsets[bounds]), _BLOCK_BYTES):
            buckets = batch[bounds[block.start] : bounds[block.stop]]
            yield next(_split_repeated_and_unique(buckets, length)).drop_columns(
                "bytes"
            )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = arrays.run_bounds(batch["bucket"].to_numpy())[-2]
        yield batch[:last_bucket_start]
        pending = [batch[last_bucket_start:]]
    yield from pending


def _deduplicate_locally_and_resplit(
    batches: Batches, length: int, gram: int
) -> Batches:
    """Deduplicate windows within each block and re-split the remaining ones into fragments.

    Duplicates are emitted as spans with a null bucket. This reduces periodic text to one period.
    """
    for batch in batches:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("bucket", *_POSITION_COLUMNS)]
        )
        for block in arrays.blocks(
            np.diff(arrays.flatten_binary(batch["bytes"])[1]), _BLOCK_BYTES
        ):
            repeated, unique = _split_repeated_and_unique(batch[block], length)
            null_column_types = {
                "bucket": pa.int64(),
                "loops": pa.bool_(),
                "bytes": pa.binary(),
            }
            columns = {
                name: pa.nulls(len(repeated), dtype)
                for name, dtype in null_column_types.items()
            }
            columns |= {name: repeated[name] for name in schemas.names(_SPAN_SCHEMA)}
            yield pa.record_batch(columns).select(schemas.names(_FRAGMENT_SCHEMA))
            yield from cut_fragments([unique], length, gram, with_bytes=True)


def _split_repeated_and_unique(block: pa.RecordBatch, length: int) -> Batches:
    """Yield two batches of spans: a block's duplicate windows, then its first occurrences."""
    data, offsets = arrays.flatten_binary(block["bytes"])
    is_valid_start = np.arange(len(data)) + length <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    is_repeated = find_repeated_starts(data, is_valid_start, length)
    for window_mask in (is_repeated, is_valid_start & ~is_repeated):
        bounds = np.flatnonzero(np.diff(window_mask, prepend=False))
        starts = bounds[::2]
        ends = bounds[1::2] + length - 1
        span_columns = _to_document_spans(block, offsets, starts, ends)
        yield pa.record_batch(
            span_columns | {"bytes": _slice_bytes(data, starts, ends)}
        )


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in batches:
        data, offsets = arrays.flatten_binary(batch["bytes"])
        row_indices, _ = arrays.expand_counts(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        # A one-byte gap between texts prevents spans from merging across documents.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            np.sort(endpoints.to_numpy() + padded_offsets[row_indices])
            for endpoints in batch["spans"].flatten().flatten()
        )
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = starts[1:] > ends[:-1]
        row_indices = row_indices[is_new_span]
        starts = starts[is_new_span] - padded_offsets[row_indices]
        ends = ends[np.roll(is_new_span, -1)] - padded_offsets[row_indices]

        split_points = np.column_stack([starts, ends]) + offsets[row_indices, None]
        segment_lengths = np.diff(split_points.ravel(), prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        bounds = np.searchsorted(row_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(bounds, spans),
                "kept": arrays.to_binary_array(
                    retained_bytes,
                    offsets - arrays.sizes_to_offsets(ends - starts)[bounds],
                ),
            }
        )
