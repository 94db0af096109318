"""Detect benchmark contamination in a corpus using spaced seeds, which tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores the rest, following Ma, Tromp and Li,
"PatternHunter" (2002). Word matching ignores case and punctuation (see `words`).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.arrays import Batches, mix64
from geoenrich.llm.corpus import (
    KEY,
    with_document_key,
    configure_workers,
    checkpoint_to_scratch,
    skew_shuffle_join,
    sanitize_text,
    join_document_results,
)
from geoenrich.llm.words import WordBatch, split_words

_SEED_SCHEMA = "seed bigint, word bigint, n_words bigint, context array<bigint>"
_WORDS_PER_BATCH = 1 << 15
# The prefilter bitmap is fixed at 8 MB. A larger benchmark only raises its false positive rate.
_BITMAP_PREFIX_BITS = 26


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapCriteria:
    """Two texts overlap if `span` aligned words match with at most `substitutions` mismatches.

    Positions past the end of either text count as mismatches. A benchmark item too short to meet
    this threshold must appear in full, and items under `shortest_item` words never match.
    The masks must detect every overlap, regardless of where its substitutions occur.
    """

    span: int = 13
    substitutions: int = 3
    shortest_item: int = 8
    masks: tuple[str, ...] = ("111011", "110100101", "111000101")

    def __post_init__(self):
        placements = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.span - len(mask) + 1)
        ]
        for replaced in combinations(range(self.span), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {replaced}"
                )
        if self.shortest_item < min(map(len, self.masks)):
            raise ValueError("no mask fits into the shortest item")

    @property
    def reach(self) -> int:
        """Maximum number of words by which an overlap can precede its seed."""
        return self.span - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Flag documents that overlap a benchmark of (item_id, text) rows.

    Returns (doc_id, contaminated, overlaps) for each input row. `overlaps` lists the zero-based
    indices of the document's first and last matching words for each item. A passage shared by
    several items is attributed to the smallest id.

    Null and empty texts on either side never match, and an empty benchmark flags nothing. Texts
    are never truncated, duplicate rows get the same result, other columns are ignored, and an
    empty corpus returns no rows.
    """
    overlap_list = F.collect_list(F.struct("item_id", "first_word", "last_word"))
    matches_df = (
        _find_overlaps(docs, benchmark, overlap)
        .groupBy(KEY)
        .agg(F.sort_array(overlap_list).alias("found"))
    )
    return join_document_results(with_document_key(docs), matches_df, "left").select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.coalesce("found", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated`, preserving all input columns."""
    contaminated_df = _find_overlaps(docs, benchmark, overlap).select(KEY).distinct()
    return join_document_results(
        with_document_key(docs), contaminated_df, "left_anti"
    ).select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria
) -> DataFrame:
    """Join the corpus and benchmark on seed, then verify candidates using their context hashes.

    Text is never shuffled, and corpus seeds are shuffled only if they pass the bitmap prefilter
    built from the benchmark seeds.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    min_matches = F.least("n_words", F.lit(overlap.span - overlap.substitutions)).alias(
        "needed"
    )
    benchmark_seeds_df = checkpoint_to_scratch(
        benchmark.select(F.col("item_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(
            partial(_generate_seed_rows, overlap=overlap),
            f"item_id bigint, {_SEED_SCHEMA}",
        )
        .filter(F.col("n_words") >= overlap.shortest_item)
        .groupBy("seed", F.col("context").alias("item_context"), min_matches)
        .agg(F.min("item_id").alias("item_id"))
    )
    broadcast_bitmap = spark.sparkContext.broadcast(
        _build_seed_bitmap(benchmark_seeds_df)
    )
    generate_rows = partial(
        _generate_seed_rows, overlap=overlap, sieve=broadcast_bitmap
    )
    texts_df = with_document_key(docs).select(*KEY, "text")
    corpus_seeds_df = checkpoint_to_scratch(
        texts_df.mapInArrow(generate_rows, f"rank bigint, tie bigint, {_SEED_SCHEMA}")
    )
    candidates_df = skew_shuffle_join(corpus_seeds_df, benchmark_seeds_df, ["seed"])

    # Bit k of `equal` is set if the contexts match at word k; `matched` keeps bits within overlaps.
    equal_bits = sum(
        F.when(F.col("context")[k] == F.col("item_context")[k], 1 << k)
        .otherwise(0)
        .cast("long")
        for k in range(overlap.reach + overlap.span)
    )
    matched_bits = F.lit(0)
    for shift in range(overlap.reach + 1):
        window_bits = F.col("equal").bitwiseAND((1 << overlap.span) - 1 << shift)
        meets_threshold = F.bit_count(window_bits) >= F.col("needed")
        matched_bits = matched_bits.bitwiseOR(
            F.when(meets_threshold, window_bits).otherwise(0)
        )
    lowest_set_bit = F.col("matched").bitwiseAND(-F.col("matched"))
    first_word, last_word = (
        F.col("word") - overlap.reach + F.length(F.bin(bits)) - 1
        for bits in (lowest_set_bit, "matched")
    )
    return (
        candidates_df.withColumn("equal", equal_bits)
        .withColumn("matched", matched_bits)
        .groupBy(*KEY, "item_id")
        .agg(
            F.min(F.when(F.col("matched") > 0, first_word)).alias("first_word"),
            F.max(F.when(F.col("matched") > 0, last_word)).alias("last_word"),
        )
        .dropna(subset="first_word")
    )


def _build_seed_bitmap(seeds_df: DataFrame) -> np.ndarray:
    """Build a bitmap in which the bit indexed by each seed's hash prefix is set."""
    slots_df = seeds_df.select(
        F.shiftrightunsigned("seed", 64 - _BITMAP_PREFIX_BITS).alias("slot")
    )
    cells_df = slots_df.groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    )
    cells = cells_df.toArrow()
    bitmap = np.zeros(1 << _BITMAP_PREFIX_BITS - 6, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _generate_seed_rows(
    batches: Batches, overlap: OverlapCriteria, sieve: Broadcast | None = None
) -> Batches:
    """Emit one row per seed, with the columns preceding `text` and the surrounding word hashes."""
    context_offsets = np.arange(-overlap.reach, overlap.span)
    for batch in batches:
        words, key_columns = (
            split_words(batch["text"].to_pylist()),
            batch.column_names[:-1],
        )
        for seeds, positions, row_indices in _generate_seeds(
            words, overlap.masks, sieve and sieve.value
        ):
            start = words.bounds[row_indices]
            end = words.bounds[row_indices + 1]
            context_positions = positions[:, None] + context_offsets
            out_of_bounds = (context_positions < start[:, None]) | (
                context_positions >= end[:, None]
            )
            hashes = words.hashes.take(context_positions.ravel(), mode="clip").view(
                np.int64
            )
            context = pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * len(context_offsets),
                pa.array(hashes, mask=out_of_bounds.ravel()),
            )
            columns = {name: batch[name].take(row_indices) for name in key_columns}
            columns |= {
                "seed": seeds.view(np.int64),
                "word": positions - start,
                "n_words": end - start,
            }
            yield pa.record_batch(columns | {"context": context})


def _generate_seeds(
    words: WordBatch, masks: tuple[str, ...], sieve: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (seed, start position, text index) wherever a mask fits a text."""
    for mask_index, mask in enumerate(masks):
        n_positions = len(words.hashes) - len(mask) + 1
        for batch_start in range(0, n_positions, _WORDS_PER_BATCH):
            positions = np.arange(
                batch_start, min(batch_start + _WORDS_PER_BATCH, n_positions)
            )
            seeds = np.full(len(positions), mask_index, np.uint64)
            for offset in _set_bit_positions(mask):
                seeds = mix64(
                    seeds + words.hashes[batch_start + offset :][: len(positions)]
                )
            if sieve is not None:
                slots = (seeds >> np.uint64(64 - _BITMAP_PREFIX_BITS)).view(np.int64)
                hit_indices = np.flatnonzero(
                    sieve[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
                )
                seeds = seeds[hit_indices]
                positions = positions[hit_indices]
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            in_bounds = positions + len(mask) <= words.bounds[text_indices + 1]
            if in_bounds.any():
                yield seeds[in_bounds], positions[in_bounds], text_indices[in_bounds]
