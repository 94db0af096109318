"""Vectorized word tokenization for batches of texts, ignoring case and punctuation."""

import functools
import sys
from dataclasses import dataclass

import numpy as np
import regex

from geoenrich.llm.arrays import blocks, sizes_to_offsets, mix64

# Words are hashed by summing their code points, each weighted by a per-position multiplier.
_NUM_HASH_POSITIONS = 256
_HASH_MULTIPLIERS = mix64(
    mix64(np.arange(1, _NUM_HASH_POSITIONS + 1, dtype=np.uint64))
) | np.uint64(1)
_LETTERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text i contains words bounds[i]:bounds[i + 1].

    Word j is letters[starts[j]:ends[j]]. `letters` holds code points, with zeros around each word.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: list[str]) -> WordBatch:
    """Lowercase the texts and split them into runs of letters, digits and combining marks."""
    joined = f" {' '.join(texts)} "
    code_points = _build_lowercase_table()[
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ]
    word_boundaries = np.flatnonzero(np.diff(code_points > 0)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return WordBatch(
        code_points, starts, ends, _hash_words(code_points, starts), bounds
    )


def _hash_words(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    strides = np.diff(starts, append=len(code_points))
    for block in blocks(strides, _LETTERS_PER_BATCH):
        offsets = sizes_to_offsets(strides[block])
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], strides[block])
        terms = _HASH_MULTIPLIERS.take(positions & (_NUM_HASH_POSITIONS - 1))
        terms *= code_points[starts[block.start] :][: len(terms)]
        hashes[block] = mix64(np.add.reduceat(terms, offsets[:-1]))
    return hashes


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or zero for separators."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    word_chars = regex.findall(r"[\p{L}\p{N}\p{M}]", all_chars)
    table[[ord(char) for char in word_chars]] = [
        ord(char.lower()[0]) for char in word_chars
    ]
    return table
