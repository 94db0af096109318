"""Wrapper around the `tokenizers` library for use in Spark tasks."""

import functools
import os
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from geoenrich.llm import arrays
from geoenrich.llm.tokens import TOKEN_ID_DTYPE, PieceCache

_WORDS_PER_CALL = 256
_SPACING_PROBE = "One  word,\ttwo\nwords: it's 12 \u0301o'clock. "


@dataclass(frozen=True)
class LibraryTokenizer:
    """A tokenizer built from a JSON definition. Special tokens are never added or parsed from text.

    A tokenizer that discards whitespace gives each word the same ids regardless of position. In
    that case, set `by_word` to encode each distinct word once, which is several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "LibraryTokenizer":
        """Load a tokenizer JSON file. Executors receive its contents and need no access to it."""
        tokenizer = cls(Path(path).read_text(encoding="utf-8"), by_word)
        probe = pa.array([_SPACING_PROBE])
        if by_word and tokenizer.encode(probe) != cls(tokenizer.definition).encode(
            probe
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        loaded = _load_tokenizer(self.definition)
        if self.by_word:
            return loaded.cache.encode(pc.ascii_split_whitespace(texts))
        return loaded.encode_texts(texts)


class _LoadedTokenizer:
    def __init__(self, definition: str):
        # Disable parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = PieceCache(self.encode_words)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        encode = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        packed = [
            np.array(encode(text).ids, TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        ]
        return pa.array(packed, pa.binary())

    def encode_words(self, words: pa.Array) -> pa.Array:
        ids, token_counts = [], []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            token_counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
        return arrays.to_binary_array(
            flat_ids, arrays.sizes_to_offsets(np.concatenate(token_counts))
        )


_load_tokenizer = functools.lru_cache(maxsize=1)(_LoadedTokenizer)
