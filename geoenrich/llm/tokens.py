"""Token ids as columns, and what the tokenizers share.

The ids of a text are one binary value of little-endian unsigned 32-bit integers, which a training
loader reads with `numpy.frombuffer(value, ID)`.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import arrays
from geoenrich.llm.corpus import configure_workers, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")


class Tokenizer(Protocol):
    """What turns texts into ids inside a task."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text."""


def token_ids(tokenizer: Tokenizer, text: str = "text") -> Column:
    """The packed ids of a column of texts. A null text has none."""
    configure_workers(SparkSession.active())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return encode(sanitize_text(text))


def token_count(ids: str = "token_ids") -> Column:
    """The number of ids in a packed value."""
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


class PieceCache:
    """Encodes texts that come cut into pieces, and remembers the ids of the pieces it has met.

    Frequent pieces are met early, so once `max_bytes` are used, further ones are just not kept.
    """

    def __init__(
        self, encode_pieces: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """For each list of pieces, their packed ids end to end."""
        coded = texts.flatten().dictionary_encode()
        data, offsets = arrays.flatten_binary(
            self._ids_of(coded.dictionary).take(coded.indices)
        )
        bounds = arrays.sizes_to_offsets(texts.value_lengths().to_numpy())
        return arrays.to_binary_array(data, offsets[bounds])

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        places = []
        ids = []
        unmet = np.ones(len(distinct), bool)
        if self._known:
            known_pieces, known_ids = map(pa.chunked_array, zip(*self._known))
            found = pc.index_in(known_pieces, value_set=distinct)
            places = [found.drop_null().to_numpy()]
            ids = known_ids.filter(found.is_valid()).chunks
            unmet[places[0]] = False
        new_pieces = distinct.filter(unmet)
        new_ids = (
            self._encode_pieces(new_pieces)
            if unmet.any()
            else pa.array([], pa.binary())
        )
        used = sum(part.nbytes for entry in self._known for part in entry)
        if unmet.any() and used + new_pieces.nbytes + new_ids.nbytes <= self._max_bytes:
            self._known.append((new_pieces, new_ids))
        order = np.argsort(np.concatenate([*places, np.flatnonzero(unmet)]))
        return pa.concat_arrays([*ids, new_ids]).take(order)
