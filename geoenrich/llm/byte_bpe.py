"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Text is pre-tokenized into pieces with a regex. Each piece starts as single bytes, and the adjacent
pair whose concatenation has the lowest rank is merged, leftmost first, until no pair has a rank
(see `pair_merging`).
"""

import base64
import functools
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import arrays
from geoenrich.llm.arrays import Batches
from geoenrich.llm.corpus import configure_workers, sanitize_text
from geoenrich.llm.pair_merging import PairMerger
from geoenrich.llm.tokens import TOKEN_ID_DTYPE, PieceCache

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec for a vocabulary of `BASE64 RANK` lines, where a token's rank is its id.

    There are no special tokens. A piece that is already a token is encoded without merging.
    """

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a `.tiktoken` rank file. Executors receive its contents and need no file access."""
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. A piece of n bytes takes O(n log n) time."""
        pretokenize = regex.compile(self.pattern).findall
        pieces = pa.array(
            map(pretokenize, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )
        encoder, _ = _load_vocabulary(self.ranks)
        return encoder.encode(pieces)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes. An unknown id raises `IndexError`."""
        packed, row_offsets = arrays.flatten_binary(ids)
        _, tokens_by_id = _load_vocabulary(self.ranks)
        tokens = tokens_by_id.take(packed.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, token_offsets = arrays.flatten_binary(tokens)
        return arrays.to_binary_array(
            data, token_offsets[row_offsets // TOKEN_ID_DTYPE.itemsize]
        )


def decode_token_ids(codec: BytePairCodec, ids_column: str = "token_ids") -> Column:
    """Decode packed ids to bytes, the inverse of `tokens.token_ids`. Null gives empty bytes."""
    configure_workers(SparkSession.active())

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return codec.decode(packed)

    return decode(F.coalesce(ids_column, F.lit(b"")))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and then decode each text, returning (doc_id, token_ids, decoded) per row.

    This uses one Python process per task, whereas `token_ids` and `decode_token_ids` need two.
    Null or empty text gives empty ids and bytes, and long text is not truncated. Duplicate rows
    are each encoded, other columns are ignored, and an empty corpus gives no rows.
    """
    configure_workers(docs.sparkSession)

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in batches:
            ids = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "decoded": codec.decode(ids),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        encode_and_decode, "doc_id bigint, token_ids binary, decoded binary"
    )


@functools.lru_cache(maxsize=1)
def _load_vocabulary(lines: bytes) -> tuple[PieceCache, pa.Array]:
    """Build a vocabulary's encoder and id-to-token lookup, cached per process."""
    entries = map(bytes.split, filter(bytes.strip, lines.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )
    return PieceCache(PairMerger(ranks).encode), tokens
