"""Store a corpus as compressed token id files with random access to each document.

Documents are sorted by id across a folder's files, taken in file name order. File layout:

    magic       8 bytes
    blocks      concatenated token ids of all documents (see `patched_blocks`); the last block is
                padded by repeating the last id
    index       start offset of each block, plus the end offset of the last (8 bytes each)
    documents   per document: doc_id (8), null flag (1), token offset (8), token count (8)
    trailer     index offset, document table offset, document count and token count (8 each),
                followed by the magic bytes again
"""

import io
import struct
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.llm import arrays, files
from geoenrich.llm.arrays import Batches
from geoenrich.llm.corpus import KEY, with_document_key
from geoenrich.llm.patched_blocks import BLOCK_SIZE, pack, unpack
from geoenrich.llm.tokens import TOKEN_ID_DTYPE, Tokenizer
from geoenrich.session import get_shuffle_partitions
from geoenrich.sources import storage

SUFFIX = ".tokens"

_MAGIC = b"PFORTOK1"
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("start", "<i8"), ("count", "<i8")]
)
_TRAILER = struct.Struct("<4q8s")
_IDS_PER_BATCH = 512 * BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    *,
    percentile: float = 90,
    n_files: int | None = None,
) -> None:
    """Tokenize each row's text, append `end_id`, and write the ids to a new or empty folder.

    Null or empty text produces only `end_id`, and long text is not truncated. Duplicate rows are
    kept, texts with the same doc_id are sorted by hash, and null ids sort last. Other columns are
    ignored. Writes at most `n_files` files (by default, one per shuffle partition), and none for
    an empty corpus.
    """
    sorted_docs = (
        with_document_key(docs)
        .select(F.col("doc_id").isNull().alias("no_id"), *KEY, "text")
        .repartitionByRange(n_files or get_shuffle_partitions(docs.sparkSession), *KEY)
        .sortWithinPartitions(*KEY, "no_id")
    )
    write_partition = partial(
        _write_file, tokenizer=tokenizer, end_id=end_id, percentile=percentile
    )
    files.write_partitions(sorted_docs, folder, SUFFIX, write_partition)


def read_token_files(
    spark: SparkSession, folder: str, docs_per_read: int = 2_000
) -> DataFrame:
    """Return (doc_id, start, token_ids) per document, where `start` is its global token offset.

    Large files are split across tasks using the block index. Raises FileNotFoundError if the
    folder has no success marker.
    """
    if not storage.exists(spark, f"{folder}/{files.SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    files_df = files.list_files(spark, folder, SUFFIX)
    file_totals = files_df.mapInArrow(
        _read_file_totals, "file string, n_docs bigint, n_ids bigint"
    )
    # An unpartitioned window is safe here because there is only one row per file.
    token_offset = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    split_starts = F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(docs_per_read))
    return (
        file_totals.withColumn("before", token_offset)
        .select("file", "before", F.explode(split_starts).alias("first"))
        .repartition(get_shuffle_partitions(spark), "file", "first")
        .mapInArrow(
            partial(_read_documents, count=docs_per_read),
            "doc_id bigint, start bigint, token_ids binary",
        )
    )


class TokenFileReader:
    """Random-access reader for an open token file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_TRAILER.size, io.SEEK_END)
        *trailer, magic = _TRAILER.unpack(file.read(_TRAILER.size))
        if magic != _MAGIC:
            raise ValueError("not a whole token file")
        self._index_at, self._documents_at, self.n_docs, self.n_ids = trailer

    def documents(self, first_doc: int, count: int) -> np.ndarray:
        """Read up to `count` document table entries, starting at index `first_doc`."""
        offset = self._documents_at + first_doc * _DOCUMENT_DTYPE.itemsize
        return self._read(offset, min(count, self.n_docs - first_doc), _DOCUMENT_DTYPE)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions [start, end), decoding only the required blocks."""
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        index = self._read(
            self._index_at + start_block * _OFFSET_DTYPE.itemsize,
            end_block - start_block + 1,
            _OFFSET_DTYPE,
        )
        data = self._read(index[0], index[-1] - index[0], np.dtype(np.uint8))
        return unpack(data, index[:-1] - index[0])[start - start_block * BLOCK_SIZE :][
            : end - start
        ]

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        self._file.seek(offset)
        return np.frombuffer(self._file.read(count * dtype.itemsize), dtype, count)


def _write_file(
    batches: Batches,
    file: BinaryIO,
    tokenizer: Tokenizer,
    end_id: int,
    percentile: float,
) -> None:
    file.write(_MAGIC)
    index, doc_entries = [np.array([len(_MAGIC)])], []

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            data, offsets = pack(ids[start : start + _IDS_PER_BATCH], percentile)
            index.append(index[-1][-1] + offsets[1:])
            file.write(data)

    buffer = np.zeros(0, TOKEN_ID_DTYPE)
    for batch in batches:
        packed, offsets = arrays.flatten_binary(tokenizer.encode(batch["text"]))
        bounds = offsets // TOKEN_ID_DTYPE.itemsize
        entries = np.zeros(len(batch), _DOCUMENT_DTYPE)
        entries["doc_id"], entries["no_id"] = batch["rank"], batch["no_id"]
        entries["count"] = np.diff(bounds) + 1
        doc_entries.append(entries)
        buffer = np.concatenate(
            [buffer, np.insert(packed.view(TOKEN_ID_DTYPE), bounds[1:], end_id)]
        )
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(np.pad(buffer, (0, -len(buffer) % BLOCK_SIZE), "edge"))

    doc_table, offsets = np.concatenate(doc_entries), np.concatenate(index).astype(
        _OFFSET_DTYPE
    )
    starts = arrays.sizes_to_offsets(doc_table["count"])
    doc_table["start"] = starts[:-1]
    file.write(offsets.tobytes() + doc_table.tobytes())
    index_offset = offsets[-1]
    file.write(
        _TRAILER.pack(
            index_offset,
            index_offset + offsets.nbytes,
            len(doc_table),
            starts[-1],
            _MAGIC,
        )
    )


def _read_file_totals(batches: Batches) -> Batches:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        with files.open_file(uri) as file:
            reader = TokenFileReader(file)
        yield pa.record_batch(
            {"file": [uri], "n_docs": [reader.n_docs], "n_ids": [reader.n_ids]}
        )


def _read_documents(batches: Batches, count: int) -> Batches:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with files.open_file(split["file"]) as file:
            reader = TokenFileReader(file)
            entries = reader.documents(split["first"], count)
            for block in arrays.blocks(entries["count"], _IDS_PER_BATCH):
                docs = entries[block]
                start, bounds = docs["start"][0], arrays.sizes_to_offsets(docs["count"])
                ids = reader.ids(start, start + bounds[-1]).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            docs["doc_id"].copy(), mask=docs["no_id"].copy()
                        ),
                        "start": split["before"] + docs["start"],
                        "token_ids": arrays.to_binary_array(ids, bounds),
                    }
                )
