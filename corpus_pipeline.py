"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.

Every stage treats null text as empty, never truncates text, accepts extra columns with any name,
and returns empty output for empty input. Rows with the same id and text are kept or dropped
together until near-deduplication retains just one of them. See `geoenrich.llm.corpus` for the
ordering of null and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.byte_bpe import BytePairCodec, round_trip
from geoenrich.llm.corpus import checkpoint_result
from geoenrich.llm.decontamination import drop_contaminated
from geoenrich.llm.line_dedup import drop_repeated_runs
from geoenrich.llm.quality import drop_low_quality
from geoenrich.llm.queries import BYTE_RANKS, table, resolve_vocabulary_path
from geoenrich.llm.simhash import drop_near_duplicates
from geoenrich.llm.tokens import token_count


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical for their language."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of three lines or over 50 words, and drop documents left empty."""
    return drop_repeated_runs(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the earliest document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed `token_ids`, with hashes of the ids and the decoded text."""
    codec = BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS))
    return round_trip(docs, codec).select(
        "doc_id",
        "token_ids",
        token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, stage, spark, docs, sf_dir)
    return docs
