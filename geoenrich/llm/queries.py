"""Predefined queries that run each operator on a full table and hash any large outputs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.byte_bpe import BytePairCodec, round_trip
from geoenrich.llm.decontamination import flag_contaminated
from geoenrich.llm.library_tokenizer import LibraryTokenizer
from geoenrich.llm.line_dedup import remove_repeated_runs
from geoenrich.llm.quality import assess_quality
from geoenrich.llm.simhash import find_near_duplicate_groups
from geoenrich.llm.suffix_dedup import remove_repeated_substrings
from geoenrich.llm.token_files import read_token_files, write_token_files
from geoenrich.llm.tokens import token_count
from geoenrich.llm.toxicity import score_toxicity, train_toxicity
from geoenrich.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from geoenrich.llm.warc import read_warc, resolve_revisits, write_warc
from geoenrich.sources.storage import new_scratch_path

URL_RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by `URL_RULES` or models trained on them."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal statistics for each document."""
    return remove_repeated_substrings(
        table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the bytes they decode to."""
    codec = BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    return round_trip(table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset and checksum."""
    vocabulary_path = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = LibraryTokenizer.from_file(vocabulary_path, by_word=True)
    write_token_files(
        table(spark, data_dir, "documents"), output_dir, tokenizer, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or over 50 words from each document."""
    return remove_repeated_runs(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming radius 4."""
    groups = find_near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = table(spark, data_dir, "documents")
    model = train_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, with duplicate payloads as revisit records, and read them back."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    records = resolve_revisits(read_warc(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, distances from its language, and `kept` flag."""
    return assess_quality(table(spark, data_dir, "documents"))
