"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "rank",
    "tie",
    "row",
    "count",
    "lines",
    "fingerprint",
    "kept",
    "score",
    "start",
    "a.b",
]

_COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ko ri mel tan su vo pli dre nu gar est".split()


def make_prose(seed: int, n_words: int = 80) -> str:
    """Generate one line of random text: about 30% stop words and the rest synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def make_paragraphs(*seeds: int) -> str:
    return "\n".join(make_prose(seed, 30) for seed in seeds)


EDGE_CASE_ROWS: Rows = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c\n"),
    (903, "One"),
    (
        904,
        "Ünï ÇÖDÉ\u00a0ß 漢字 😀 e\u0301 \x00\x1c\u2028 it's <|endoftext|> 12\r\n" * 9,
    ),
    (905, make_paragraphs(901, 902, 903)),
    (905, make_paragraphs(901, 902, 903)),
    (906, make_prose(904)),
    (906, make_prose(905)),
    (-(2**63), make_prose(906)),
    (2**40, make_paragraphs(901, 902, 903)),
    (None, f"{make_prose(906)}\n{make_paragraphs(901, 902, 903)}"),
    (None, None),
    (907, make_paragraphs(*range(1_000, 2_200))),
]


def corpus(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a corpus in up to three partitions, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs_df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def sort_distinct_documents(rows: Rows) -> Rows:
    """Return the distinct documents sorted by ID, with null IDs last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
