"""Tests for quality metrics against a pure-Python reference, and for filter decisions against labels."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoenrich.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
)
from geoenrich.llm.queries import quality_verdicts, table
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    corpus,
    make_prose,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    return (
        *counts,
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < max(50, 2 * n_repeat_words),
    )


def numbered(count):
    return " ".join(f"w{i}" for i in range(count))


def test_metrics_match_reference_on_edge_cases_and_at_thresholds(spark, as_if_large):
    texts = [
        "a a a",
        "a a a a",
        "x\n\n \nx\nx \n \nx",
        "#1 <b> a|b €",
        numbered(49),
        numbered(50),
    ]
    texts += [
        f"{numbered(30)} {'ho ' * 30}",
        f"{numbered(30)} {'ho ' * 31}",
        "ho " * 50_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = (
        assess_quality(corpus(spark, rows))
        .select("doc_id", *BASE_COLUMNS, "kept")
        .collect()
    )
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_drops_outliers_within_each_language(spark):
    # These texts are deliberately corrupted in ways that still pass the base rules.
    corrupted_texts = [
        make_prose(1, 300).upper(),
        make_prose(2, 300).replace(" ", "### "),
        " ".join(word for word in make_prose(3, 400).split() if len(word) > 4),
    ]
    valid_rows = [
        (doc_id, make_prose(doc_id, 50 + 10 * doc_id)) for doc_id in range(40)
    ]
    valid_rows += [
        valid_rows[0],
        (None, make_prose(50, 200)),
        (70, corrupted_texts[0]),
        (71, corrupted_texts[2]),
    ]
    lang = F.when(F.col("doc_id") == 70, "rare").when(
        ~F.col("doc_id").eqNullSafe(71), "en"
    )
    docs_df = corpus(
        spark, [*valid_rows, *enumerate(corrupted_texts), (60, None)]
    ).withColumn("lang", lang)
    assert sort_rows(drop_low_quality(docs_df).drop("lang")) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in valid_rows
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    result_df = spark.createDataFrame(pairs, ["p", "q"]).select(
        jensen_shannon_distance("p", "q")
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx([0, 1, 0.5579230])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["empty", "blank"])
def test_handles_corpus_without_words(spark, rows):
    result_df = assess_quality(corpus(spark, rows)).select(
        "doc_id", *BASE_COLUMNS, "kept"
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, 0, 0, 0, 0, 0, True, False) for doc_id, _ in rows
    )


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    docs_df, labels_df = (
        table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result_df = quality_verdicts(spark, medium_dir)
    rows = result_df.join(docs_df, "doc_id").join(labels_df, "doc_id", "left").collect()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == reference_quality_metrics(row.text)
        for row in rows
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
