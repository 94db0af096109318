"""Tests for benchmark decontamination, using a brute-force search of all alignments as the reference."""

import random
import re
from itertools import combinations

import pytest

from geoenrich.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    flag_contaminated,
)
from geoenrich.llm.queries import benchmark_overlaps, table
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    corpus,
    make_prose,
)

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_decontamination(rows, items):
    inverted_index = {}
    for item_id, text in items:
        for pos, word in enumerate(split_words(text)):
            inverted_index.setdefault(word, []).append((item_id, pos))
    for doc_id, text in rows:
        alignments, matches = {}, {}
        for pos, word in enumerate(split_words(text)):
            for item_id, item_pos in inverted_index.get(word, []):
                alignments.setdefault((item_id, pos - item_pos), []).append(pos)
        for (item_id, _), positions in alignments.items():
            for first, last in zip(positions, positions[9:]):
                if last - first < 13:
                    matches.setdefault(item_id, []).extend([first, last])
        yield doc_id, bool(matches), sorted(
            (k, min(bounds), max(bounds)) for k, bounds in matches.items()
        )


def collect_flagged_rows(flagged_df):
    return sort_rows(
        (doc_id, contaminated, list(map(tuple, matches)))
        for doc_id, contaminated, matches in flagged_df.collect()
    )


def test_matches_with_three_substitutions_at_any_position_but_not_four(
    spark, as_if_large
):
    cases = [*combinations(range(13), 3), *combinations(range(13), 4)]
    rows = [
        (
            doc_id,
            " ".join(
                "other" if pos in replaced else word
                for pos, word in enumerate(BENCHMARK_WORDS)
            ),
        )
        for doc_id, replaced in enumerate(cases)
    ]
    result_df = flag_contaminated(
        corpus(spark, rows), benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    )
    expected = [(doc_id, len(replaced) == 3) for doc_id, replaced in enumerate(cases)]
    assert sort_rows(result_df.select("doc_id", "contaminated")) == sort_rows(expected)


def test_edited_passages_and_edge_cases_match_reference(spark):
    rng = random.Random(1)
    items = [(k, make_prose(k, 15 + k)) for k in range(20)]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(100):
        passage = rng.choice(items)[1].split()[rng.randrange(8) :]
        edited = [word.upper() if rng.random() > 0.3 else "new" for word in passage]
        rows.append(
            (doc_id, f"{make_prose(100 + doc_id, doc_id % 9)} {', '.join(edited)}!")
        )
    items += [(30, make_prose(1_500, 30)), (31, None), (32, ""), items[0]]
    actual = collect_flagged_rows(
        flag_contaminated(corpus(spark, rows), benchmark(spark, items))
    )
    assert actual == sort_rows(brute_force_decontamination(rows, set(items)))
    assert 30 < sum(contaminated for _, contaminated, _ in actual) < 90


def test_short_items_require_full_match_and_matches_do_not_span_documents(spark):
    eight_words = make_prose(1, 8)
    seven_words = make_prose(2, 7)
    long_item = make_prose(3, 18).split()
    clean_rows = [
        (2, seven_words),
        (3, eight_words.rpartition(" ")[0]),
        (4, " ".join(long_item[:9])),
    ]
    clean_rows += [(5, " ".join(long_item[9:])), (1, "same id"), (None, None)]
    docs_df = corpus(
        spark, [(1, f"So: {eight_words}."), (None, eight_words), *clean_rows]
    ).coalesce(1)
    benchmark_df = benchmark(
        spark, [(None, eight_words), (2, seven_words), (3, " ".join(long_item))]
    )
    assert sort_rows(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_flagged_rows(
            flag_contaminated(corpus(spark, []), benchmark(spark, [(1, make_prose(1))]))
        )
        == []
    )
    result_df = flag_contaminated(
        corpus(spark, EDGE_CASE_ROWS[:1]), benchmark(spark, [])
    )
    assert collect_flagged_rows(result_df) == [(900, False, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapCriteria(masks=("11111",))


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = sort_rows(table(spark, small_dir, "documents").select("doc_id", "text"))
    items = sort_rows(table(spark, small_dir, "benchmark"))
    assert collect_flagged_rows(benchmark_overlaps(spark, small_dir)) == sort_rows(
        brute_force_decontamination(rows, items)
    )
