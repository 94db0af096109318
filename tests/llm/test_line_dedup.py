"""Tests for line deduplication, using a brute-force scan of all line runs as the reference."""

import random

import pytest

import corpus_pipeline
from geoenrich.llm.line_dedup import (
    drop_repeated_runs,
    winnow_fingerprints,
    remove_repeated_runs,
)
from geoenrich.llm.queries import repeated_lines, table
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    corpus,
    sort_distinct_documents,
    make_prose,
)


def brute_force_line_dedup(rows, run_length):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        lines = text.split("\n") if text else []
        non_blank = [
            (pos, stripped)
            for pos, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        removed = set()
        for length in range(1, run_length + 1):
            for start in range(len(non_blank) - length + 1):
                positions, contents = zip(*non_blank[start : start + length])
                if contents in seen and (
                    length == run_length or len(b" ".join(contents).split()) > 50
                ):
                    removed.update(range(positions[0], positions[-1] + 1))
                seen.add(contents)
        deduped_text = text and "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(removed)
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(("gram", "window"), [(2, 2), (1, 1), (2, 4)])
def test_edge_cases_and_repetitive_texts_match_reference(
    spark, as_if_large, gram, window
):
    rng = random.Random(window)
    lines = ["a", "b", "c", " c\r", "d", ""]
    rows = [
        *EDGE_CASE_ROWS,
        *((k, "\n".join(rng.choices(lines, k=k % 20))) for k in range(80)),
    ]
    rows.append((99, "again\n" * 30_000))
    result_df = remove_repeated_runs(corpus(spark, rows), gram, window)
    assert sort_rows(result_df) == brute_force_line_dedup(rows, gram + window - 1)


def test_filter_removes_repeated_runs_and_drops_emptied_documents(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "x\na\nb\ny"),
        (3, "top\nx\n\na\nb\ny\nend"),
        (4, "a\nb\nc\n"),
        (5, None),
        (6, ""),
    ]
    expected = [rows[0], rows[1], (3, "top\nend"), rows[4], rows[5]]
    assert sort_rows(drop_repeated_runs(corpus(spark, rows))) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_query_and_stage_deduplicate_one_or_two_line_runs_over_fifty_words(
    spark, tmp_path
):
    line = make_prose(1, 51)
    first = make_prose(2, 25)
    second = make_prose(3, 26)
    long_line = make_prose(4, 600)
    spaced = make_prose(5, 50).replace(" ", " \t ")
    tabbed = make_prose(6, 51).replace(" ", "\t")
    fifty_words = f"{make_prose(7, 25)}\n{make_prose(8, 25)}"
    originals = [line, f"{first}\n{second}", spaced, tabbed, fifty_words]
    cases = [
        (text, text) for text in [*originals, spaced, fifty_words, f"{second}\n{first}"]
    ]
    cases += [
        (line, ""),
        (tabbed, ""),
        (f"{first}\n{second}", ""),
        (f"top\n {line}\r\nend", "top\nend"),
        (f"head\n{first}\n\n{second}\nfoot", "head\nfoot"),
        (f"top\n{line}\nother", "other"),
        (f"{long_line}\nbetween\n{long_line}", f"{long_line}\nbetween"),
    ]
    docs_df = corpus(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    assert sort_rows(
        repeated_lines(spark, str(tmp_path)).select("doc_id", "text")
    ) == sort_rows(expected)
    deduped_df = corpus_pipeline.line_dedup(spark, docs_df, str(tmp_path))
    assert sort_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        row for row in expected if row[1]
    )


def test_winnowing_samples_positions_and_covers_every_window(spark):
    docs_df = corpus(spark, [(1, "\n".join(map(str, range(1_000))))])
    positions = sorted(row.line for row in winnow_fingerprints(docs_df, 2, 7).collect())
    assert 200 < len(positions) < 300
    assert max(curr - prev for prev, curr in zip(positions, positions[1:])) <= 7


def test_handles_empty_corpus(spark):
    assert sort_rows(remove_repeated_runs(corpus(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = sort_rows(table(spark, small_dir, "documents").select("doc_id", "text"))
    assert sort_rows(repeated_lines(spark, small_dir)) == brute_force_line_dedup(
        rows, 3
    )
