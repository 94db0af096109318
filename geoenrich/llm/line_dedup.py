"""Deduplicate runs of consecutive lines using winnowing.

Follows Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003), using lines instead of characters. A line may be a whole paragraph, so runs with
many words but too few lines for winnowing are also fingerprinted individually.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.corpus import (
    KEY,
    with_columns_evaluated_once,
    with_document_key,
    checkpoint_to_scratch,
    sanitize_text,
    join_document_results,
    with_group_aggregates,
)

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_repeated_runs(
    docs: DataFrame, gram: int = 2, window: int = 2, word_threshold: int = 50
) -> DataFrame:
    """Remove every line that is part of a long run with an earlier occurrence.

    A run is long if it has `gram + window - 1` lines, or more than `word_threshold` words
    regardless of line count. Words are split on ASCII whitespace.

    Returns (doc_id, text, n_lines, n_removed_lines) for each input row. Lines are split on `\\n`
    and trimmed for comparison. Blank lines do not count towards a run and are removed only when
    inside one. Runs never cross documents, may overlap, and are detected on the original input.
    Null text stays null, and both null and empty texts have zero lines.

    Rows with the same id and text count as one document and are not deduplicated against each
    other; see `corpus` for other tie-breaking rules. Texts may be of any length, other columns are
    ignored, and an empty corpus returns no rows.
    """
    deduped_df = _deduplicate_lines(docs, gram, window, word_threshold)
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def drop_repeated_runs(
    docs: DataFrame, gram: int = 2, window: int = 2, word_threshold: int = 50
) -> DataFrame:
    """Deduplicate text as in `remove_repeated_runs` and drop documents that lose all content.

    If present, `n_chars` is recomputed for modified texts. Other columns pass through unchanged.
    """
    is_modified = F.col("n_removed_lines") > 0
    is_emptied = is_modified & (F.btrim("text", F.lit(f"{_WHITESPACE_CHARS}\n")) == "")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    retained_df = _deduplicate_lines(docs, gram, window, word_threshold).filter(
        ~is_emptied
    )
    return retained_df.select(row.alias("row")).select("row.*")


def winnow_fingerprints(docs: DataFrame, gram: int, window: int) -> DataFrame:
    """Select the minimum of every `window` consecutive `gram`-line hashes (rightmost on ties).

    Identical runs contain the same window, so they are guaranteed to share its fingerprint. Each
    row has the document key, the `fingerprint`, its `line` index among non-blank lines, and the
    hashes of the `window - 1` lines `before` and `after` it, nearest first.
    """

    def get_line_hashes(positions: list[Column]) -> Column:
        hashes = F.array(*[F.get("hashes", pos) for pos in positions])
        return F.array_compact(hashes.cast("array<bigint>"))

    def find_min_hash_position(start: Column) -> Column:
        grams = [
            F.struct(
                F.get("grams", start + offset).alias("hash"),
                (-start - offset).alias("back"),
            )
            for offset in range(window)
        ]
        return -F.array_min(F.array(*grams))["back"]

    def build_fingerprint_struct(line: Column) -> Column:
        return F.struct(
            F.get("grams", line).alias("fingerprint"),
            line.alias("line"),
            get_line_hashes([line - offset for offset in range(1, window)]).alias(
                "before"
            ),
            get_line_hashes(
                [line + gram + offset for offset in range(window - 1)]
            ).alias("after"),
        )

    hashed_df = with_columns_evaluated_once(
        with_document_key(docs),
        hashes=F.transform(_non_blank_lines(), lambda line: F.xxhash64(line)),
    )
    grams = _map_sliding_windows(
        "hashes",
        gram,
        lambda pos: F.xxhash64(*[F.get("hashes", pos + k) for k in range(gram)]),
    )
    selected_positions = F.array_distinct(
        _map_sliding_windows("grams", window, find_min_hash_position)
    )
    return with_columns_evaluated_once(hashed_df, grams=grams).select(
        *KEY, F.inline(F.transform(selected_positions, build_fingerprint_struct))
    )


def _find_repeated_runs(docs: DataFrame, gram: int, window: int) -> DataFrame:
    """Find repeated runs of `gram + window - 1` lines, as (document key, `start`, `length`).

    Positions sharing a fingerprint are extended as a group rather than pairwise: for each split of
    the remaining lines between left and right context, positions that still match stay in one
    group. Winnowing guarantees that a longer match continues at the next fingerprint.
    """
    candidates_df = with_group_aggregates(
        checkpoint_to_scratch(winnow_fingerprints(docs, gram, window)), ["fingerprint"]
    )
    left = F.col("left")
    right = window - 1 - F.col("left")
    extended_df = checkpoint_to_scratch(
        candidates_df.withColumn(
            "left", F.explode(F.sequence(F.lit(0), F.size("before")))
        )
        .filter(right <= F.size("after"))
        .select(
            "fingerprint",
            F.xxhash64(
                left, F.slice("before", 1, left), F.slice("after", 1, right)
            ).alias("rest"),
            F.struct(*KEY, (F.col("line") - left).alias("start")).alias("place"),
        )
    )
    duplicates_df = _get_duplicate_occurrences(extended_df, ["fingerprint", "rest"])
    return duplicates_df.withColumn("length", F.lit(gram + window - 1))


def _find_repeated_passages(
    docs: DataFrame, lengths: range, word_threshold: int
) -> DataFrame:
    """Find repeated runs with more than `word_threshold` words and a line count in `lengths`.

    Returns the same columns as `_find_repeated_runs`.
    """

    def count_words(line: Column) -> Column:
        # Cap the count: one word over the threshold qualifies every run containing this line.
        return F.size(F.split(line, f"[{_WHITESPACE_CHARS}]+", word_threshold + 1))

    def build_runs(length: int) -> Column:
        def build_run_struct(start: Column) -> Column:
            positions = [start + offset for offset in range(length)]
            return F.struct(
                F.xxhash64(*[F.get("hashes", pos) for pos in positions]).alias(
                    "fingerprint"
                ),
                sum(F.get("word_counts", pos) for pos in positions).alias("words"),
                start.alias("start"),
                F.lit(length).alias("length"),
            )

        return F.coalesce(
            _map_sliding_windows("hashes", length, build_run_struct), F.array()
        )

    hashed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(with_document_key(docs), lines=_non_blank_lines()),
        hashes=F.transform("lines", lambda line: F.xxhash64(line)),
        word_counts=F.transform("lines", count_words),
    )
    passages_df = checkpoint_to_scratch(
        hashed_df.select(*KEY, F.inline(F.concat(*map(build_runs, lengths))))
        .filter(F.col("words") > word_threshold)
        .select("fingerprint", F.struct(*KEY, "start", "length").alias("place"))
    )
    return _get_duplicate_occurrences(passages_df, ["fingerprint"])


def _get_duplicate_occurrences(runs_df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by `keys` and return the `place` fields of every occurrence after the earliest."""
    matches_df = with_group_aggregates(runs_df, keys, F.min("place").alias("earliest"))
    return matches_df.filter(F.col("place") > F.col("earliest")).select("place.*")


def _deduplicate_lines(
    docs: DataFrame, gram: int, window: int, word_threshold: int
) -> DataFrame:
    if min(gram, window, word_threshold) < 1:
        raise ValueError("gram, window and words must be positive")
    duplicates_df = _find_repeated_runs(docs, gram, window)
    if short_run_lengths := range(1, gram + window - 1):
        duplicates_df = duplicates_df.unionByName(
            _find_repeated_passages(docs, short_run_lengths, word_threshold)
        )
    runs_by_doc_df = duplicates_df.groupBy(KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("runs")
    )
    df = join_document_results(
        with_document_key(docs).drop("text"), runs_by_doc_df, "left"
    )
    df = with_columns_evaluated_once(df, lines=F.split(sanitize_text("row.text"), "\n"))
    line_indices = F.sequence(F.lit(0), F.size("lines") - 1)
    df = with_columns_evaluated_once(
        df,
        filled=F.filter(
            line_indices, lambda pos: _trim_line(F.get("lines", pos)) != ""
        ),
    )
    duplicate_ranges = F.transform(
        F.coalesce("runs", F.array()),
        lambda run: F.sequence(
            F.get("filled", run["start"]),
            F.get("filled", run["start"] + run["length"] - 1),
        ),
    )
    df = with_columns_evaluated_once(
        df, kept=F.array_except(line_indices, F.flatten(duplicate_ranges))
    )
    deduped_text = F.array_join(
        F.transform("kept", lambda pos: F.get("lines", pos)), "\n"
    )
    return with_columns_evaluated_once(
        df,
        text=F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(deduped_text),
        n_lines=F.when(F.col("row.text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long"),
        n_removed_lines=(F.size("lines") - F.size("kept")).cast("long"),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE_CHARS))


def _non_blank_lines() -> Column:
    """Return the trimmed, non-blank lines of `text`."""
    return F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")


def _map_sliding_windows(
    array_column: str, length: int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to the start index of each window of `length` items; return null if none fit."""
    last_start = F.size(array_column) - length
    return F.when(last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), func))
