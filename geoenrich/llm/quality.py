"""Quality filtering by distribution divergence, using only built-in DataFrame functions.

Each document's character-class and common-word histograms are compared with the reference
distributions for its language by Jensen-Shannon distance. The references are computed from the
whole corpus, so no word lists are needed, but most of a language's distinct texts must be of good
quality.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.llm.corpus import (
    KEY,
    with_columns_evaluated_once,
    with_document_key,
    checkpoint_to_scratch,
    join_document_results,
)
from geoenrich.operators.joins import skew_join

# Each character is assigned to the first matching class, or to an implicit final catch-all class.
CHARACTER_CLASSES = {
    "lower": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\x20\x09-\x0D",
    "upper": r"\p{L}",
    "digit": r"\p{N}",
    "symbol": r"#*$%&|<>",
    "punctuation": r"\p{P}",
}
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. Distance thresholds are widened by the sampling noise expected for the text's
    length. A distance check is skipped for texts below `min_chars_to_compare` or
    `min_words_to_compare`, and for languages with fewer than `min_reference_texts` distinct texts
    that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 100
    min_reference_texts: int = 5
    common_words: int = 24


def assess_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of a corpus with a `lang` column.

    - `n_words`: words delimited by ASCII whitespace, and `word_chars`: their total code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in any trigram that occurs more than once in the text.
    - `class_distance`, `word_distance`: from 0 to 1, or null if skipped (see `QualityThresholds`).
    - `base_failed`: whether the text fails the base rules.
    - `kept`: whether the text passes both the base rules and the distance checks.

    A null or empty text has zero counts and fails. Texts without a language could be in any
    language, so they form their own reference group and are compared only by character class.
    """
    result_columns = ["base_failed", "kept", "class_distance", "word_distance"]
    return _apply_quality_rules(docs, thresholds).select(
        "doc_id", *_COUNT_COLUMNS, *result_columns
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Drop the rows that `assess_quality` rejects."""
    join_keys = [*KEY, "lang"]
    rejected = (
        _apply_quality_rules(docs, thresholds)
        .filter(~F.col("kept"))
        .select(join_keys)
        .distinct()
    )
    return join_document_results(
        _with_language(docs), rejected, "left_anti", join_keys
    ).select("row.*")


def jensen_shannon_distance(p: Column | str, q: Column | str) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two arrays that each sum to one."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    divergence = _total(
        F.zip_with(p, q, lambda a, b: (kl_term(a, b) + kl_term(b, a)) / 2)
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _apply_quality_rules(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    texts = _with_language(docs).drop("row")
    vocabulary = checkpoint_to_scratch(
        _get_common_words(texts, thresholds.common_words)
    )
    profiles = _profile_texts(skew_join(texts, vocabulary, ["lang"], "left"))
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    profiles = checkpoint_to_scratch(
        join_document_results(profiles, _count_repeated_words(texts), "left")
        .fillna({"n_repeat_words": 0})
        .withColumn(
            "base_failed", (F.col("n_words") < thresholds.min_words) | is_repetitive
        )
    )
    df = skew_join(
        profiles,
        checkpoint_to_scratch(_build_reference_distributions(profiles, thresholds)),
        ["lang"],
        "left",
    )

    is_comparable = F.col("class_reference").isNotNull() & (F.col("n_words") > 0)
    has_enough_chars = F.col("n_chars") >= thresholds.min_chars_to_compare
    has_enough_words = (F.col("n_words") >= thresholds.min_words_to_compare) & (
        F.col("lang") != ""
    )
    df = with_columns_evaluated_once(
        df,
        class_distance=F.when(
            is_comparable & has_enough_chars,
            jensen_shannon_distance(_shares("classes", "n_chars"), "class_reference"),
        ),
        word_distance=F.when(
            is_comparable & has_enough_words,
            jensen_shannon_distance(_shares("words", "n_words"), "word_reference"),
        ),
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, histogram_col: str, sample_size_col: str
    ) -> Column:
        # Expected divergence between a sample of this size and its source distribution.
        sampling_noise = F.try_divide(
            F.size(histogram_col) - 1, 8 * math.log(2) * F.col(sample_size_col)
        )
        return F.coalesce(
            F.col(distance_col) > F.sqrt(threshold**2 + sampling_noise), F.lit(False)
        )

    is_rejected = (
        F.col("base_failed")
        | exceeds_threshold(
            "class_distance", thresholds.max_class_distance, "classes", "n_chars"
        )
        | exceeds_threshold(
            "word_distance", thresholds.max_word_distance, "words", "n_words"
        )
    )
    return df.withColumn("kept", ~is_rejected)


def _with_language(docs: DataFrame) -> DataFrame:
    lang = F.col("row.lang") if "lang" in docs.columns else F.lit(None)
    return with_document_key(docs).withColumn("lang", F.coalesce(lang, F.lit("")))


def _split_words() -> Column:
    # Splitting on a single literal character avoids regex matching.
    normalized = F.col("text")
    for whitespace in "\t\n\x0b\x0c\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def _get_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return (lang, common): each language's top words by document frequency, case-sensitive."""
    doc_words = texts.select(
        "lang", F.explode(F.array_distinct(_split_words())).alias("word")
    )
    word_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = doc_words.groupBy("lang", "word").count().withColumn("place", word_rank)
    top_words_by_lang = ranked.filter(F.col("place") <= top_n).groupBy("lang")
    return top_words_by_lang.agg(F.sort_array(F.collect_list("word")).alias("common"))


def _profile_texts(texts: DataFrame) -> DataFrame:
    """Compute basic counts and the `classes` and `words` histograms without shuffling the text."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    df = with_columns_evaluated_once(_with_char_class_histogram(texts), lines=lines)
    n_dup_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    df = with_columns_evaluated_once(
        df, tokens=_split_words(), n_dup_lines=n_dup_lines.cast("long")
    )
    class_counts = {
        name: F.col("classes")[k] for k, name in enumerate(CHARACTER_CLASSES)
    }
    return _with_word_histogram(df).select(
        *[
            "doc_id",
            *KEY,
            "lang",
            "classes",
            "words",
            "n_chars",
            "n_words",
            "n_dup_lines",
        ],
        (F.col("n_chars") - class_counts["space"]).cast("long").alias("word_chars"),
        class_counts["symbol"].cast("long").alias("n_symbols"),
    )


def _with_char_class_histogram(texts: DataFrame) -> DataFrame:
    """Add `n_chars` and the `classes` histogram, counted by stripping each class in turn."""
    remaining = F.col("text")
    lengths = [F.length("text")]
    for char_class in CHARACTER_CLASSES.values():
        remaining = F.regexp_replace(remaining, f"[{char_class}]+", "")
        lengths.append(F.length(remaining))
    class_counts = [before - after for before, after in zip(lengths, [*lengths[1:], 0])]
    return texts.withColumns({"n_chars": lengths[0], "classes": F.array(*class_counts)})


def _with_word_histogram(df: DataFrame) -> DataFrame:
    """Add `n_words` and the `words` histogram: a bin per `common` word and one for other `tokens`.

    Tokens short enough to match are joined into a string, and each word is counted from the change
    in length when it is removed. This is several times faster than comparing array elements.
    """

    def count_occurrences(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        removed_bytes = F.octet_length("short") - F.octet_length(
            F.replace("short", padded)
        )
        return (removed_bytes / F.octet_length(padded)).cast("long")

    df = with_columns_evaluated_once(
        df, longest=F.array_max(F.transform("common", F.octet_length))
    )
    short_tokens = F.filter(
        "tokens", lambda word: F.octet_length(word) <= F.col("longest")
    )
    joined_tokens = F.concat(F.lit(" "), F.concat_ws("  ", short_tokens), F.lit(" "))
    df = with_columns_evaluated_once(
        df, short=joined_tokens, n_words=F.size("tokens").cast("long")
    )
    df = with_columns_evaluated_once(df, times=F.transform("common", count_occurrences))
    other_count = F.col("n_words") - _total(F.col("times")).cast("long")
    return with_columns_evaluated_once(df, words=F.array_append("times", other_count))


def _count_repeated_words(texts: DataFrame) -> DataFrame:
    """Return `n_repeat_words` per document key, omitting texts without repeats.

    Sorting a text's n-grams makes duplicates adjacent, so only the duplicates are shuffled.
    """
    offsets = range(_REPEAT_WINDOW)
    n_words = F.size("tokens")
    shifted = [F.slice("tokens", k + 1, n_words).alias(f"w{k}") for k in offsets]
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(0), n_words).alias("at"))
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(texts, tokens=_split_words()),
        one=F.sort_array(ngrams),
    )
    adjacent_pairs = F.arrays_zip("one", F.slice("one", 2, F.size("one")).alias("next"))
    # N-grams that extend past the end of the text contain a null, so they never match.
    is_duplicate = reduce(
        and_, (F.col(f"one.w{k}") == F.col(f"next.w{k}") for k in offsets)
    )
    positions = F.array(
        *[
            F.col(f"{ngram_col}.at") + k
            for ngram_col in ("one", "next")
            for k in offsets
        ]
    )
    return (
        df.select(*KEY, F.inline(adjacent_pairs))
        .filter(is_duplicate)
        .select(*KEY, F.explode(positions).alias("place"))
        .groupBy(KEY)
        .agg(F.count_distinct("place").alias("n_repeat_words"))
    )


def _build_reference_distributions(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Build (lang, class_reference, word_reference) from distinct texts that pass the base rules.

    Character classes use the median proportion, which is robust to outliers. Word counts are too
    sparse in short texts for a median, so words use their overall relative frequency.
    """
    valid_profiles = profiles.filter(~F.col("base_failed") & (F.col("n_words") > 0))
    distinct = valid_profiles.select(
        "lang", "tie", "n_chars", "classes", "words"
    ).distinct()
    permille = F.transform(
        "classes", lambda count: F.round(1000.0 * count / F.col("n_chars"))
    )
    class_weights = (
        distinct.select("lang", F.posexplode(permille).alias("bin", "share"))
        .groupBy("lang", "bin", "share")
        .count()
        .groupBy("lang", "bin")
        .agg(
            F.percentile("share", 0.5, F.col("count")).alias("weight"),
            F.sum("count").alias("n"),
        )
        .filter(F.col("n") >= thresholds.min_reference_texts)
    )
    word_counts = distinct.select("lang", F.posexplode("words").alias("bin", "times"))
    word_counts = word_counts.groupBy("lang", "bin").agg(F.sum("times").alias("weight"))

    def normalize_weights(bins: DataFrame, output_col: str) -> DataFrame:
        weights = F.sort_array(F.collect_list(F.struct("bin", "weight")))["weight"]
        totals = bins.groupBy("lang").agg(
            weights.alias("weights"), F.sum("weight").alias("total")
        )
        return totals.filter("total > 0").select(
            "lang", _shares("weights", "total").alias(output_col)
        )

    return normalize_weights(class_weights, "class_reference").join(
        normalize_weights(word_counts, "word_reference"), "lang"
    )


def _shares(counts_col: str, total_col: str) -> Column:
    return F.transform(counts_col, lambda count: count / F.col(total_col))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
