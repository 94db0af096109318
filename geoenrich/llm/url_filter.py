"""Rule-based URL filtering, with character n-gram language models as a fallback.

The rules label a subset of the URLs. One Markov model is trained on the allowed URLs and another on
the blocked URLs. URLs that match no rule are classified by their likelihood under the two models.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.llm.corpus import checkpoint_to_scratch, skew_shuffle_join, sanitize_text

ALLOW, BLOCK = "allow", "block"

_VERDICTS = (BLOCK, ALLOW)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
_SCORE_DECIMALS = 3
_NEWTON_STEPS = 50
# Fits the logarithm of any double and makes sums independent of row order.
_EXACT_SUM_TYPE = "decimal(18,15)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 4,
    broadcast_grams: int = 250_000,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, log_ratio, p_block) per (page_id, url) row.

    The host is parsed after the first `://` and ASCII-lowercased. If the url is null or has no
    `://`, host and path are empty. The longest matching rule applies, with ties going to `block`.
    If no rule matches, the verdict is `block` when `p_block` exceeds 0.5.

    `log_ratio` is the per-character log-likelihood ratio of the block model to the allow model.
    The models are trained on 80% of the rule-labelled URLs, and the rest are held out to calibrate
    the ratio into `p_block`. If either class has no training URLs, `p_block` is 0.5. Contexts are
    up to `order` characters long. The models are unpruned n-gram tables; `broadcast_grams` limits
    how many n-grams are broadcast and does not affect the results. URLs are not truncated.
    Duplicate rows are each counted and classified, other columns are ignored, and empty input
    returns no rows.
    """
    rule_results = checkpoint_to_scratch(
        _apply_rules(pages, rules).withColumn("digest", F.unhex(F.sha2("url", 256)))
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)) == 0
    weights = [
        F.count_if(~is_holdout & (F.col("verdict") == label)).alias(label)
        for label in _VERDICTS
    ]
    urls = checkpoint_to_scratch(
        rule_results.groupBy("digest", "url").agg(F.count("*").alias("count"), *weights)
    )
    ratios = checkpoint_to_scratch(_compute_log_ratios(urls, order, broadcast_grams))
    scored_df = checkpoint_to_scratch(
        skew_shuffle_join(rule_results, ratios, ["digest"], key_counts=urls)
    )

    has_both_classes = all(urls.agg(*map(F.sum, _VERDICTS)).first())
    labelled_df = scored_df.filter(F.col("rule").isNotNull())
    slope, intercept = (
        _calibrate(labelled_df.filter(is_holdout)) if has_both_classes else (0.0, 0.0)
    )
    p_block = (1 + F.tanh((slope * F.col("log_ratio") + intercept) / 2)) / 2
    verdict = F.coalesce("verdict", F.when(p_block > 0.5, BLOCK).otherwise(ALLOW))
    return scored_df.drop("digest", "url").withColumns(
        {"verdict": verdict, "p_block": p_block}
    )


def count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Return (gram, count, block, allow) for each `url` n-gram of up to `order + 1` characters.

    `count` is the number of occurrences. `block` and `allow` weight each occurrence by the input
    column of the same name, so URLs that are scored but not used for training have zero weights.
    """
    suffixes = F.array(*[F.right("gram", F.lit(size)) for size in range(1, order + 2)])
    sums = [F.sum(name).alias(name) for name in ("count", *_VERDICTS)]
    return (
        urls.select(_explode_ngrams(order), F.lit(1).alias("count"), *_VERDICTS)
        .groupBy("gram")
        .agg(*sums)
        .select(F.explode(suffixes).alias("gram"), "count", *_VERDICTS)
        .groupBy("gram")
        .agg(*sums)
    )


def estimate_ngram_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Estimate each model's P(last character | context) for the longest `count_ngrams` n-grams.

    Uses Witten-Bell interpolation: the more distinct characters follow a context, the more weight
    goes to the lower-order estimate. N-grams that share a context or suffix differ in only one
    character, so the number of rows per window or join key is bounded by the alphabet size.
    """
    context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))

    def compute_context_stats(label: str) -> Column:
        return F.struct(
            F.col(label).alias("seen"),
            F.sum(label).over(context_window).alias("total"),
            F.count_if(F.col(label) > 0).over(context_window).alias("kinds"),
        ).alias(label)

    def interpolate(label: str, lower_order_prob: Column) -> Column:
        count, total, n_distinct = (
            F.col(label)[name] for name in ("seen", "total", "kinds")
        )
        estimate = F.when(
            n_distinct > 0,
            (count + n_distinct * lower_order_prob) / (total + n_distinct),
        )
        return estimate.otherwise(lower_order_prob).alias(label)

    ngram_stats = checkpoint_to_scratch(
        counts.select("gram", "count", *map(compute_context_stats, _VERDICTS))
    )
    estimates = ngram_stats.filter(F.length("gram") == 1).select(
        "gram",
        "count",
        *[interpolate(label, F.lit(_UNSEEN_CHAR_PROBABILITY)) for label in _VERDICTS],
    )
    for size in range(1, order + 1):
        lower_order_df = estimates.select(
            F.col("gram").alias("ending"), F.struct(*_VERDICTS).alias("known")
        )
        estimates = (
            ngram_stats.filter(F.length("gram") == size + 1)
            .withColumn("ending", F.right("gram", F.lit(size)))
            .join(lower_order_df.hint("merge"), "ending")
            .select(
                "gram",
                "count",
                *[interpolate(label, F.col("known")[label]) for label in _VERDICTS],
            )
        )
    return estimates


def _compute_log_ratios(urls: DataFrame, order: int, broadcast_grams: int) -> DataFrame:
    """Return (digest, log_ratio) for each distinct URL in `urls`.

    N-grams with more than 1 / `broadcast_grams` of all occurrences use a broadcast join, so fewer
    than `broadcast_grams` are broadcast. The rest use a shuffle join, where that share bounds skew.
    """
    models = estimate_ngram_probabilities(count_ngrams(urls, order), order)
    ratio = F.log(F.col(BLOCK) / F.col(ALLOW)).cast(_EXACT_SUM_TYPE)
    ratios = checkpoint_to_scratch(models.select("gram", "count", ratio.alias("ratio")))
    total_count = ratios.agg(F.sum("count")).first()[0] or 1
    is_frequent = F.col("count") / total_count * broadcast_grams > 1
    frequent_ratios = F.broadcast(ratios.filter(is_frequent))
    rare_ratios = ratios.filter(~is_frequent)

    ngrams = urls.select("digest", _explode_ngrams(order))
    rare_scores = skew_shuffle_join(
        ngrams.join(frequent_ratios, "gram", "anti"),
        rare_ratios,
        ["gram"],
        key_counts=rare_ratios,
    )
    scores = ngrams.join(frequent_ratios, "gram").unionByName(rare_scores)
    mean = F.sum("ratio").cast("double") / F.count("*")
    return scores.groupBy("digest").agg(mean.alias("log_ratio"))


def _explode_ngrams(order: int) -> Column:
    """Explode `url` into one n-gram per character and end marker, with `order` context chars."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return F.explode(ngrams).alias("gram")


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url = sanitize_text("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed_df = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule:string,verdict:string>")
    first_match = F.coalesce(*map(match_rule, rules_by_precedence), no_match)
    return parsed_df.withColumn("first", first_match).select(
        *parsed_df.columns, "first.*"
    )


def _calibrate(scored_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling: the slope and intercept that map `log_ratio` to the log-odds of `block`.

    Fits on a histogram of all rows, whose size is bounded by the range of the ratio. If either
    verdict is missing, the uncalibrated ratio is used as the log-odds.
    """
    histogram = scored_df.groupBy(
        F.round("log_ratio", _SCORE_DECIMALS), F.col("verdict") == BLOCK
    )
    ratios, is_blocked, counts = (
        np.array(sorted(histogram.count().collect()), float).reshape(-1, 3).T
    )
    n_blocked = counts @ is_blocked
    n_allowed = counts @ (1 - is_blocked)
    if not (n_blocked and n_allowed):
        return 1.0, 0.0
    targets = np.where(
        is_blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs + 1e-6 * np.eye(
            2
        )
        weights -= np.linalg.solve(hessian, inputs.T @ (counts * (probs - targets)))
    return float(weights[0]), float(weights[1])
