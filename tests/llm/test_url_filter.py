"""Tests for URL rule matching and the n-gram fallback for unmatched URLs. All URLs are synthetic."""

import math
import random
from collections import Counter
from statistics import fmean
from string import ascii_letters

import pytest
from pyspark.sql import functions as F

from geoenrich.llm.queries import URL_RULES
from geoenrich.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    count_ngrams,
    estimate_ngram_probabilities,
    classify_urls,
)
from tests.llm.building import sort_rows


def pages(spark, urls):
    df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)
    return df.withColumns(
        {name: F.lit(0) for name in ("host", "rule", "verdict", "first")}
    )


def extract_ngrams(url):
    padded = f"\2\2\2\2{url}\3"
    return [padded[i : i + 5] for i in range(len(url) + 1)]


class ReferenceNgramModel:
    def __init__(self, urls):
        self.counts = Counter(
            gram[k:] for url in urls for gram in extract_ngrams(url) for k in range(5)
        )
        self.totals = Counter(gram[:-1] for gram in self.counts.elements())
        self.kinds = Counter(gram[:-1] for gram in self.counts)

    def log_probability(self, gram):
        probability = 1 / 256
        for suffix in (gram[-size:] for size in range(1, 6)):
            if distinct_count := self.kinds[suffix[:-1]]:
                total = self.totals[suffix[:-1]]
                probability = (self.counts[suffix] + distinct_count * probability) / (
                    total + distinct_count
                )
        return math.log(probability)

    def score(self, url):
        return fmean(map(self.log_probability, extract_ngrams(url)))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        ("http://shop.com/x?a=/en/", "shop.com", "/x", "com/", ALLOW),
        (
            "https://A.Example.COM/en/1#top",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://É.net/fr/a://b\n/😀", "É.net", "/fr/a://b\n/😀", "net/fr/", BLOCK),
        ("://net/es/" + "x" * 200_000, "net", "/es/" + "x" * 200_000, "net/es/", BLOCK),
        ("http://example.com?/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    classified_df = classify_urls(pages(spark, [url for url, *_ in cases]), URL_RULES)
    for row, (_, *expected) in zip(
        classified_df.orderBy("page_id").collect(), cases, strict=True
    ):
        assert list(row[1:][: len(expected)]) == expected
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.p_block <= 1


def test_unmatched_urls_are_classified_by_ngram_models(spark):
    rng = random.Random(1)
    topics = {
        BLOCK: ["casino", "pills", "jackpot", "win"],
        ALLOW: ["library", "maps", "school"],
    }

    def make_url(verdict, domain):
        name = "-".join(rng.choices(topics[verdict], k=2))
        return f"http://{name}.{domain}/{rng.random():.3}"

    expected = [BLOCK, ALLOW] * 50
    urls = [make_url(verdict, "example") for verdict in expected]
    urls += [make_url(BLOCK, "invalid") for _ in range(60)] + [
        make_url(ALLOW, "test") for _ in range(300)
    ]
    classified_df = classify_urls(
        pages(spark, urls), [UrlRule(BLOCK, "invalid"), UrlRule(ALLOW, "test")]
    )
    unmatched_rows = classified_df.filter("rule is null").orderBy("page_id").collect()
    assert [row.verdict for row in unmatched_rows] == expected


def test_ngram_probabilities_are_interpolated(spark):
    a_bigrams = [f"a{chr(code)}" for code in range(256)]
    rows = [("ab", 2, 0), ("ac", 1, 0), *((url, 0, 0) for url in ["zb", *a_bigrams])]
    counts_df = count_ngrams(
        spark.createDataFrame(rows, ["url", BLOCK, ALLOW]), order=1
    )
    shared_counts = {"a": 3, "\3": 3, "\2a": 3}
    ab_only_counts = {"b": 2, "ab": 2, "b\3": 2}
    block_counts = {row.gram: row.block for row in counts_df.collect() if row.block}
    assert block_counts == shared_counts | ab_only_counts | {"c": 1, "ac": 1, "c\3": 1}
    model = dict(
        estimate_ngram_probabilities(counts_df, order=1).select("gram", BLOCK).collect()
    )
    unigram_probability = (2 + 4 / 256) / (9 + 4)
    assert model["zb"] == pytest.approx(unigram_probability)
    assert model["ab"] == pytest.approx((2 + 2 * unigram_probability) / (3 + 2))
    assert sum(model[gram] for gram in a_bigrams) == pytest.approx(1)


def test_large_models_keep_all_ngrams_regardless_of_broadcast_limit(spark):
    rng = random.Random(2)
    rules = [UrlRule(BLOCK, "invalid"), UrlRule(ALLOW, "test")]
    hosts = ["invalid", "test"] * 900 + ["example"] * 20
    urls = [
        f"http://{host}/{''.join(rng.choices(ascii_letters, k=150))}" for host in hosts
    ]
    urls += [*urls[:10], *["http://test/é😀\n\2"] * 600, "http://example/😀é", ""]
    pages_df = pages(spark, urls)
    training_urls = [
        row.url for row in pages_df.filter("pmod(xxhash64(url), 5) > 0").collect()
    ]
    block_model, allow_model = (
        ReferenceNgramModel(url for url in training_urls if f"//{rule}" in url)
        for rule in rules
    )
    assert min(len(block_model.counts), len(allow_model.counts)) > 250_000

    classified_rows = classify_urls(pages_df, rules).orderBy("page_id").collect()
    expected = [block_model.score(url) - allow_model.score(url) for url in urls]
    assert [row.log_ratio for row in classified_rows] == pytest.approx(
        expected, abs=1e-12
    )
    assert sort_rows(classify_urls(pages_df, rules, broadcast_grams=0)) == sort_rows(
        classified_rows
    )


@pytest.mark.parametrize("urls", [[], [None], ["http://a.net/es/", "http://a.org/"]])
def test_unmatched_urls_are_allowed_when_training_data_is_insufficient(spark, urls):
    classified_rows = classify_urls(pages(spark, urls), URL_RULES).collect()
    assert len(classified_rows) == len(urls)
    assert all(
        (row.verdict, row.p_block) == (ALLOW, 0.5)
        for row in classified_rows
        if not row.rule
    )
