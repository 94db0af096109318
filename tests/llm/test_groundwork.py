"""Tests for shared operator utilities: word hashing, skewed aggregation and partition file I/O."""

from unittest import mock

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from geoenrich.llm import corpus as groundwork
from geoenrich.llm import files
from geoenrich.llm.quality import assess_quality
from geoenrich.llm.words import split_words
from tests.comparing import get_physical_plan, count_rows_per_partition
from tests.llm.building import EDGE_CASE_ROWS, corpus, make_prose


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAb1é ,\n")))
def test_hashes_match_iff_normalized_words_match(texts):
    expected = [regex.findall(r"[\p{L}\p{N}\p{M}]+", text) for text in texts]
    normalized = [
        tuple(char.lower()[0] for char in word) for words in expected for word in words
    ]
    actual = split_words(texts)
    assert list(actual.bounds[1:] - actual.bounds[:-1]) == list(map(len, expected))
    assert (
        len(set(zip(normalized, actual.hashes)))
        == len(set(normalized))
        == len(set(actual.hashes))
    )


def test_word_hash_is_independent_of_position():
    text = make_prose(1, 30_000)
    hashes = split_words([text]).hashes
    assert len(set(zip(text.split(), hashes, strict=True))) == len(set(text.split()))


def test_skewed_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(60_000).withColumn("key", F.greatest("id", F.lit(20_000)))
    joined_df = groundwork.with_group_aggregates(
        skewed_df, ["key"], F.min("id").alias("least")
    )
    assert joined_df.select("count", "least").distinct().collect() == [(20_001, 0)]
    assert (
        sum(partition_sizes := count_rows_per_partition(joined_df)) == 20_001
        and max(partition_sizes) < 6_000
    )


def test_quality_rules_use_no_python_udfs(spark):
    with mock.patch.object(groundwork, "stage", wraps=groundwork.stage) as stage_spy:
        result_df = assess_quality(corpus(spark, EDGE_CASE_ROWS[:5]))
    for df in (result_df, *(call.args[0] for call in stage_spy.call_args_list)):
        assert not regex.search("Python|Arrow|Pandas", get_physical_plan(df))


def test_preserves_user_configured_arrow_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    sessions = [spark.newSession(), spark.newSession()]
    sessions[1].conf.set(conf_key, "9m")
    for session in sessions:
        groundwork.configure_workers(session)
    assert [session.conf.get(conf_key) for session in sessions] == ["4m", "9m"]


def test_failed_task_leaves_no_visible_file(spark, tmp_path):
    def write_then_fail(batches, file):
        file.write(b"half")
        raise RuntimeError("stopped on purpose")

    with pytest.raises(PythonException, match="stopped on purpose"):
        files.write_partitions(
            spark.range(3, numPartitions=1), str(tmp_path), ".bin", write_then_fail
        )
    assert [path.name[0] for path in tmp_path.iterdir()] == ["."]
    assert files.list_files(spark, str(tmp_path), ".bin").isEmpty()
