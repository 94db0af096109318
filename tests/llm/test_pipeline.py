"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoenrich.llm.corpus import checkpoint_to_scratch
from tests.llm.building import EDGE_CASE_ROWS, corpus, make_paragraphs, make_prose


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, make_prose(77, 20))], "item_id bigint, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, tables):
    long_text = make_prose(50, 2_000)
    rows = [(k, make_paragraphs(*range(100 + 4 * k, 104 + 4 * k))) for k in range(20)]
    rows += [
        (20, make_prose(51).upper()),
        (21, f"{make_prose(52)}\n{rows[0][1]}"),
        (22, rows[1][1]),
    ]
    rows += [
        (23, long_text),
        (24, f"{long_text} more"),
        (25, f"{make_prose(53)} {make_prose(77, 20)}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes = docs_df.dtypes
    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = checkpoint_to_scratch(stage(spark, docs_df, tables))
        snapshots.append(docs_df.collect())

    ids = [{row.doc_id for row in snapshot} for snapshot in snapshots]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        {20, 900, 901, 902, 903, 904},
        {22, 2**40, None},
        {24},
        {25},
        set(),
    ]
    *_, cleaned_rows, encoded_rows = snapshots
    assert [(row.text, row.n_chars) for row in cleaned_rows if row.doc_id == 21] == [
        (make_prose(52), len(make_prose(52)))
    ]
    assert [row.doc_id for row in cleaned_rows].count(905) == 1
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded_rows) == sorted(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in cleaned_rows
    )


def test_handles_empty_corpus(spark, tables):
    corpus(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
