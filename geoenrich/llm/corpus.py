"""Shared Spark helpers for the corpus operators.

A corpus is a DataFrame with an integer `doc_id` and a `text`. All operators follow these rules:

- Null text is treated as empty. Invalid UTF-8 bytes are replaced with U+FFFD.
- "Earlier" means a smaller `doc_id`. Null ids sort last, and different texts with the same id are
  ordered by their hash.
- Rows with the same id and text count as one document, and each gets that document's result.
- Other columns may have any name. Reports ignore them, and filters pass them through.
- An empty corpus gives an empty result. Task memory scales only with the task's longest text.
"""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators.joins import salted_join
from geoenrich.session import setting
from geoenrich.sources.storage import own_scratch, new_scratch_path, stage

KEY = ["rank", "tie"]

_SHARD_ROWS = 500
_LAST_RANK = 2**63 - 1
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return a column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select doc_id, text, the `KEY` that identifies and orders documents, and the input `row`."""
    return docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_RANK)).alias("rank"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"),
        F.struct("*").alias("row"),
    )


def join_document_results(
    rows: DataFrame, results: DataFrame, how: str, key: list[str] = KEY
) -> DataFrame:
    """Join documents to a results table that has at most one row per document.

    The table grows with the corpus and is never broadcast, so small test runs use the same plan as
    large ones. It is checkpointed first, which lets Spark split keys skewed by duplicate rows.
    """
    return rows.join(checkpoint_to_scratch(results).hint("merge"), key, how)


def skew_shuffle_join(
    skewed_df: DataFrame,
    bounded_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join with salting to handle hot keys in `skewed_df`, using the same plan at any data size."""
    return salted_join(skewed_df, bounded_df, keys, how, _SHARD_ROWS, key_counts)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row.

    Spark may inline a regular column's expression into a lambda that references it, where it would
    be evaluated once per array element. Generator output is never inlined.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased_columns))))


def checkpoint_to_scratch(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to shared scratch storage, clean up their shuffle files, and read them back."""
    with setting(rows.sparkSession, _FREE_SHUFFLES, "true"):
        return stage(rows, path or new_scratch_path(rows.sparkSession, "corpus"))


def checkpoint_result(
    spark: SparkSession, compute: Callable[..., DataFrame], *arguments
) -> DataFrame:
    """Checkpoint the result of `compute` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "corpus")
    with own_scratch(spark):
        return checkpoint_to_scratch(compute(*arguments), path)


def with_group_aggregates(
    rows: DataFrame,
    keys: list[str],
    *aggregates: Column,
    having: str = "count > 1",
    how: str = "inner"
) -> DataFrame:
    """Join rows to their group's `count` and `aggregates`, for groups that satisfy `having`.

    Unlike a window, this aggregates before the shuffle and spreads a large group over many tasks.
    """
    groups = checkpoint_to_scratch(
        rows.groupBy(keys).agg(F.count("*").alias("count"), *aggregates).filter(having)
    )
    return skew_shuffle_join(rows, groups, keys, how, key_counts=groups)


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, and set a small Arrow batch size if unset.

    Executors without access to the package directory need it installed or sent with `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
