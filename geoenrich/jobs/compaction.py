"""Compact the small files that accumulate in a table's date partitions."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.operators.joins import skew_join
from geoenrich.session import get_shuffle_parallelism
from geoenrich.sources.drafts import StagedPublisher
from geoenrich.sources.storage import materialize

PARTS = ["year", "month", "day"]

_DATE_FOLDER = r"/year=([^/]*)/month=([^/]*)/day=([^/]*)/[^/]*$"


def compact(spark: SparkSession, table: str, target_rows: int = 1_000_000) -> int:
    """Compact each partition that has too many files, and return the number compacted.

    A partition needs one file per `target_rows` rows, rounded up, and is rewritten as exactly that
    many evenly sized files. Rows stay unchanged and in their partition regardless of their column
    values, and other partitions are untouched. Rows are staged before their files are replaced,
    so an interrupted run is safe to retry.
    """
    publisher = StagedPublisher(
        spark, f"{table}/_compaction", partial(_publish, table, target_rows)
    )
    publisher.recover()
    file_path = F.col("_metadata.file_path").alias("_file")
    file_listing = spark.read.load(
        table, "binaryFile", recursiveFileLookup=True
    ).select("path", file_path)
    if file_listing.isEmpty():
        return 0

    row_counts = (
        spark.read.parquet(table, recursiveFileLookup=True).groupBy(file_path).count()
    )
    partition_columns = {
        name: F.regexp_extract("path", _DATE_FOLDER, k)
        for k, name in enumerate(PARTS, 1)
    }
    partition_window = Window.partitionBy(*PARTS)
    files_to_compact = materialize(
        file_listing.filter(F.col("path").rlike(_DATE_FOLDER))
        .join(row_counts, "_file", "left")
        .withColumns(partition_columns)
        .withColumn("_total", F.sum("count").over(partition_window))
        .withColumn(
            "_before",
            F.sum("count").over(partition_window.orderBy("path")) - F.col("count"),
        )
        .withColumn("_needed", F.ceil(F.col("_total") / target_rows))
        .withColumn("files", F.count("*").over(partition_window))
        .filter(F.col("files") > F.col("_needed")),
        "crowded-files",
    )
    if not (paths := [path for (path,) in files_to_compact.select("path").collect()]):
        return 0

    existing = spark.read.parquet(*paths, mergeSchema=True)
    indexed_rows = existing.select(
        "*", file_path, F.col("_metadata.row_index").alias("_index")
    )
    file_offsets = files_to_compact.select(
        "_file", *PARTS, "_total", "_before", "_needed"
    )
    output_file_index = F.expr("(_before + _index) * _needed div _total").alias(
        "_new_file"
    )
    rows_with_offsets = skew_join(
        indexed_rows, file_offsets, ["_file"], key_counts=files_to_compact
    )
    publisher.submit(
        rows_with_offsets.select(*existing.columns, *PARTS, output_file_index)
    )
    return files_to_compact.select(PARTS).distinct().count()


def repartition_by_output_file(
    rows: DataFrame, file_index_column: str, task_rows: int
) -> DataFrame:
    """Repartition so that each output file of a date partition is written by a different task.

    `file_index_column` holds the zero-based file index within the partition and is dropped. A task
    sorts everything it writes, so partitions are assigned to tasks by cumulative row count and
    share a task only within a range of `task_rows` rows.
    """
    size_aggregates = F.count("*").alias("rows"), (F.max(file_index_column) + 1).alias(
        "files"
    )
    # Stays small: there is only one row per calendar date.
    partition_sizes = materialize(
        rows.groupBy(PARTS).agg(*size_aggregates), "folder-sizes"
    )
    total_rows, max_files = (
        size or 1 for size in partition_sizes.agg(F.sum("rows"), F.max("files")).first()
    )
    num_tasks = max(
        math.ceil(total_rows / task_rows),
        max_files,
        get_shuffle_parallelism(rows.sparkSession),
    )
    row_offset = F.sum("rows").over(Window.orderBy(*PARTS)) - F.col("rows")
    task_offsets = partition_sizes.select(
        *PARTS, F.floor(row_offset * num_tasks / total_rows).alias("_first_task")
    )
    task_id = ((F.col("_first_task") + F.col(file_index_column)) % num_tasks).cast(
        "int"
    )
    repartitioned = rows.join(F.broadcast(task_offsets), PARTS).repartitionById(
        num_tasks, task_id
    )
    return repartitioned.drop("_first_task", file_index_column)


def _publish(table: str, target_rows: int, rows: DataFrame) -> None:
    # In a multi-file partition each file has over half the target rows, so no two share a task.
    writer = repartition_by_output_file(
        rows, "_new_file", math.ceil(target_rows / 2)
    ).write.partitionBy(*PARTS)
    writer = writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
    writer.mode("overwrite").parquet(table)
