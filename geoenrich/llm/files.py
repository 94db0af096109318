"""Streaming binary file I/O for Spark tasks, with one file per partition.

Tasks access the files through Arrow filesystems: shared mounts, HDFS, S3, GCS and Azure.
"""

import io
import uuid
from collections.abc import Callable
from itertools import chain
from typing import BinaryIO

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.arrays import Batches
from geoenrich.llm.corpus import configure_workers
from geoenrich.sources import storage

SUCCESS_MARKER = "_SUCCESS"

_BUFFER_BYTES = 1 << 20


def write_partitions(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_batches: Callable[[Batches, BinaryIO], None],
) -> None:
    """Write each non-empty partition to a file in a new or empty folder using `write_batches`.

    Each task writes to a hidden temporary file and renames it on completion, so failed or retried
    tasks never expose partial or duplicate files. `SUCCESS_MARKER` is written last.
    """
    spark = df.sparkSession
    if storage.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = storage.make_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            filesystem, path = _resolve_filesystem(uri)
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
                write_batches(chain([first_batch], batches), file)
            filesystem.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():08d}{suffix}"
            )
        return iter(())

    configure_workers(spark)
    df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    storage.mark(spark, f"{folder}/{SUCCESS_MARKER}")


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the URI (`file`) and size (`length`) of each non-hidden file ending in `suffix`."""
    configure_workers(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    return files_df.select(F.col("_metadata.file_path").alias("file"), "length")


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
