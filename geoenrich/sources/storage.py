"""File system operations missing from the DataFrame API, and shared scratch directory helpers."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folder = ContextVar("run_folder", default=f"geoenrich-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def transient_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it if the block exits without an error."""
    path = f"{parent}/{label}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared `spark.checkpoint.dir` directory."""
    return (
        f"{_get_checkpoint_dir(spark)}/{_run_folder.get()}/{label}-{uuid.uuid4().hex}"
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. Call once its tables are no longer needed."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/{_run_folder.get()}"
    )
    fs.delete(hadoop_path, True)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Run the block with an isolated scratch directory that is deleted on exit."""
    token = _run_folder.set(f"geoenrich-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        release_scratch(spark)
        _run_folder.reset(token)


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with the rows and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to the shared scratch directory and read them back.

    This survives executor loss, truncates the lineage and gives the optimizer accurate size stats.
    """
    return stage(rows, new_scratch_path(rows.sparkSession, label))


def append(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a table, making each visible as soon as its task commits.

    By default, task output stays in a hidden directory until the job commits. If the job were
    killed, a retry would not see those rows and would then commit them along with its own.
    """
    writer.mode("append").option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    ).parquet(path)


def append_row(spark: SparkSession, path: str, **values: Column) -> None:
    """Append one row to a Parquet table. The write is atomic because it produces a single file."""
    append(
        spark.range(1, numPartitions=1).withColumns(values).select(*values).write, path
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"inline(cast(null as array<struct<{schema}>>))")
        .limit(0)
    )


def read_if_present(
    spark: SparkSession, schema: str, *folders: str, **options: str
) -> DataFrame:
    """Read the given Parquet directories, treating missing ones as empty."""
    existing_paths = [path for path in folders if exists(spark, path)]
    if not existing_paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*existing_paths)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geoenrich-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
