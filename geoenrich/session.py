"""SparkSession setup for the CLI, and configuration and sizing helpers for any session."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    # Spark does not redact storage account keys from its logs by default.
    "spark.redaction.regex": r"(?i)secret|password|token|access[.]?key|account[.]key",
    # Capturing the Python call site of every column operation makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run without the web UI. Use Spark's event log for profiling.
    "spark.ui.enabled": "false",
}
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SMALL_TASK_BYTES = 16 << 20
_SORTED_ROWS_PER_TASK = 1_000_000


def build_session(name: str, config: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session that defaults to RocksDB state. Master and sizing come from spark-submit."""
    settings = {**_DEFAULTS, **(config or {})}
    spark = SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    if not spark.sparkContext.getConf().contains(_STATE_STORE_PROVIDER_KEY):
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override one session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input size of each task at about 16 MB.

    Spark sizes tasks by compressed bytes, and rows take about eight times as much space once they
    are grouped or sorted. Partition sizes already below the cap are left unchanged.
    """
    with ExitStack() as stack:
        for key in _PARTITION_SIZE_KEYS:
            if _parse_byte_size(spark.conf.get(key)) > _SMALL_TASK_BYTES:
                stack.enter_context(setting(spark, key, str(_SMALL_TASK_BYTES)))
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count, raised if partitions would average over 1M rows."""
    min_partitions = math.ceil(rows.count() / _SORTED_ROWS_PER_TASK)
    return max(get_shuffle_partitions(rows.sparkSession), min_partitions)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows' size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
