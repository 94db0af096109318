"""Tests that aggregation and sort steps split large inputs into small partitions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.reports.output import audit
from geoenrich.session import setting, small_tasks
from tests.building import (
    SEASIDE,
    answer,
    date_range,
    make_reading,
    write_table,
)
from tests.comparing import collect_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
DAYS = date_range("2016-01-01", 12)
# Spark adds a 4 MB open cost per file, so four files fill a 16 MB input partition.
SMALL_TASK_ROW_COUNTS = [4, 4, 4]


@pytest.fixture(autouse=True)
def full_tasks(spark):
    """Simulate a large table by preventing Spark from splitting input just for parallelism."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def file_per_row(spark, tmp_path):
    def write_and_load(table_name: str, schema: str, rows: list[tuple]) -> DataFrame:
        for index, row in enumerate(rows):
            write_table(tmp_path / table_name / f"{index}.parquet", schema, [row])
        return spark.read.schema(schema).parquet(str(tmp_path / table_name))

    return write_and_load


@pytest.fixture
def weather(file_per_row):
    return file_per_row(
        "weather", schemas.WEATHER, [make_reading(day, SEASIDE, 1.0) for day in DAYS]
    )


def tag_with_partition_id(df: DataFrame) -> DataFrame:
    """Overwrite each row's temperature with its Spark partition ID."""
    tagged_df = df.withColumn("avg_tmpr_c", F.spark_partition_id().cast("double"))
    return tagged_df.withColumn("avg_tmpr_f", F.col("avg_tmpr_c") * 1.8 + 32)


def count_rows_per_tag(df: DataFrame, tag_column: str = "avg_tmpr_c") -> list[int]:
    return list(Counter(collect_rows(df.select(tag_column))).values())


@pytest.mark.parametrize(
    "own, used", [("1G", "16777216"), ("512kb", "512kb"), ("4096", "4096")]
)
def test_small_tasks_caps_partition_size_and_restores_session_config(spark, own, used):
    with setting(spark, MAX_PARTITION_BYTES_KEY, own):
        with pytest.raises(InterruptedError), small_tasks(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
            raise InterruptedError
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own
