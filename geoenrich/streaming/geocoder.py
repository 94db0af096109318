"""Streaming health metrics from the geocoder response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.responses import allow_duplicate_json_keys, answer_point
from geoenrich.sources.partitioned import PartitionedTable
from geoenrich.streaming.runner import StreamRun

_OUTCOMES = ("no_connection", "refused", "answered", "unanswered")
_HEALTH_SCHEMA = ", ".join(
    [
        "window_start timestamp_ntz",
        *(f"{name} bigint" for name in ("attempts", *_OUTCOMES)),
    ]
)


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count attempts and their outcomes in one-hour windows that slide every 15 minutes."""
    outcome = first_matching_label(
        {
            "no_connection": F.isnull("http_status"),
            "refused": F.col("http_status") != 200,
            "answered": answer_point("body").isNotNull(),
        },
        otherwise="unanswered",
    )
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES]
    return (
        allow_duplicate_json_keys(responses)
        .select("fetched_at", outcome.alias("outcome"))
        .groupBy(F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(F.count("*").alias("attempts"), *counts)
        .select(F.col("window.start").alias("window_start"), "attempts", *_OUTCOMES)
    )


class GeocoderHealthStream:
    """Writes `compute_hourly_health` to a table partitioned by month. State is 96 rows per day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = F.substring(F.col("window_start").cast("string"), 1, 7)
        self.table = PartitionedTable(spark, path, _HEALTH_SCHEMA, {"month": month})

    def start(self, responses: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start aggregating responses, writing the updated windows after each micro-batch."""
        return run.start(compute_hourly_health(responses), self.store)

    def store(self, updated_windows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Idempotent because it holds totals rather than increments."""
        self.table.upsert(updated_windows, ["window_start"])
