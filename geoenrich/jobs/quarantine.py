"""Quarantine invalid readings that would fail a run or distort its results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.readings import reject_reason


def split_weather(weather: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every row unchanged under verdict=accepted or verdict=quarantined, in one pass.

    Return both partitions read back from storage. Quarantined rows include their `reason`.
    """
    classified = weather.withColumn("reason", reject_reason()).withColumn(
        "verdict", F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    )
    writer = classified.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict").parquet(path)
    stored = weather.sparkSession.read.schema(classified.schema).parquet(path)
    return (
        stored.filter(F.col("verdict") == "accepted").drop("verdict", "reason"),
        stored.filter(F.col("verdict") == "quarantined").drop("verdict"),
    )
