"""Incrementally update the enriched output from new and late-arriving weather files.

Late readings affect many dates in every run. Each run therefore stores partial aggregates per cell
and day for its own deliveries. Dates are rebuilt from these, so no reading is aggregated twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.dates import to_timestamp_utc
from geoenrich.jobs.enrichment import Enrichment
from geoenrich.operators.joins import skew_join
from geoenrich.operators.readings import (
    collect_distinct_dates,
    merge_partial_aggregates,
    compute_partial_aggregates,
    materialize_daily_cells,
)
from geoenrich.session import small_tasks
from geoenrich.sources import storage

RUN_SCHEMA = "run int, dates array<string>"
_DELIVERY_SCHEMA = "delivery struct<file:string,delivered_at:timestamp_ntz>, count bigint, taken boolean"


def runs(job: Enrichment) -> DataFrame:
    """Return the run log: the id of each completed run and the dates it wrote."""
    return storage.read_if_present(job.spark, RUN_SCHEMA, _run_log_path(job))


def get_fully_processed_files(job: Enrichment) -> DataFrame:
    """Return each `file` whose deliveries have all been processed by completed runs."""
    deliveries = (
        _read_deliveries(job, _get_completed_run_ids(job))
        .groupBy("delivery")
        .agg(F.max("taken").alias("taken"))
    )
    files = deliveries.groupBy("delivery.file").agg(F.min("taken").alias("taken"))
    return files.filter("taken").select("file")


def enrich_new_deliveries(
    job: Enrichment,
    weather: DataFrame,
    delivered_before: str | None = None,
    run: int | None = None,
) -> list[str]:
    """Rewrite and return the dates that have valid, unprocessed readings.

    A delivery is the rows of `weather` sharing a `file` and `delivered_at`. Each is processed once,
    however late it arrives. Deliveries at or after `delivered_before` are deferred to a later run.

    The run is logged only after its dates are written, so an interrupted run is safe to retry.
    Nothing is written if there are no new deliveries. `run` is the id to log, and defaults to the
    last run id plus one.
    """
    completed_run_ids = _get_completed_run_ids(job)
    run = run or max(completed_run_ids, default=0) + 1
    if run in completed_run_ids:
        raise ValueError(f"run {run} is finished already")
    readings = weather.withColumn("delivery", F.struct("file", "delivered_at"))
    is_deferred = F.col("delivery.delivered_at") >= to_timestamp_utc(delivered_before)
    deliveries = (
        readings.groupBy("delivery")
        .count()
        .withColumn("taken", ~is_deferred.eqNullSafe(True))
    )
    pending = deliveries.join(
        _read_deliveries(job, completed_run_ids).filter("taken"),
        "delivery",
        "left_anti",
    )
    with small_tasks(pending.sparkSession):
        if pending.filter("taken").isEmpty():
            return []
        to_process = storage.stage(pending, _run_path(job, "deliveries", run)).filter(
            "taken"
        )

    new_partials = compute_partial_aggregates(
        skew_join(readings, to_process, ["delivery"], key_counts=to_process)
    )
    with small_tasks(new_partials.sparkSession):
        new_partials = storage.stage(
            new_partials.sortWithinPartitions("wthr_date"), _run_path(job, "cells", run)
        )
    if dates := collect_distinct_dates(new_partials):
        paths = (
            _run_path(job, "cells", run_id) for run_id in (*completed_run_ids, run)
        )
        all_partials = job.spark.read.schema(new_partials.schema).parquet(*paths)
        merged = merge_partial_aggregates(
            all_partials.filter(F.col("wthr_date").isin(dates))
        )
        job.write(materialize_daily_cells(merged))
    written_dates = F.lit(dates).cast("array<string>")
    storage.append_row(
        job.spark, _run_log_path(job), run=F.lit(run), dates=written_dates
    )
    return dates


def summarize_output_by_run(job: Enrichment) -> DataFrame:
    """Summarize output per date and cell, with its hotel row count and the last run to write it."""
    last_runs = (
        runs(job)
        .select(F.explode("dates").alias("wthr_date"), "run")
        .groupBy("wthr_date")
        .agg(F.max("run").alias("last_run"))
    )
    cell_days = (
        job.output.read()
        .groupBy("wthr_date", "geohash", "avg_tmpr_f", "avg_tmpr_c")
        .agg(F.count("id").alias("hotel_rows"))
    )
    # Safe to broadcast: there is only one row per calendar date.
    return materialize_daily_cells(cell_days).join(
        F.broadcast(last_runs), "wthr_date", "left"
    )


def _get_completed_run_ids(job: Enrichment) -> list[int]:
    return [run for (run,) in runs(job).select("run").collect()]


def _read_deliveries(job: Enrichment, run_ids: list[int]) -> DataFrame:
    """Read the deliveries that were pending in each run. `taken` flags those it processed."""
    paths = (_run_path(job, "deliveries", run) for run in run_ids)
    return storage.read_if_present(job.spark, _DELIVERY_SCHEMA, *paths)


def _run_log_path(job: Enrichment) -> str:
    return f"{job.work}/catch_up/runs"


def _run_path(job: Enrichment, table: str, run: int) -> str:
    return f"{job.work}/catch_up/{table}/{run:08d}"
