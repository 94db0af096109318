"""Resumable backfill that enriches historical data in checkpointed batches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.jobs.enrichment import Enrichment
from geoenrich.operators.readings import (
    daily_cells,
    collect_distinct_dates,
    materialize_daily_cells,
)
from geoenrich.sources import storage


def finished_dates(job: Enrichment) -> list[str]:
    """Return the dates completed by earlier backfills of this output."""
    checkpoints = storage.read_if_present(
        job.spark, "dates array<string>", _checkpoint_path(job)
    )
    return sorted(
        date for checkpoint in checkpoints.collect() for date in checkpoint.dates
    )


def backfill(
    job: Enrichment,
    weather: DataFrame,
    *,
    steps: int = 12,
    stop_after: int | None = None,
) -> list[str]:
    """Enrich the pending dates, oldest first, and return the dates written.

    The weather is read once and written in up to `steps` batches of dates. A batch is checkpointed
    only after its partitions are complete, so the next run overwrites any partially written date.
    `stop_after` limits the run to that many batches, to fit a scheduling window.
    """
    pending = weather.filter(~F.col("wthr_date").isin(finished_dates(job)))
    cell_days = materialize_daily_cells(daily_cells(pending))
    dates = collect_distinct_dates(cell_days)
    batch_size = max(1, math.ceil(len(dates) / steps))
    batches = [
        dates[start : start + batch_size] for start in range(0, len(dates), batch_size)
    ][:stop_after]
    for batch in batches:
        job.write(cell_days.filter(F.col("wthr_date").between(batch[0], batch[-1])))
        storage.append_row(job.spark, _checkpoint_path(job), dates=F.lit(batch))
    return [date for batch in batches for date in batch]


def _checkpoint_path(job: Enrichment) -> str:
    return f"{job.work}/finished_dates"
