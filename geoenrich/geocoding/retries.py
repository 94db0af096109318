"""Geocoding through a pluggable provider, with retries on connection failures."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.responses import (
    allow_duplicate_json_keys,
    first_point,
    parse_body,
)
from geoenrich.geocoding.addresses import Geocoder
from geoenrich.operators.joins import skew_join
from geoenrich.sources import storage

# Retry limit for failed connections, and the delay before the first retry.
MAX_RETRIES = 3
INITIAL_BACKOFF_SECONDS = 0.5

OUTCOME_SCHEMA = (
    "request_text string, attempts int, status string, lat double, lng double"
)


class Provider(Protocol):
    """Interface for sending geocoding requests for a DataFrame of addresses."""

    def ask(self, requests_df: DataFrame, attempt: int) -> Iterator[DataFrame]:
        """Yield (request_text, http_status, body) for every request, in batches read once each.

        A null status indicates a connection failure.
        """

    def prepared_for(self, requests_df: DataFrame, attempts: int) -> "Provider":
        """Return a provider that only needs to serve these requests, up to `attempts` times each."""
        return self


@dataclass(frozen=True)
class ReplayProvider(Provider):
    """Replays a response log: the n-th attempt for an address gets its n-th recorded response."""

    responses: DataFrame

    def ask(self, requests_df: DataFrame, attempt: int) -> Iterator[DataFrame]:
        """Replay this attempt's responses, treating a missing response as a connection failure."""
        return self.prepared_for(requests_df, attempt).ask(requests_df, attempt)

    def prepared_for(self, requests_df: DataFrame, attempts: int) -> Provider:
        """Rank the matching responses once and keep the first `attempts` per address."""
        matched_responses_df = skew_join(self.responses, requests_df, ["request_text"])
        # Spark applies the rank limit within each task, which limits skew from hot addresses.
        attempt_window = Window.partitionBy("request_text").orderBy(
            "fetched_at", "response_id"
        )
        ranked_df = matched_responses_df.withColumn(
            "attempt", F.row_number().over(attempt_window)
        )
        return _ReplaySession(
            storage.materialize(
                ranked_df.filter(F.col("attempt") <= attempts), "replay"
            )
        )


@dataclass(frozen=True)
class _ReplaySession(Provider):
    numbered: DataFrame

    def ask(self, requests_df: DataFrame, attempt: int) -> Iterator[DataFrame]:
        attempt_responses_df = self.numbered.filter(F.col("attempt") == attempt)
        yield requests_df.join(attempt_responses_df, "request_text", "left")


@dataclass(frozen=True)
class RetryingGeocoder(Geocoder):
    """Sends all addresses to a provider and retries those whose connection failed.

    Each batch is materialized before it is read, so later Spark actions never repeat a paid
    request. Exponential backoff is applied once per retry pass rather than once per address.
    """

    provider: Provider
    retries: int = MAX_RETRIES
    first_wait: float = INITIAL_BACKOFF_SECONDS
    sleep: Callable[[float], None] = time.sleep

    def outcomes(self, requests_df: DataFrame) -> DataFrame:
        """Return `attempts` and `status` per address, plus `lat` and `lng` if the status is 'ok'.

        Any response ends the retries. The status is 'ok' if it has coordinates, 'not_found' for
        HTTP 200 with empty results, and 'error' otherwise. With no response it is 'unreachable'.
        """
        outcomes_df = storage.read_if_present(
            requests_df.sparkSession, OUTCOME_SCHEMA, *self._waves(requests_df)
        )
        return outcomes_df.filter(
            (F.col("status") != "unreachable") | (F.col("attempts") > self.retries)
        )

    def locate(self, requests_df: DataFrame) -> DataFrame:
        """Return the coordinates of addresses with status 'ok'."""
        return _get_successful_points(self.outcomes(requests_df))

    def locate_in_parts(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Yield each batch's coordinates before sending the next batch."""
        for batch_path in self._waves(requests_df):
            yield _get_successful_points(
                storage.read_if_present(
                    requests_df.sparkSession, OUTCOME_SCHEMA, batch_path
                )
            )

    def _waves(self, requests_df: DataFrame) -> Iterator[str]:
        """Send requests in batches, write each batch's outcomes to Parquet and yield the path."""
        spark = requests_df.sparkSession
        non_empty_requests_df = requests_df.select("request_text").filter(
            F.col("request_text") != ""
        )
        pending_df = storage.materialize(non_empty_requests_df, "geocoder-requests")
        provider = self.provider.prepared_for(pending_df, self.retries + 1)
        for attempt in range(1, self.retries + 2):
            batch_paths = []
            for responses_df in provider.ask(pending_df, attempt):
                batch_paths.append(storage.new_scratch_path(spark, "geocoder-wave"))
                _classify_responses(responses_df, attempt).write.parquet(
                    batch_paths[-1]
                )
                yield batch_paths[-1]
            outcomes_df = storage.read_if_present(spark, OUTCOME_SCHEMA, *batch_paths)
            pending_df = outcomes_df.filter(F.col("status") == "unreachable").select(
                "request_text"
            )
            if attempt > self.retries or pending_df.isEmpty():
                return
            self.sleep(self.first_wait * 2 ** (attempt - 1))


def _get_successful_points(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(F.col("status") == "ok").select(
        "request_text", "lat", "lng"
    )


def _classify_responses(responses_df: DataFrame, attempt: int) -> DataFrame:
    has_response = F.isnotnull("http_status")
    status = first_matching_label(
        {
            "unreachable": ~has_response,
            "ok": F.isnotnull("point"),
            "not_found": (F.col("http_status") == 200) & (F.array_size("results") == 0),
        },
        otherwise="error",
    )
    return (
        allow_duplicate_json_keys(responses_df)
        .withColumn("results", F.when(has_response, parse_body("body")["results"]))
        .withColumn("point", first_point("results"))
        .select(
            "request_text",
            F.lit(attempt).alias("attempts"),
            status.alias("status"),
            "point.*",
        )
    )
