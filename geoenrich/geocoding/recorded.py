"""Offline geocoding from a log of recorded responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.responses import allow_duplicate_json_keys, answer_point
from geoenrich.geocoding.addresses import Geocoder
from geoenrich.operators.joins import skew_join
from geoenrich.session import small_tasks
from geoenrich.sources.storage import materialize


@dataclass(frozen=True)
class RecordedGeocoder(Geocoder):
    """Resolves each address from its latest logged response that contains coordinates."""

    responses: DataFrame

    def answers(self) -> DataFrame:
        """Return (request_text, lat, lng, response_id) for every address resolved in the log."""
        # Explode to block filter pushdown, which would parse every body a second time.
        point = F.explode(F.array(answer_point("body")))
        parsed_df = allow_duplicate_json_keys(self.responses).withColumn("point", point)
        latest_response = F.max(F.struct("fetched_at", "response_id", "point")).alias(
            "newest"
        )
        return (
            parsed_df.filter(F.isnotnull("point"))
            .groupBy("request_text")
            .agg(latest_response)
            .select(
                "request_text",
                "newest.point.lat",
                "newest.point.lng",
                "newest.response_id",
            )
        )

    def locate(self, requests_df: DataFrame) -> DataFrame:
        """Return results for these requests. Only matching responses are parsed, once each."""
        matched_responses_df = skew_join(self.responses, requests_df, ["request_text"])
        # Use small tasks: above the broadcast threshold the join sorts full response bodies,
        # which are much larger than their compressed shuffle size.
        with small_tasks(matched_responses_df.sparkSession):
            return materialize(
                RecordedGeocoder(matched_responses_df).answers(), "answers"
            )
