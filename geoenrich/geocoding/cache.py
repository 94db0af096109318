"""A persistent geocoder cache that avoids repeating paid lookups across runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.geocoding.addresses import Geocoder
from geoenrich.sources import storage

CACHE_SCHEMA = (
    "request_text string, lat double, lng double, response_id bigint, origin string"
)


@dataclass(frozen=True)
class CachedGeocoder(Geocoder):
    """Read-through cache backed by the table at `path`. Only cache misses go to `geocoder`.

    The table is append-only. Unresolved addresses are not cached, so they are requested again on
    the next lookup.
    """

    spark: SparkSession
    path: str
    geocoder: Geocoder

    def read(self) -> DataFrame:
        """Read all entries. `origin` is 'cached' if preloaded and 'added' if fetched on a miss."""
        return storage.read_if_present(self.spark, CACHE_SCHEMA, self.path)

    def preload(self, results_df: DataFrame) -> None:
        """Seed the cache with known results, one per address."""
        self._append(self._missing(results_df), "cached")

    def refresh(self, requests_df: DataFrame) -> None:
        """Geocode the cache misses among the given distinct requests and store the results.

        Each batch is written before the next is requested, so paid results survive an interruption.
        """
        for results_df in self.geocoder.locate_in_parts(self._missing(requests_df)):
            self._append(results_df, "added")

    def locate(self, requests_df: DataFrame) -> DataFrame:
        """Refresh the cache for these requests and return their entries."""
        self.refresh(requests_df)
        return self.read().join(requests_df, "request_text", "left_semi")

    def _missing(self, df: DataFrame) -> DataFrame:
        return df.join(self.read(), "request_text", "left_anti")

    def _append(self, results_df: DataFrame, origin: str) -> None:
        entries_df = schemas.conform_to_schema(
            results_df.withColumn("origin", F.lit(origin)), CACHE_SCHEMA
        )
        storage.append(entries_df.write, self.path)
