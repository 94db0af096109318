"""Streaming upserts of hotel revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geoenrich import schemas
from geoenrich.operators.hotels import CoordinateLookup, fill_coordinates
from geoenrich.operators.revisions import (
    get_latest_revisions,
    get_newer_revisions,
    upsert_by_id,
)
from geoenrich.operators.sieve import flag_bloom_matches
from geoenrich.sources import storage
from geoenrich.sources.snapshots import SnapshotTable
from geoenrich.streaming.runner import StreamRun


class CleanHotelStream:
    """Maintains one cleaned row per hotel ID, based on its latest revision.

    The table is merge-on-read: each micro-batch appends only newer revisions to a changelog, which
    reads apply to the last snapshot. The changelog is compacted into a new snapshot once it reaches
    half the snapshot's row count or `max_change_files` files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *lookups: CoordinateLookup,
        max_change_files: int = 500,
    ) -> None:
        self.spark = spark
        self.path = path
        self.lookups = lookups
        self.max_change_files = max_change_files
        self.base = SnapshotTable(spark, f"{path}/base", schemas.STORED_HOTEL)

    def start(self, revisions: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that upserts the revisions in each micro-batch."""
        return run.start(revisions, self.store)

    def store(self, revisions: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Stale and duplicate revisions are neither geocoded nor applied."""
        existing = self._base().unionByName(self._changes())
        candidates = flag_bloom_matches(
            existing, revisions, ["id"], revisions.count()
        ).filter("suspect")
        current_versions = get_latest_revisions(
            candidates.select("id", *schemas.names(schemas.REVISION_METADATA))
        )
        updates = storage.materialize(
            get_newer_revisions(current_versions, revisions), "revisions"
        )
        if updates.isEmpty():
            return
        cleaned = fill_coordinates(updates, *self.lookups).select(existing.columns)
        storage.append(cleaned.hint("rebalance").write, self._changes_path())

        changes = self._changes()
        file_limit_reached = len(changes.inputFiles()) >= self.max_change_files
        if file_limit_reached or 2 * changes.count() >= self._base().count():
            self.base.write(self._current())

    def read(self) -> DataFrame:
        """Return the current hotels, each with its `revision_id`."""
        return self._current().drop("revised_at")

    def _current(self) -> DataFrame:
        return upsert_by_id(self._base(), get_latest_revisions(self._changes()))

    def _base(self) -> DataFrame:
        if not self.base.current():
            return storage.create_empty_df(self.spark, schemas.STORED_HOTEL)
        return self.base.read()

    def _changes(self) -> DataFrame:
        return storage.read_if_present(
            self.spark, schemas.STORED_HOTEL, self._changes_path()
        )

    def _changes_path(self) -> str:
        return f"{self.path}/changes/{self.base.current():08d}"
