"""The stored hotel table, kept current by upserting revisions."""

from pyspark.sql import DataFrame, SparkSession

from geoenrich import schemas
from geoenrich.operators.revisions import (
    get_newer_revisions,
    upsert_by_id,
    with_null_revision,
)
from geoenrich.sources.snapshots import SnapshotTable
from geoenrich.sources.storage import materialize


class HotelTable:
    """Source hotel records, each with the timestamp of its revision, if any."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._snapshots = SnapshotTable(spark, path, schemas.HOTEL_REVISION)

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self._snapshots.read()

    def is_loaded(self) -> bool:
        """Return whether a snapshot has been written."""
        return self._snapshots.current() > 0

    def load(self, hotels: DataFrame) -> None:
        """Overwrite the table with a full hotel list."""
        self._snapshots.write(with_null_revision(hotels))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert each id's latest revision, replacing all its rows unless a newer one is stored.

        The previous snapshot stays readable until the new one is complete. Nothing is written if
        there are no newer revisions.
        """
        current = self.read()
        changes = materialize(get_newer_revisions(current, revisions), "revised-hotels")
        if not changes.isEmpty():
            self._snapshots.write(upsert_by_id(current, changes))
