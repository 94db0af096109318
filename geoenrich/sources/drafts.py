"""Crash-safe staging for updates that overwrite their own input files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoenrich.sources import storage

_UNNAMED = "unnamed"


@dataclass(frozen=True)
class StagedPublisher:
    """Stages rows under `folder` before passing them to `publish`, which must be idempotent.

    Overwriting a partition deletes its old files before the new ones are in place. Without the
    staged copy, a crash between those steps would permanently lose data.
    """

    spark: SparkSession
    folder: str
    publish: Callable[[DataFrame], None]

    def submit(self, df: DataFrame, change_id: str | None = None) -> None:
        """Stage and publish the rows, recording `change_id` (if given) for `is_applied`."""
        label = change_id or _UNNAMED
        with storage.transient_folder(
            self.spark, f"{self.folder}/open", label
        ) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            # This marker is deleted before the data, so partial data is never marked complete.
            with storage.transient_folder(self.spark, staging_dir, "complete"):
                self._publish(staging_dir, label)

    def recover(self) -> None:
        """Publish data staged by an interrupted run. Call before reading or writing the target."""
        for name in storage.list_child_names(self.spark, f"{self.folder}/open"):
            staging_dir = f"{self.folder}/open/{name}"
            markers = {
                child.partition(".")[0]
                for child in storage.list_child_names(self.spark, staging_dir)
            }
            if "complete" in markers and "published" not in markers:
                self._publish(staging_dir, name.rpartition(".")[0])

    def is_applied(self, change_id: str | None) -> bool:
        """Return whether a change with this ID has been published."""
        return bool(change_id) and storage.exists(
            self.spark, f"{self.folder}/applied/{change_id}"
        )

    def _publish(self, staging_dir: str, label: str) -> None:
        self.publish(self.spark.read.parquet(f"{staging_dir}/rows"))
        if label != _UNNAMED and not self.is_applied(label):
            storage.mark(self.spark, f"{self.folder}/applied/{label}")
        storage.mark(self.spark, f"{staging_dir}/published")
