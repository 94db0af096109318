"""Parquet tables with partition-level updates."""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.dates import date_parts, to_epoch_day, partition_path
from geoenrich.operators import sieve
from geoenrich.session import estimate_sort_partitions
from geoenrich.sources import storage
from geoenrich.sources.drafts import StagedPublisher

# Date-partitioned tables are the largest outputs, and their strings compress poorly with Snappy.
COMPRESSION = "zstd"


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table partitioned by the column expressions in `parts`.

    Writes leave the files of unaffected partitions unchanged. Concurrent writers are not supported.
    For partitions of bounded size, `lane` is an integer expression that assigns whole partitions
    to tasks round-robin, with the task count derived from the row count. Without it, partitions
    are split and coalesced by size.
    """

    spark: SparkSession
    path: str
    schema: str
    parts: dict[str, Column]
    lane: Column | None = None

    @classmethod
    def by_date(cls, spark: SparkSession, path: str, schema: str) -> "PartitionedTable":
        """Return a table partitioned as year=YYYY/month=MM/day=DD by a valid `wthr_date`."""
        return cls(spark, path, schema, date_parts())

    @classmethod
    def of_cell_days(
        cls, spark: SparkSession, path: str, schema: str
    ) -> "PartitionedTable":
        """Like `by_date`, for one row per date and cell, where the grid bounds partition size."""
        return cls(spark, path, schema, date_parts(), lane=to_epoch_day())

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return schemas.names(self.schema)

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions, listing only their parent directories."""
        if partitions is None:
            return self.read_filed().drop("folder")
        parents = sorted(
            {posixpath.dirname(f"{self.path}/{name}") for name in partitions}
        )
        return (
            self._scan(*parents).filter(F.col("folder").isin(partitions)).drop("folder")
        )

    def read_filed(self) -> DataFrame:
        """Read the whole table, with each row's partition path in the `folder` column."""
        return self._scan(self.path)

    def folder(self) -> Column:
        """Return an expression for a row's target partition path."""
        return partition_path(self.parts)

    def folders(self) -> list[str]:
        """List the relative paths of the existing partitions."""
        partitions = [""]
        for column in self.parts:
            partitions = [
                posixpath.join(parent, child)
                for parent in partitions
                for child in storage.list_child_names(
                    self.spark, f"{self.path}/{parent}"
                )
                if child.startswith(f"{column}=")
            ]
        return partitions

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct target partition paths of the given rows."""
        return list(self._rows_per_folder(rows))

    def portions(
        self, rows: DataFrame, keys: list[str]
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield (incoming, existing) chunks, with existing rows flagged by `flag_bloom_matches`.

        Only Bloom filter matches need to be shuffled, so a few late rows do not shuffle their
        entire partitions. There is usually one chunk; if the late rows exceed the capacity of one
        Bloom filter, the batch is split by partition.
        """
        counts = self._rows_per_folder(rows)
        existing_partitions = set(self.folders())
        chunks, total_late_count = defaultdict(list), 0
        for name, count in counts.items():
            total_late_count += count * (name in existing_partitions)
            chunks[total_late_count // sieve.CAPACITY].append(name)
        for partitions in chunks.values():
            incoming = (
                rows
                if len(chunks) == 1
                else rows.filter(self.folder().isin(partitions))
            )
            overlap = [name for name in partitions if name in existing_partitions]
            late_rows = rows.filter(self.folder().isin(overlap))
            late_count = sum(map(counts.get, overlap))
            yield incoming, sieve.flag_bloom_matches(
                self.read(overlap), late_rows, keys, late_count
            )

    def replace(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the partitions that these rows belong to, in a single job.

        Set `clustered` to skip repartitioning if each task would already write well-sized files.
        """
        writer = self._writer(rows if clustered else self._cluster(rows))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def append_new(self, rows: DataFrame) -> None:
        """Append the distinct rows that are not already in the table.

        Comparison is null-safe. The call is idempotent, even after a partial failure.
        """
        for incoming, existing in self.portions(
            rows.select(self.columns), self.columns
        ):
            new_rows = (
                incoming.withColumn("suspect", F.lit(False))
                .unionByName(existing.filter("suspect"))
                .groupBy(self.columns)
                .agg(F.bool_or("suspect").alias("stored"))
                .filter(~F.col("stored"))
            )
            storage.append(self._writer(self._cluster(new_rows)), self.path)

    def drafts(self, *, clustered: bool = False) -> StagedPublisher:
        """Return a publisher that can safely `replace` partitions with rows derived from them."""
        publish = partial(self.replace, clustered=clustered)
        return StagedPublisher(self.spark, f"{self.path}/_drafts", publish)

    def upsert(self, rows: DataFrame, keys: list[str]) -> list[str]:
        """Upsert rows by `keys` and return the affected partition paths."""
        return self.merge(
            rows, lambda old, new: old.join(new, keys, "left_anti").unionByName(new)
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> list[str]:
        """Rewrite the partitions affected by `changes` as `combine(existing rows, changes)`.

        A change with a `change_id` is applied exactly once, even if resubmitted, so `combine` may
        accumulate counts. Returns the affected partition paths.
        """
        publisher = self.drafts()
        publisher.recover()
        with _cached(changes):
            partitions = self.folders_of(changes)
            if partitions and not publisher.is_applied(change_id):
                publisher.submit(
                    combine(self.read(partitions), changes).select(self.columns),
                    change_id,
                )
        return partitions

    def _rows_per_folder(self, rows: DataFrame) -> dict[str, int]:
        partition_counts = rows.groupBy(*self._named_parts()).count()
        return dict(
            sorted(partition_counts.select(self._found_in(), "count").collect())
        )

    def _scan(self, *paths: str) -> DataFrame:
        # Read partition columns as strings to preserve leading zeros.
        schema = ", ".join([self.schema, *(f"{name} string" for name in self.parts)])
        rows = storage.read_if_present(self.spark, schema, *paths, basePath=self.path)
        return rows.select(*self.columns, self._found_in().alias("folder"))

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Colocate each partition's rows to produce fewer, well-sized files."""
        if self.lane is not None:
            return rows.repartitionById(estimate_sort_partitions(rows), self.lane)
        keyed_rows = rows.withColumn("_folder", F.concat(*self.parts.values()))
        return keyed_rows.hint("rebalance", "_folder").drop("_folder")

    def _writer(self, clustered: DataFrame) -> DataFrameWriter:
        output = clustered.select(*self.columns, *self._named_parts())
        return output.write.partitionBy(*self.parts).option("compression", COMPRESSION)

    def _named_parts(self) -> list[Column]:
        return [expr.alias(name) for name, expr in self.parts.items()]

    def _found_in(self) -> Column:
        return partition_path({name: F.col(name) for name in self.parts})


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
