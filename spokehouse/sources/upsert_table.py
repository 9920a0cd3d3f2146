"""Merge-on-read upserts on plain Parquet, whose cost scales with changed rows, not table size."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from spokehouse.operators.keyed import null_safe_join, get_latest_per_key
from spokehouse.sources.batch_table import BATCH_ID, BatchTable
from spokehouse.sources.partitioning import Partitioning
from spokehouse.workspace import cached

_SEED_BATCH = -1

# Table directories, identified by (batch ID, partition) pairs.
_Parts = list[tuple[int, int]]


class UpsertTable:
    """A table that stores each partition as a snapshot plus subsequent upsert batches.

    Reads return the row with the highest ``version`` columns for each key, breaking ties by the
    latest batch. A stale, late-arriving row therefore never overrides a newer one.

    ``partitioning`` must depend only on the keys. Key lookups read only the matching partitions.
    A partition is compacted into a new snapshot once ``compact_after`` batches have written to it;
    other partitions are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 16,
        partitioning: Partitioning | None = None,
    ):
        self.keys = list(keys)
        self._version = list(version)
        self._compact_after = compact_after
        self._partitioning = partitioning or Partitioning.single()
        self._snapshots = BatchTable(
            spark, f"{path}/snapshots", schema, self._partitioning
        )
        self._upserts = BatchTable(spark, f"{path}/upserts", schema, self._partitioning)

    def seed(self, df: DataFrame) -> DataFrame:
        """Write the initial snapshot, unless it already exists, and return the stored rows.

        Seed rows have null versions and may have duplicate keys; an upsert replaces all rows with
        its key.
        """
        return self._snapshots.write(df, _SEED_BATCH)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been upserted."""
        return self._upserts.has(batch_id)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert rows with unique keys and return the stored rows.

        Writes are idempotent: an existing ``batch_id`` is not written again.
        """
        if batch_id is None:
            batch_id = self._upserts.next_batch_id()
        stored_df = self._upserts.write(df, batch_id)
        self.compact(self._compact_after)
        return stored_df

    def accumulate(
        self, increments_df: DataFrame, batch_id: int, *agg_exprs: Column
    ) -> None:
        """Aggregate each key's increments with its existing row and upsert the result."""
        with cached(increments_df):
            combined_df = self.read(before=batch_id, only=increments_df).unionByName(
                increments_df
            )
            self.upsert(combined_df.groupBy(*self.keys).agg(*agg_exprs), batch_id)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a given batch.

        If ``only`` is given, restrict the result to the keys it contains.
        """
        partitions = None if only is None else self._partitioning.touched_by(only)
        return self._merged(*self._live_parts(before, partitions), only)

    def compact(self, min_batches: int = 1) -> None:
        """Write new snapshots for partitions with at least ``min_batches`` uncompacted batches.

        Compacted partitions are read with a plain scan. At most one compaction runs per upsert.
        """
        batch_counts = Counter(partition for _, partition in self._live_parts()[1])
        if to_compact := {
            partition
            for partition, count in batch_counts.items()
            if count >= min_batches
        }:
            merged_df = self._merged(*self._live_parts(partitions=to_compact))
            self._snapshots.write(merged_df, self._upserts.next_batch_id() - 1)

    def superseded_folders(self) -> list[str]:
        """List the directories that a retention job can safely delete.

        Data that was live just before the latest compaction is retained to allow a batch replay.
        """
        latest_snapshot_id = self._snapshots.next_batch_id() - 1
        superseded_dirs = []
        for table, live_parts in zip(
            (self._snapshots, self._upserts),
            self._live_parts(before=latest_snapshot_id),
        ):
            for batch_id in table.batches(before=latest_snapshot_id):
                parts = set(table.parts([batch_id]))
                stale_parts = (
                    [(batch_id,)]
                    if parts.isdisjoint(live_parts)
                    else sorted(parts.difference(live_parts))
                )
                superseded_dirs += [table.folder(*part) for part in stale_parts]
        return superseded_dirs

    def _live_parts(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> tuple[_Parts, _Parts]:
        """Return each partition's latest snapshot and the upserts written after it."""
        snapshot_parts = self._snapshots.parts(
            self._snapshots.batches(before), partitions
        )
        latest_snapshots = {
            partition: batch_id for batch_id, partition in snapshot_parts
        }
        upsert_parts = self._upserts.parts(self._upserts.batches(before), partitions)
        return (
            [(batch_id, partition) for partition, batch_id in latest_snapshots.items()],
            [
                (n, partition)
                for n, partition in upsert_parts
                if n > latest_snapshots.get(partition, _SEED_BATCH)
            ],
        )

    def _merged(
        self,
        snapshot_parts: _Parts,
        upsert_parts: _Parts,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the upserts into the snapshot.

        Snapshot rows pass through a single join so that Spark can split skewed partitions.
        """
        snapshot_df = self._snapshots.scan_parts(snapshot_parts)
        upserts_df = self._upserts.scan_parts(upsert_parts)
        if only is None:
            unchanged_df = null_safe_join(
                snapshot_df, upserts_df, self.keys, "left_anti"
            )
        else:
            combined_df = only.select(*self.keys).unionByName(
                upserts_df, allowMissingColumns=True
            )
            upsert_counts_df = combined_df.groupBy(*self.keys).agg(
                F.count(BATCH_ID).alias("_upserts")
            )
            unchanged_df = null_safe_join(
                snapshot_df,
                upsert_counts_df.filter("_upserts = 0"),
                self.keys,
                "left_semi",
            )
        if not upsert_parts:
            return unchanged_df.drop(BATCH_ID)
        candidates_df = (
            upserts_df
            if only is None
            else null_safe_join(upserts_df, only, self.keys, "left_semi")
        )
        if self._version:
            versioned_df = snapshot_df.filter(isnotnull(self._version[0]))
            candidates_df = candidates_df.union(
                null_safe_join(versioned_df, candidates_df, self.keys, "left_semi")
            )
        latest_df = get_latest_per_key(
            candidates_df, self.keys, [*self._version, BATCH_ID]
        )
        return unchanged_df.union(latest_df).drop(BATCH_ID)
