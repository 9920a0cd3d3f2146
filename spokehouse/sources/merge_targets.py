"""Target tables for merging change feeds and staged corrections.

A merge writes only the changed rows and commits them atomically. Merges are idempotent, can be
retried after an interruption, and may be applied in any order. By default the target is
range-partitioned by key, and a merge reads only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from spokehouse.csv_format import CsvFormat
from spokehouse.operators.changes import get_latest_changes, is_delete
from spokehouse.operators.keyed import get_latest_per_key
from spokehouse.operators.lines import ARRIVAL_ORDER
from spokehouse.operators.validation import validate_and_materialize, drop_invalid_files
from spokehouse.schemas import FILE_LINES, NUMBER, TEXT
from spokehouse.sources.partitioning import Partitioning
from spokehouse.sources.upsert_table import UpsertTable
from spokehouse.workspace import cached


class ChangeFeedTarget:
    """Merge target for CDC inserts, updates and deletes, seeded with ``initial_df`` on first use.

    Each changed key retains its ``change_id``, with deletes stored as tombstones, so a
    late-arriving older change cannot restore an earlier state.
    """

    def __init__(
        self,
        initial_df: DataFrame,
        path: str,
        key: str,
        partitioning: Partitioning | None = None,
    ):
        self._columns = initial_df.columns
        self._key = key
        null_change_cols = {
            "change_id": lit(None).cast(NUMBER),
            "op": lit(None).cast(TEXT),
        }
        seed_df = initial_df.withColumns(null_change_cols)
        self.table = _create_seeded_table(
            seed_df, path, key, ["change_id"], partitioning
        )

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge a batch of changes and return the latest change per key within the batch."""
        projected_df = changes.select(*self._columns, "change_id", "op")
        return self.table.upsert(get_latest_changes(projected_df, self._key), batch_id)

    def read(self) -> DataFrame:
        """Read the current state of the table, excluding deleted rows."""
        return self.table.read().filter(~is_delete()).select(*self._columns)


class StagedFileTarget:
    """Merge target for re-sent and corrected CSV records, seeded with ``initial_df`` on first use.

    Records are deduplicated by key, keeping the latest by arrival order.
    """

    def __init__(
        self,
        initial_df: DataFrame,
        path: str,
        key: str,
        partitioning: Partitioning | None = None,
    ):
        self._columns = initial_df.columns
        self._key = key
        null_arrival_cols = {
            name: lit(None).cast(FILE_LINES[name].dataType) for name in ARRIVAL_ORDER
        }
        seed_df = initial_df.withColumns({**null_arrival_cols, "origin": lit("kept")})
        self.table = _create_seeded_table(
            seed_df, path, key, ARRIVAL_ORDER, partitioning
        )

    def merge(self, lines: DataFrame, csv_format: CsvFormat) -> None:
        """Upsert CSV lines, skipping files with any invalid line and records with a null key."""
        valid_df = drop_invalid_files(validate_and_materialize(lines, csv_format))
        keyed_df = valid_df.filter(isnotnull(self._key)).select(
            *self._columns, *ARRIVAL_ORDER
        )
        with cached(
            get_latest_per_key(keyed_df, [self._key], ARRIVAL_ORDER)
        ) as latest_df:
            existing_df = self.table.read(only=latest_df)
            existing_keys_df = existing_df.select(
                self._key, lit("updated").alias("origin")
            ).distinct()
            self.table.upsert(
                latest_df.join(existing_keys_df, self._key, "left").fillna(
                    {"origin": "inserted"}
                )
            )

    def read(self) -> DataFrame:
        """Read the table with each row's merge ``origin``: 'kept', 'updated' or 'inserted'."""
        return self.table.read().select(*self._columns, "origin")


def _create_seeded_table(
    seed_df: DataFrame,
    path: str,
    key: str,
    version_cols: Sequence[str],
    partitioning: Partitioning | None,
) -> UpsertTable:
    resolved_partitioning = partitioning or Partitioning.by_id_range(key)
    table = UpsertTable(
        seed_df.sparkSession,
        path,
        seed_df.schema,
        [key],
        version_cols,
        partitioning=resolved_partitioning,
    )
    table.seed(seed_df)
    return table
