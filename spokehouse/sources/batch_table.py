"""A Parquet table with idempotent, exactly-once batch writes."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse import folders
from spokehouse.literals import create_literal_df
from spokehouse.schemas import NUMBER, columns, concat_schemas
from spokehouse.sources.catalog import register_external_table
from spokehouse.sources.partitioning import Partitioning

BATCH_ID = "batch_id"

# Regardless of session defaults, a retry must overwrite the whole directory and write _SUCCESS.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class BatchTable:
    """A Parquet table partitioned by ``batch_id``, written by a single job in ascending order.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Rewriting a committed batch is a
    no-op, and an uncommitted batch is invisible until a retry overwrites it. A job that writes to
    several such tables can therefore fail between any two writes and safely rerun the batch.

    With ``partitioning``, each batch is split into subpartitions that can be read independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_schema = concat_schemas(schema, columns(**{BATCH_ID: NUMBER}))
        self._partitioning = partitioning
        self._partitions: dict[int, list[int]] = {}
        self._name: str | None = None

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return folders.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch IDs in ascending order, optionally only those below ``before``."""
        batch_ids = folders.list_partition_values(self.spark, self.path, BATCH_ID)
        if batch_ids and not self.has(batch_ids[-1]):
            batch_ids.pop()
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writers that do not get one from a streaming query."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the given batch unless already committed, and return the stored batch."""
        if not self.has(batch_id):
            output_df = df.select(*self.schema.names)
            writer = output_df.write
            if self._partitioning:
                partition_col = self._partitioning.name
                # Rebalance so that each task does not write a file to every partition.
                rebalanced_df = output_df.withColumn(
                    partition_col, self._partitioning.number()
                ).hint("rebalance", partition_col)
                writer = rebalanced_df.write.partitionBy(partition_col)
            writer.options(**_WRITE_OPTIONS).mode("overwrite").parquet(
                self.folder(batch_id)
            )
        self._announce([batch_id])
        return self.scan([batch_id]).drop(BATCH_ID)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed batches, optionally only those with an ID below ``before``.

        If ``near`` is given, prune the scan to the partitions that its rows belong to.
        """
        if near is None:
            return self.scan(self.batches(before)).drop(BATCH_ID)
        partitions = self._partitioning.touched_by(near)
        return self.scan_parts(self.parts(self.batches(before), partitions)).drop(
            BATCH_ID
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.scan(self.batches(before)[-1:]).drop(BATCH_ID)

    def parts(
        self, batch_ids: Iterable[int], partitions: Collection[int] | None = None
    ) -> list[tuple[int, int]]:
        """List (batch ID, partition) pairs of committed batches, within ``partitions`` if given."""
        all_parts = []
        for batch_id in batch_ids:
            if batch_id not in self._partitions:
                batch_dir = self.folder(batch_id)
                partition_col = self._partitioning.name
                self._partitions[batch_id] = folders.list_partition_values(
                    self.spark, batch_dir, partition_col
                )
            all_parts += [
                (batch_id, partition) for partition in self._partitions[batch_id]
            ]
        return [
            part for part in all_parts if partitions is None or part[1] in partitions
        ]

    def scan(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        return self.scan_parts((batch_id, None) for batch_id in batch_ids)

    def scan_parts(self, parts: Iterable[tuple[int, int | None]]) -> DataFrame:
        """Like ``scan``, but for (batch ID, partition) pairs. No other directories are listed."""
        schema = self._stored_schema
        paths = [self.folder(*part) for part in parts]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def folder(self, batch_id: int, partition: int | None = None) -> str:
        """Return the directory of a batch or of one of its partitions."""
        batch_dir = f"{self.path}/{BATCH_ID}={batch_id}"
        return (
            batch_dir
            if partition is None
            else f"{batch_dir}/{self._partitioning.name}={partition}"
        )

    def publish(self, name: str) -> None:
        """Register the table in the catalog, including existing and future batches."""
        if self._partitioning:
            raise ValueError("A table with further partitions cannot be published")
        register_external_table(
            self.spark, name, self.path, self._stored_schema, partition_by=BATCH_ID
        )
        self._name = name
        self._announce(self.batches())

    def _announce(self, batch_ids: Sequence[int]) -> None:
        if self._name and batch_ids:
            partition_specs = " ".join(
                f"PARTITION ({BATCH_ID} = {n})" for n in batch_ids
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
