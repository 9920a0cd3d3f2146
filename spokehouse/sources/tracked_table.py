"""An append-only table with change tracking."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spokehouse import folders
from spokehouse.schemas import NUMBER, columns, concat_schemas
from spokehouse.sources.catalog import conform_to_schema
from spokehouse.sources.stage import UNLIMITED_FILE_AGE_OPTIONS

LOAD_NO = "load_no"


class TrackedTable:
    """A Parquet table partitioned by an increasing load number.

    Each load is written to a hidden directory and committed with a rename, so readers see all of
    it or none. Appends are idempotent: an existing load number is not written again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_schema = concat_schemas(schema, columns(**{LOAD_NO: NUMBER}))
        folders.create(spark, path)

    def loads(self) -> list[int]:
        """List the committed load numbers."""
        return folders.list_partition_values(self.spark, self.path, LOAD_NO)

    def append(self, df: DataFrame, load_no: int | None = None) -> int:
        """Append rows by column position as one load (default: the next) and return its number."""
        if load_no is None:
            load_no = max(self.loads(), default=0) + 1
        if self._is_new(load_no):
            temp_dir = self._incoming_folder()
            conform_to_schema(df, self.schema).write.parquet(temp_dir)
            self._reveal(temp_dir, load_no)
        return load_no

    def append_each(self, df: DataFrame) -> Iterator[int]:
        """Append rows by their ``load_no`` column, yielding each load number after its commit.

        The data is written in a single pass regardless of the number of loads.
        """
        temp_dir = self._incoming_folder()
        conformed_df = conform_to_schema(
            df.select(*self._stored_schema.names), self._stored_schema
        )
        conformed_df.write.partitionBy(LOAD_NO).parquet(temp_dir)
        for load_no in folders.list_partition_values(self.spark, temp_dir, LOAD_NO):
            if self._is_new(load_no):
                self._reveal(f"{temp_dir}/{LOAD_NO}={load_no}", load_no)
                yield load_no

    def read(self) -> DataFrame:
        """Read all rows, including the ``load_no`` column."""
        return self.spark.read.schema(self._stored_schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream complete loads, with the same columns as ``read``."""
        reader = self.spark.readStream.schema(self._stored_schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(self.path)

    def changes_after(self, load_no: int | None) -> DataFrame:
        """Return change records for the loads after ``load_no``, or for all loads if it is None.

        Partition pruning skips earlier loads. The table is append-only, so all changes are inserts.
        """
        changes_df = (
            self.read()
            if load_no is None
            else self.read().filter(col(LOAD_NO) > load_no)
        )
        change_cols = {"change_action": lit("INSERT"), "change_is_update": lit(False)}
        return changes_df.drop(LOAD_NO).withColumns(change_cols)

    def _is_new(self, load_no: int) -> bool:
        loads = self.loads()
        if load_no in loads:
            return False
        if loads and load_no < loads[-1]:
            raise ValueError(f"Load {load_no} cannot follow load {loads[-1]}")
        return True

    def _incoming_folder(self) -> str:
        return f"{self.path}/_incoming/{uuid.uuid4().hex}"

    def _reveal(self, temp_dir: str, load_no: int) -> None:
        folders.move(self.spark, temp_dir, f"{self.path}/{LOAD_NO}={load_no}")
