"""Partitioning strategies that assign rows to a bounded number of integer partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from spokehouse.functions.times import month_key
from spokehouse.operators.months import MONTH_KEY

_NULL_PARTITION = -1


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A table's partition column name and the expression that computes its value."""

    name: str
    expression: Column

    @classmethod
    def single(cls) -> "Partitioning":
        """Use a single partition, for tables that stay small."""
        return cls("part", lit(0))

    @classmethod
    def by_month(cls, time_col: str) -> "Partitioning":
        """Partition by calendar month."""
        return cls(MONTH_KEY, month_key(time_col))

    @classmethod
    def by_id_range(
        cls, key_col: str, width: int = 2**20, num_partitions: int = 4096
    ) -> "Partitioning":
        """Assign ranges of ``width`` IDs round-robin, so recent IDs fall in few partitions.

        Non-numeric IDs cannot be grouped into ranges and are hashed instead.
        """
        range_index = floor(col(key_col).try_cast("bigint") / width)
        key_hash = when(isnotnull(key_col), xxhash64(key_col))
        return cls(
            "id_range", pmod(coalesce(range_index, key_hash), lit(num_partitions))
        )

    def number(self) -> Column:
        """Return each row's partition number. Null keys go to a dedicated partition."""
        return coalesce(self.expression, lit(_NULL_PARTITION)).cast("int")

    def touched_by(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition numbers of the rows in ``df``."""
        return {
            partition for (partition,) in df.select(self.number()).distinct().collect()
        }
