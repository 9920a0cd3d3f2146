"""Month filters for partition pruning and predicate pushdown."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, make_date, make_ym_interval

from spokehouse.functions.times import month_key
from spokehouse.schemas import TIME

MONTH_KEY = "month_key"


@dataclass(frozen=True)
class Months:
    """A set of ``month_key`` values. Its size is bounded by the date range, not the row count."""

    keys: tuple[int, ...]
    with_null: bool

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> "Months":
        """Collect the distinct months in a timestamp column."""
        month_keys = {
            key for (key,) in df.select(month_key(time_column)).distinct().collect()
        }
        return cls(tuple(sorted(month_keys - {None})), None in month_keys)

    def partitions(self) -> Column:
        """Return a partition filter for these months on a table partitioned by ``MONTH_KEY``."""
        return self._contain_key(col(MONTH_KEY))

    def contain(self, time_column: str) -> Column:
        """Match timestamps in these months. Parquet skips row groups outside their overall range."""
        in_months = self._contain_key(month_key(time_column))
        if not self.keys:
            return in_months
        start = _month_key_to_timestamp(self.keys[0])
        end = _month_key_to_timestamp(self.keys[-1]) + make_ym_interval(months=lit(1))
        in_range = (col(time_column) >= start) & (col(time_column) < end)
        return in_months & (
            in_range | isnull(time_column) if self.with_null else in_range
        )

    def _contain_key(self, key: Column) -> Column:
        in_months = key.isNotNull() & key.isin(*self.keys)
        return in_months | key.isNull() if self.with_null else in_months


def _month_key_to_timestamp(key: int) -> Column:
    year, month = divmod(key, 100)
    return make_date(lit(year), lit(month), lit(1)).cast(TIME)
