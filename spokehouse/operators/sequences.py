"""Ordered window functions that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from spokehouse.operators.keyed import (
    Transform,
    transform_by_group_size,
    null_safe_join,
)
from spokehouse.workspace import materialize

# Session config for the maximum number of rows per key that a window may send to a single task.
WINDOW_ROWS_SETTING = "spark.spokehouse.maxWindowRows"
_DEFAULT_WINDOW_ROWS = "50000"

_SLICE = "_slice"


@dataclass(frozen=True)
class SkewSafeWindow:
    """Compute running sums and lead/lag values per key, in ascending order.

    Equivalent to ``sum``, ``lead`` and ``lag`` over a window partitioned by ``keys``, with nulls
    ordered last. The summed values must not be null.

    A regular window sends all rows of a key to one task, so it is only used for small groups.
    Skewed keys are range-partitioned into slices of roughly equal size, and the window runs within
    each slice. A small boundary table then propagates sums and lead/lag values between slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    running_sums: Mapping[str, Column] = field(default_factory=dict)
    next_values: Mapping[str, Column] = field(default_factory=dict)
    previous_values: Mapping[str, Column] = field(default_factory=dict)

    def over(self, df: DataFrame, merge_ties: Transform = lambda df: df) -> DataFrame:
        """Add the configured window columns to ``df``.

        If the ``order`` columns are not unique within a key, ``merge_ties`` must make them unique,
        for example with ``distinct`` or an aggregation. It reuses the window's shuffle.
        """
        max_rows = int(
            df.sparkSession.conf.get(WINDOW_ROWS_SETTING, _DEFAULT_WINDOW_ROWS)
        )
        return transform_by_group_size(
            df,
            self.keys,
            max_rows,
            small=lambda small_groups: self._whole(
                merge_ties(small_groups.repartition(*self.keys))
            ),
            large=lambda large_groups: self._in_slices(merge_ties(large_groups)),
        )

    def _whole(self, df: DataFrame) -> DataFrame:
        window = self._window()
        sum_cols = {
            name: F.sum(value).over(window) for name, value in self.running_sums.items()
        }
        lead_cols = {
            name: lead(value).over(window) for name, value in self.next_values.items()
        }
        lag_cols = {
            name: lag(value).over(window)
            for name, value in self.previous_values.items()
        }
        return df.withColumns(sum_cols | lead_cols | lag_cols)

    def _in_slices(self, df: DataFrame) -> DataFrame:
        partitioned = df.repartitionByRange(
            *self.keys, *map(asc_nulls_last, self.order)
        )
        # Range boundaries are sampled. Materialize the slices so that all downstream stages and
        # their retries see the same boundaries.
        sliced = materialize(
            partitioned.withColumn(_SLICE, spark_partition_id()), "slices"
        )
        window = self._window(_SLICE)
        sum_cols = {
            name: F.sum(value).over(window) + zeroifnull(f"_before_{name}")
            for name, value in self.running_sums.items()
        }

        def get_adjacent_value(
            offset_fn: Callable[[Column], Column], value: Column, boundary_col: str
        ) -> Column:
            at_boundary = offset_fn(lit(True)).over(window).isNull()
            return when(at_boundary, col(boundary_col)).otherwise(
                offset_fn(value).over(window)
            )

        adjacent_cols = {
            name: get_adjacent_value(lead, value, f"_after_{name}")
            for name, value in self.next_values.items()
        } | {
            name: get_adjacent_value(lag, value, f"_before_{name}")
            for name, value in self.previous_values.items()
        }
        # Safe to broadcast: there are at most two boundary rows per slice, regardless of data size.
        boundaries = broadcast(self._seams(sliced))
        joined = null_safe_join(sliced, boundaries, [_SLICE, *self.keys], "left")
        return joined.withColumns(sum_cols | adjacent_cols).select(
            *df.columns, *sum_cols, *adjacent_cols
        )

    def _seams(self, sliced: DataFrame) -> DataFrame:
        """Compute per-slice prefix sums and lead/lag values for keys that may span slices."""
        # A key that crosses a boundary is the first key of the next slice, so one key per slice
        # is enough to find them all.
        first_keys = sliced.groupBy(_SLICE).agg(F.min(struct(*self.keys)).alias("key"))
        spanning_rows = null_safe_join(
            sliced, broadcast(first_keys.select("key.*")), self.keys, "left_semi"
        )

        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        sort_key = struct(
            *(expr for name in self.order for expr in (isnull(name), col(name)))
        )
        prefix_sums = (
            F.sum(F.sum(value)).over(preceding_window).alias(f"_before_{name}")
            for name, value in self.running_sums.items()
        )
        lead_cols = (
            lead(min_by(value, sort_key)).over(slice_window).alias(f"_after_{name}")
            for name, value in self.next_values.items()
        )
        lag_cols = (
            lag(max_by(value, sort_key)).over(slice_window).alias(f"_before_{name}")
            for name, value in self.previous_values.items()
        )
        return spanning_rows.groupBy(_SLICE, *self.keys).agg(
            *prefix_sums, *lead_cols, *lag_cols
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(
            *map(asc_nulls_last, self.order)
        )
