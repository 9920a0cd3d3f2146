"""Joins and per-key operations that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, max_by, struct

from spokehouse.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Use this instead of a window to attach a group aggregate to the group's rows. A window sends a
    hot key to a single task. So does a regular join to an aggregate, because Spark reuses the
    aggregate's partitioning. The null-safe condition forces a separate shuffle on each side, which
    adaptive query execution needs to split a hot key across tasks.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, limit: int = 100_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` rows; otherwise joins shuffle as usual.

    This triggers a count and ignores row width, so ``df`` should be materialized and narrow.
    """
    return broadcast(df) if df.count() <= limit else df


def find_skewed_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Materialize and return the keys with more than ``limit`` rows, scanning only key columns."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return materialize(
        key_counts.filter(col("_rows") > limit).drop("_rows"), "large-groups"
    )


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int, small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups of at most ``limit`` rows, and ``large`` to all others.

    ``small`` can safely process a group in one task, and only skewed groups incur splitting costs.
    """
    skewed_keys = find_skewed_keys(df, keys, limit)
    if skewed_keys.isEmpty():
        return small(df)
    skewed_keys = broadcast_if_small(skewed_keys)
    return small(null_safe_join(df, skewed_keys, keys, "left_anti")).unionByName(
        large(null_safe_join(df, skewed_keys, keys, "left_semi"))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation reduces each task's rows to one per key before the shuffle.
    """
    value_struct = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(value_struct, struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
