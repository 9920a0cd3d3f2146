"""Process CDC feeds: ``change_id`` in commit order, ``changed_at``, ``op``, and the new row.

The highest ``change_id`` determines a key's final state. A delete removes all rows with that key;
any other operation is an upsert that leaves exactly one row for the key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spokehouse.operators.keyed import null_safe_join, get_latest_per_key
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.workspace import materialize

CHANGE_FEED_COLUMNS = ("change_id", "changed_at", "op")


def is_delete() -> Column:
    """Return true if the change is a delete."""
    return col("op").eqNullSafe("DELETE")


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_id`` for each key."""
    return get_latest_per_key(changes, [key], ["change_id"])


def net_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the deletes and inserts needed to bring ``target`` up to date.

    An update is emitted as a delete and an insert, with ``change_is_update`` set. Keys with no net
    change, such as a no-op update or an insert followed by a delete, are omitted.
    """
    row = struct(*target.columns)
    changed_keys = changes.select(key).distinct()
    affected_rows = materialize(
        null_safe_join(target, changed_keys, [key], "left_semi"), "touched-rows"
    )
    previous_state = affected_rows.groupBy(key).agg(
        count("*").alias("rows_before"), first(row).alias("row_before")
    )
    exists_before = isnotnull("rows_before")
    exists_after = ~is_delete()
    is_unchanged = (col("rows_before") == 1) & (col("row_before") == row)
    net_changes = (
        get_latest_changes(changes, key)
        .join(previous_state, key, "left")
        .filter(
            when(exists_before & exists_after, ~is_unchanged).otherwise(
                exists_before | exists_after
            )
        )
        .withColumn("change_is_update", exists_before & exists_after)
    )

    def with_action(df: DataFrame, action: str) -> DataFrame:
        return df.select(
            *target.columns, lit(action).alias("change_action"), "change_is_update"
        )

    deletes = null_safe_join(
        affected_rows, net_changes.select(key, "change_is_update"), [key]
    )
    return with_action(deletes, "DELETE").union(
        with_action(net_changes.filter(exists_after), "INSERT")
    )


def build_version_history(changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid until the key's next change."""
    window = SkewSafeWindow(
        [key],
        ["change_id"],
        running_sums={"version_no": (~is_delete()).cast("int")},
        next_values={"valid_to": col("changed_at"), "next_change_id": col("change_id")},
    )
    versioned = window.over(changes, merge_ties=lambda df: df.distinct())
    return versioned.filter(~is_delete()).select(
        "change_id",
        "version_no",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("next_change_id").alias("is_current"),
        *(name for name in changes.columns if name not in CHANGE_FEED_COLUMNS),
    )
