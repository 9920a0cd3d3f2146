"""Profiling, deduplication and integrity checks for tables without enforced constraints."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from spokehouse.functions.columns import exactly, matching_condition_names
from spokehouse.functions.objects import build_object
from spokehouse.functions.times import seconds_between
from spokehouse.literals import create_literal_df
from spokehouse.operators.keyed import (
    broadcast_if_small,
    transform_by_group_size,
    null_safe_join,
    find_skewed_keys,
)
from spokehouse.schemas import NUMBER, TEXT
from spokehouse.workspace import materialize

DURATION_TOLERANCE_SECONDS = 1


def deduplicate(df: DataFrame, id_column: str) -> DataFrame:
    """Return distinct rows with a ``copies`` count and an ``id_conflict`` flag for shared ids.

    Rows with a unique id are already distinct, so only the rest are compared on all columns.
    """

    def mark_unique(unique_df: DataFrame) -> DataFrame:
        return unique_df.withColumns(
            {"copies": lit(1).cast(NUMBER), "id_conflict": lit(False)}
        )

    def collapse_duplicates(duplicates_df: DataFrame) -> DataFrame:
        distinct_df = duplicates_df.groupBy(*df.columns).agg(
            F.count("*").alias("copies")
        )
        return with_duplicate_id_flag(
            materialize(distinct_df, "repeats"), id_column, "id_conflict"
        )

    return transform_by_group_size(
        df, [id_column], 1, small=mark_unique, large=collapse_duplicates
    )


def with_duplicate_id_flag(
    df: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true where a non-null id occurs in more than one row."""
    duplicate_ids = find_skewed_keys(df.filter(isnotnull(id_column)), [id_column], 1)
    flags = broadcast_if_small(duplicate_ids.withColumn(flag_column, lit(True)))
    return null_safe_join(df, flags, [id_column], "left").fillna({flag_column: False})


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column.

    String columns also get an empty-string count and a maximum length. The table is scanned once,
    and only each task's distinct values are shuffled.
    """
    # Unpivot to one row per cell, storing each value in the column for its data type.
    value_columns = {f.dataType: f"value_{i}" for i, f in enumerate(df.schema)} | {
        TEXT: "text"
    }
    cells = (
        build_object(
            {"place": lit(index)}
            | {
                name: lit(None).cast(data_type)
                for data_type, name in value_columns.items()
            }
            | {value_columns[field.dataType]: exactly(field.name)}
        )
        for index, field in enumerate(df.schema)
    )
    value_counts = (
        df.select(inline(array(*cells)))
        .groupBy("place", *value_columns.values())
        .count()
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(i, 0) for i in range(len(df.columns))],
        "place int, count bigint",
    )
    is_string = lit([field.dataType == TEXT for field in df.schema])[col("place")]
    has_value = reduce(or_, map(isnotnull, value_columns.values()))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            lit(df.columns)[col("place")].alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(~has_value).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            when(is_string, count_rows_where(col("text") == "")).alias("empty_count"),
            F.max(length("text")).alias("max_length"),
        )
        .drop("place")
    )


def has_duration_mismatch() -> Column:
    """Return true where reported duration and elapsed time differ by more than the tolerance."""
    elapsed = seconds_between("starttime", "stoptime")
    return F.abs(col("duration") - elapsed) > DURATION_TOLERANCE_SECONDS


def _trip_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a trip violates it."""

    def is_null_or_empty(column: str) -> Column:
        return coalesce(column, lit("")) == ""

    return {
        "missing_id": isnull("trip_id"),
        "repeated_id": col("_id_repeats"),
        "missing_time": isnull("starttime") | isnull("stoptime"),
        "missing_station": is_null_or_empty("start_station_id")
        | is_null_or_empty("end_station_id"),
        "stop_before_start": col("stoptime") < col("starttime"),
        "duration_mismatch": has_duration_mismatch(),
    }


def find_invalid_trips(trips: DataFrame) -> DataFrame:
    """Return trips that violate an integrity rule, with the rule names in ``failed_rules``."""
    flagged_trips = with_duplicate_id_flag(trips, "trip_id", "_id_repeats")
    is_invalid = reduce(or_, _trip_rules().values())
    return flagged_trips.filter(is_invalid).select(
        *trips.columns, matching_condition_names(_trip_rules()).alias("failed_rules")
    )


def build_rule_report(trips: DataFrame, invalid_trips: DataFrame) -> DataFrame:
    """Report the number of ``invalid_trips`` per rule, along with the total ``trips`` checked."""
    failure_counts = {
        rule: count_if(array_contains("failed_rules", rule)) for rule in _trip_rules()
    }
    return (
        invalid_trips.agg(
            *(count.alias(rule) for rule, count in failure_counts.items())
        )
        .unpivot([], list(failure_counts), "rule", "failed_rows")
        .withColumn("checked_rows", trips.agg(F.count("*")).scalar())
    )
