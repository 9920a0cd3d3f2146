"""Streaming deduplication that detects duplicates no matter how late they arrive.

A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation keeps
the same amount of state, but partial aggregation deduplicates within each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark preserves when it replays a batch."""
    return stream_df.withColumn("_batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate expression that is true if no earlier batch contained the group.

    Apply ``with_batch_time`` to the stream before aggregating.
    """
    return F.min("_batch_time") == F.max("_batch_time")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode."""
    groups_df = (
        with_batch_time(stream_df)
        .groupBy(*stream_df.columns)
        .agg(is_new_group().alias("_is_new"))
    )
    return groups_df.filter("_is_new").drop("_is_new")
