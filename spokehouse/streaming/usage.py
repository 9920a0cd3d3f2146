"""Streaming job that maintains quota status from metered usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from spokehouse.functions.times import month_start
from spokehouse.operators.usage import CONSUMER_QUOTA, CREDITS, Quota, sum_credits
from spokehouse.schemas import NUMBER, TEXT, TIME, columns
from spokehouse.sources.partitioning import Partitioning
from spokehouse.sources.upsert_table import UpsertTable
from spokehouse.streaming.job import AggregatingJob
from spokehouse.streaming.novelty import deduplicate_stream

_KEYS = ("consumer_id", "month")
_QUOTA_STATUS_SCHEMA = columns(
    consumer_id=NUMBER, month=TIME, credits_used=CREDITS, last_used_at=TIME, action=TEXT
)


class UsageAlertJob(AggregatingJob):
    """Publishes each consumer's monthly usage and the quota action it triggers.

    Each reading is counted once, no matter how late it or a duplicate arrives. A refund can
    downgrade the action.
    """

    def __init__(self, usage: DataFrame, base_path: str, quota: Quota = CONSUMER_QUOTA):
        readings = usage.select("usage_id", "consumer_id", "used_at", "credits")
        super().__init__(
            deduplicate_stream(readings.filter(isnotnull("consumer_id"))), base_path
        )
        path = f"{base_path}/standings"
        partitioning = Partitioning.by_month("month")
        self._standings = UpsertTable(
            self.spark, path, _QUOTA_STATUS_SCHEMA, _KEYS, partitioning=partitioning
        )
        self._quota = quota

    def is_published(self, batch_id: int) -> bool:
        return self._standings.has(batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        credits_used = sum_credits("credits_used")
        agg_exprs = [
            credits_used.alias("credits_used"),
            F.max("last_used_at").alias("last_used_at"),
            self._quota.action_at(credits_used).alias("action"),
        ]
        readings = batch_df.withColumn(
            "month", month_start("used_at")
        ).withColumnsRenamed({"credits": "credits_used", "used_at": "last_used_at"})
        self._standings.accumulate(
            readings.groupBy(*_KEYS).agg(*agg_exprs), batch_id, *agg_exprs
        )

    def read(self) -> DataFrame:
        """Return the quota status per consumer and month as of the latest batch."""
        return self._standings.read()
