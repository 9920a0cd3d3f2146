"""Jobs that check metered usage against monthly credit quotas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators.usage import (
    ACCOUNT_QUOTA,
    CONSUMER_QUOTA,
    Quota,
    find_quota_crossings,
)
from spokehouse.sources.datasets import read_table
from spokehouse.streaming.replay import LoadReplay
from spokehouse.streaming.usage import UsageAlertJob
from spokehouse.workspace import new_scratch_path

_READINGS = """(
    SELECT DISTINCT * REPLACE (coalesce(credits, 0) AS credits),
           CAST(date_trunc('month', used_at) AS TIMESTAMP) AS month
    FROM credit_usage)"""


def usage_thresholds(
    spark: SparkSession, data_dir: str, quota: Quota = CONSUMER_QUOTA
) -> DataFrame:
    """Report when each consumer first reached 75, 98 and 100 percent of its monthly quota.

    Returns the credits used per consumer and month, with one timestamp per threshold (null if
    never reached). A later refund does not undo a threshold crossing.
    """
    return find_quota_crossings(
        read_table(spark, data_dir, "credit_usage"), "consumer_id", quota
    )


USAGE_THRESHOLDS_SQL = f"""
    SELECT consumer_id, month, sum(credits) AS credits_used,
           min(used_at) FILTER (so_far >= 37.5) AS notify_at,
           min(used_at) FILTER (so_far >= 49) AS suspend_at,
           min(used_at) FILTER (so_far >= 50) AS suspend_immediate_at
    FROM (SELECT *, sum(credits) OVER (PARTITION BY consumer_id, month ORDER BY used_at) AS so_far
          FROM {_READINGS} WHERE consumer_id IS NOT NULL)
    GROUP BY ALL"""


def account_quota(
    spark: SparkSession, data_dir: str, quota: Quota = ACCOUNT_QUOTA
) -> DataFrame:
    """Report when each account's total usage first reached its monthly quota.

    Unlike a consumer quota, this includes service usage that is not attributed to a consumer.
    """
    return find_quota_crossings(
        read_table(spark, data_dir, "credit_usage"), "account_id", quota
    )


ACCOUNT_QUOTA_SQL = f"""
    SELECT account_id, month, sum(credits) AS credits_used,
           min(used_at) FILTER (so_far >= 1000) AS suspend_at
    FROM (SELECT *, sum(credits) OVER (PARTITION BY account_id, month ORDER BY used_at) AS so_far
          FROM {_READINGS})
    GROUP BY ALL"""


def stream_usage_alerts(
    spark: SparkSession, data_dir: str, quota: Quota = CONSUMER_QUOTA
) -> DataFrame:
    """Update each consumer's monthly quota status as usage readings arrive.

    ``action`` reflects the month's current credit total, so a refund can downgrade it.
    """
    replay = LoadReplay.in_halves(
        read_table(spark, data_dir, "credit_usage"), by=col("used_at")
    )
    job = UsageAlertJob(
        replay.table.stream(), new_scratch_path(spark, "usage-alerts"), quota
    )
    replay.feed(job)
    return job.read()


STREAM_USAGE_ALERTS_SQL = f"""
    SELECT consumer_id, month, sum(credits) AS credits_used, max(used_at) AS last_used_at,
           CASE WHEN credits_used >= 50 THEN 'SUSPEND_IMMEDIATE'
                WHEN credits_used >= 49 THEN 'SUSPEND'
                WHEN credits_used >= 37.5 THEN 'NOTIFY' ELSE 'NONE' END AS action
    FROM {_READINGS} WHERE consumer_id IS NOT NULL GROUP BY consumer_id, month"""
