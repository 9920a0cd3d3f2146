"""Track metered usage against monthly credit quotas."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import DecimalType

from spokehouse.functions.times import month_start
from spokehouse.operators.sequences import SkewSafeWindow

CREDITS = DecimalType(38, 3)
NO_ACTION = "NONE"


@dataclass(frozen=True)
class Quota:
    """A credit quota per calendar month, with the usage percentage that triggers each action."""

    credits: int | Decimal
    triggers: Mapping[str, int | Decimal]

    def limits(self) -> dict[str, Decimal]:
        """Return the exact credit threshold for each action, in ascending order."""
        sorted_triggers = sorted(self.triggers.items(), key=lambda trigger: trigger[1])
        return {
            action: Decimal(self.credits) * percent / 100
            for action, percent in sorted_triggers
        }

    def action_at(self, credits_used: Column) -> Column:
        """Return the action for the highest threshold reached, or ``NO_ACTION`` if none is."""
        triggered_actions = [
            when(credits_used >= threshold, action)
            for action, threshold in self.limits().items()
        ]
        return coalesce(*reversed(triggered_actions), lit(NO_ACTION))


# Standard quotas for a single compute consumer and for an entire account.
CONSUMER_QUOTA = Quota(50, {"NOTIFY": 75, "SUSPEND": 98, "SUSPEND_IMMEDIATE": 100})
ACCOUNT_QUOTA = Quota(1000, {"SUSPEND": 100})


def sum_credits(credits_col: str = "credits") -> Column:
    """Sum a group's credits exactly, treating nulls as 0."""
    return coalesce(F.sum(credits_col), lit(0)).cast(CREDITS)


def find_quota_crossings(usage: DataFrame, key: str, quota: Quota) -> DataFrame:
    """Return credits used per ``key`` and month, with each action's trigger time in ``<action>_at``.

    Readings are deduplicated, and those with the same timestamp are summed. A refund lowers the
    total but does not undo a threshold crossing. Readings with a null key are excluded.
    """
    readings = usage.filter(isnotnull(key)).select(
        "usage_id", key, month_start("used_at").alias("month"), "used_at", "credits"
    )

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy(key, "month", "used_at")
        return grouped.agg(sum_credits().alias("credits"))

    running_window = SkewSafeWindow(
        [key, "month"], ["used_at"], running_sums={"so_far": col("credits")}
    )
    running_totals = running_window.over(readings, merge_ties=aggregate_by_timestamp)
    crossing_times = (
        F.min(when(col("so_far") >= threshold, col("used_at"))).alias(
            f"{action.lower()}_at"
        )
        for action, threshold in quota.limits().items()
    )
    return running_totals.groupBy(key, "month").agg(
        sum_credits().alias("credits_used"), *crossing_times
    )
