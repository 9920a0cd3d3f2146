"""Streaming jobs that maintain tables from a stream of trips or trip change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    isnull,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType

from spokehouse.functions.objects import to_json_string
from spokehouse.functions.times import month_start
from spokehouse.operators.changes import is_delete
from spokehouse.operators.facts import (
    TOTALS_SCHEMA,
    totals_to_fact,
    aggregate_monthly_totals,
    rollup_aggregates,
    negate_totals,
)
from spokehouse.schemas import (
    NUMBER,
    TIME,
    TRIP_COLUMNS,
    TRIPS,
    columns,
    concat_schemas,
)
from spokehouse.sources.batch_table import BatchTable
from spokehouse.sources.merge_targets import ChangeFeedTarget
from spokehouse.sources.partitioning import Partitioning
from spokehouse.streaming.job import AggregatingJob, ForeachBatchJob
from spokehouse.streaming.novelty import is_new_group, with_batch_time
from spokehouse.workspace import cached

_SUMMARY_SCHEMA = columns(
    ride_month=TIME,
    total_duration=NUMBER,
    number_of_trips=NUMBER,
    unique_user_cnt=NUMBER,
)
_DISTINCT_TRIPS_SCHEMA = concat_schemas(
    TRIPS, columns(first_load_no=NUMBER, fingerprint=BinaryType())
)
_NO_BATCH_ID = -1


class MonthlySummaryJob(AggregatingJob):
    """Publishes the monthly summary, with exact distinct rider counts, after each batch of trips.

    The state store holds each month's totals plus a separate entry per month and rider, so a
    month's riders are distributed across all tasks. Late trips are never dropped.
    """

    def __init__(self, trips: DataFrame, base_path: str):
        month_keys = ["ride_month"]
        rider_keys = ["ride_month", "user_name"]
        trips_with_month = with_batch_time(trips).withColumn(
            "ride_month", month_start("starttime")
        )
        is_total = grouping("user_name") == 1
        totals_and_riders = trips_with_month.groupingSets(
            [month_keys, rider_keys], *rider_keys
        ).agg(
            when(is_total, F.sum("duration")).alias("total_duration"),
            when(is_total, count("*")).alias("number_of_trips"),
            is_new_group().alias("is_new"),
        )
        super().__init__(totals_and_riders, base_path)
        self._published = BatchTable(
            self.spark, f"{base_path}/summary", _SUMMARY_SCHEMA
        )

    def is_published(self, batch_id: int) -> bool:
        return self._published.has(batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rider_flag = (col("is_new") & isnotnull("user_name")).cast(NUMBER)
        updates = batch_df.withColumn("unique_user_cnt", new_rider_flag).select(
            *_SUMMARY_SCHEMA.names
        )
        # A month's trip count only increases, so the row with the highest count has the latest totals.
        summary = (
            updates.union(self._published.latest(before=batch_id))
            .groupBy("ride_month")
            .agg(
                max_by("total_duration", "number_of_trips").alias("total_duration"),
                F.max("number_of_trips").alias("number_of_trips"),
                F.sum("unique_user_cnt").alias("unique_user_cnt"),
            )
        )
        self._published.write(summary, batch_id)

    def read(self) -> DataFrame:
        """Return the latest published summary."""
        return self._published.latest()


class TripDeduplicationJob(ForeachBatchJob):
    """Appends each distinct trip row once, recording its earliest load in ``first_load_no``.

    Deduplicates against the output table, since streaming state that never expires would be a
    second copy of it. Each row is stored with its SHA-256 fingerprint, and a batch reads only that
    column, from the monthly partitions that its trips fall in.
    """

    def __init__(self, trips: DataFrame, base_path: str):
        super().__init__(trips, base_path)
        partitioning = Partitioning.by_month("starttime")
        self._stored = BatchTable(
            self.spark, f"{base_path}/trips", _DISTINCT_TRIPS_SCHEMA, partitioning
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_trips = self._stored.read(before=batch_id, near=batch_df)
        fingerprint = unhex(sha2(to_json_string(struct(*TRIP_COLUMNS)), 256))
        new_trips = (
            batch_df.groupBy(*TRIP_COLUMNS)
            .agg(F.min("load_no").alias("first_load_no"))
            .withColumn("fingerprint", fingerprint)
            .join(existing_trips, "fingerprint", "left_anti")
        )
        self._stored.write(new_trips, batch_id)

    def read(self) -> DataFrame:
        """Return the distinct trips processed so far."""
        return self._stored.read().drop("fingerprint")


class MonthlyFactCdcJob(ForeachBatchJob):
    """Incrementally maintains the monthly fact table of ``trips`` from inserts, updates and deletes.

    Each trip's contribution is stored. A batch retracts the old contributions of changed trips and
    adds their new ones. Unchanged trips are never re-aggregated, and ID ranges with no changes are
    not read.
    """

    def __init__(self, changes: DataFrame, base_path: str, trips: DataFrame):
        contributions = trips.select("trip_id", "starttime", "duration")
        super().__init__(
            changes.select("change_id", "op", *contributions.columns), base_path
        )
        self._trips = ChangeFeedTarget(contributions, f"{base_path}/trips", "trip_id")
        self._totals = BatchTable(self.spark, f"{base_path}/fact", TOTALS_SCHEMA)
        self._totals.write(
            aggregate_monthly_totals(self._trips.table.read(before=0)), _NO_BATCH_ID
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_changes = self._trips.merge(batch_df, batch_id)
        previous_rows = self._trips.table.read(before=batch_id, only=incoming_changes)
        with cached(
            aggregate_monthly_totals(previous_rows, "trip_id", "change_id", "op")
        ) as previous_totals:
            applied_changes = previous_totals.select(
                "trip_id", col("change_id").alias("applied")
            ).dropna()
            newer_changes = incoming_changes.join(
                applied_changes, "trip_id", "left"
            ).filter(isnull("applied") | (col("change_id") > col("applied")))
            superseded_totals = previous_totals.join(
                newer_changes, "trip_id", "left_semi"
            )
            totals = (
                self._totals.latest(before=batch_id)
                .union(aggregate_monthly_totals(newer_changes.filter(~is_delete())))
                .union(negate_totals(superseded_totals.filter(~is_delete())))
                .groupBy("month")
                .agg(*rollup_aggregates())
            )
            self._totals.write(totals.filter(col("number_of_rides") > 0), batch_id)

    def read(self) -> DataFrame:
        """Return the fact table as of the latest batch."""
        return totals_to_fact(self._totals.latest())
