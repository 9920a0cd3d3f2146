"""Streaming jobs that maintain per-station tables from trips arriving in numbered loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    sort_array,
)

from spokehouse.functions.objects import Shape
from spokehouse.functions.times import days, hour_start
from spokehouse.operators.nesting import (
    STATION_DAY,
    TRIP_COMPACT,
    collect_trips_exprs,
    build_trip_elements,
)
from spokehouse.schemas import NUMBER, TEXT, TIME, columns
from spokehouse.sources.batch_table import BatchTable
from spokehouse.sources.partitioning import Partitioning
from spokehouse.sources.upsert_table import UpsertTable
from spokehouse.streaming.job import ForeachBatchJob

_WATERMARK_SCHEMA = columns(load_no=NUMBER, reached_before=TIME, reached=TIME)
_HOURLY_COUNTS_SCHEMA = columns(
    start_station_id=TEXT, hour_start=TIME, departures=NUMBER, late_departures=NUMBER
)


class StationDocumentJob(ForeachBatchJob):
    """Maintains one document per station and day, merging late trips into existing documents.

    Each batch rewrites only the affected documents. A station's daily trips must fit in one row.
    """

    def __init__(self, trips: DataFrame, base_path: str, shape: Shape = TRIP_COMPACT):
        super().__init__(build_trip_elements(trips, shape, "load_no"), base_path)
        path = f"{base_path}/documents"
        schema = self._nest(self.source).schema
        partitioning = Partitioning.by_month("day")
        self._documents = UpsertTable(
            self.spark, path, schema, STATION_DAY, partitioning=partitioning
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._documents.accumulate(
            self._nest(batch_df),
            batch_id,
            F.sum("trip_count").alias("trip_count"),
            F.max("last_load_no").alias("last_load_no"),
            sort_array(flatten(collect_list("trips"))).alias("trips"),
        )

    def read(self) -> DataFrame:
        """Return the documents as of the latest batch."""
        return self._documents.read()

    @staticmethod
    def _nest(elements: DataFrame) -> DataFrame:
        trip_count, trips = collect_trips_exprs()
        last_load_no = F.max("load_no").alias("last_load_no")
        return elements.groupBy(*STATION_DAY).agg(trip_count, last_load_no, trips)


class HourlyDeparturesJob(ForeachBatchJob):
    """Counts departures per station and hour, and writes late trips to a separate table.

    An hourly window closes once the max event time of earlier loads is ``grace_days`` past its end.
    This watermark is tracked in a table because Spark's built-in one silently drops late rows.
    """

    def __init__(self, trips: DataFrame, base_path: str, grace_days: int = 7):
        super().__init__(trips.filter(isnotnull("starttime")), base_path)
        self.late_trips = BatchTable(self.spark, f"{base_path}/late", trips.schema)
        self._counts = BatchTable(
            self.spark, f"{base_path}/counts", _HOURLY_COUNTS_SCHEMA
        )
        self._progress = BatchTable(
            self.spark, f"{base_path}/progress", _WATERMARK_SCHEMA
        )
        self._grace_days = grace_days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._progress.write(
            self._progress_by_load(batch_df, batch_id), batch_id
        )
        trips = batch_df.join(progress, "load_no").withColumn(
            "hour_start", hour_start("starttime")
        )
        is_late = self._is_closed(col("reached_before"))
        self.late_trips.write(trips.filter(is_late), batch_id)
        counts = trips.groupBy("start_station_id", "hour_start").agg(
            count_if(~is_late).alias("departures"),
            count_if(is_late).alias("late_departures"),
        )
        self._counts.write(counts, batch_id)

    def read(self) -> DataFrame:
        """Return counts of on-time and late-arriving departure records per station and hour."""
        grouped = self._counts.read().groupBy("start_station_id", "hour_start")
        return grouped.agg(
            *(F.sum(name).alias(name) for name in ("departures", "late_departures"))
        )

    def closed_hours(self) -> DataFrame:
        """Return the rows of ``read`` whose ``departures`` count is final."""
        max_event_time = self._progress.latest().agg(F.max("reached")).scalar()
        return self.read().filter(self._is_closed(max_event_time))

    def _is_closed(self, max_event_time: Column) -> Column:
        hour_end = col("hour_start") + make_dt_interval(hours=lit(1))
        return coalesce(hour_end + days(self._grace_days) <= max_event_time, lit(False))

    def _progress_by_load(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the max start time before and after each load in the batch and the preceding load."""
        previous_progress = self._progress.latest(before=batch_id).agg(
            F.max("load_no"), F.max("reached")
        )
        loads = (
            batch_df.groupBy("load_no")
            .agg(F.max("starttime").alias("latest"))
            .union(previous_progress)
        )
        preceding_window = Window.orderBy("load_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return loads.withColumn(
            "reached_before", F.max("latest").over(preceding_window)
        ).withColumn("reached", greatest("reached_before", "latest"))
