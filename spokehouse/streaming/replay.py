"""Replay historical data through a streaming job, for backfills and test runs.

The job runs once after each delivery and then stops, as it would under a scheduler.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx, when

from spokehouse.csv_format import CsvFormat
from spokehouse.operators.lines import split_by_arrival
from spokehouse.schemas import NUMBER
from spokehouse.sources.stage import Stage
from spokehouse.sources.tracked_table import LOAD_NO, TrackedTable
from spokehouse.streaming.job import StreamJob
from spokehouse.workspace import new_scratch_path


class LoadReplay:
    """Appends rows to a new tracked table, one ``load_no`` at a time in ascending order."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self.table = TrackedTable(
            spark, new_scratch_path(spark, "arrivals"), df.drop(LOAD_NO).schema
        )
        self._rows = df

    @classmethod
    def in_halves(cls, df: DataFrame, by: Column) -> "LoadReplay":
        """Split rows that have no load numbers into two loads at the median of ``by``."""
        median = df.agg(percentile_approx(by, 0.5, 100)).scalar()
        return cls(
            df.withColumn(LOAD_NO, when(by < median, 1).otherwise(2).cast(NUMBER))
        )

    def feed(self, job: StreamJob) -> None:
        """Append all loads, running the job after each one."""
        for _ in self.table.append_each(self._rows):
            job.run()


class FileReplay:
    """Uploads a table of lines to a new stage as CSV files."""

    def __init__(self, lines: DataFrame, csv_format: CsvFormat):
        spark = lines.sparkSession
        # Uploaded lines end in a line feed, so an embedded carriage return is treated as data.
        csv_format = replace(csv_format, line_end="\n")
        self.stage = Stage.create(spark, new_scratch_path(spark, "stage"), csv_format)
        self._lines = lines

    def deliver_all(self) -> Stage:
        """Upload all files at once and return the stage."""
        self.stage.upload(self._lines)
        return self.stage

    def deliveries(self) -> Iterator[None]:
        """Upload the files in two batches in arrival order, yielding after each batch."""
        for lines in split_by_arrival(self._lines):
            self.stage.upload(lines)
            yield

    def feed(self, job: StreamJob) -> None:
        """Run the job after each batch uploaded by ``deliveries``."""
        for _ in self.deliveries():
            job.run()
