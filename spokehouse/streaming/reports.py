"""Restartable entry point that loads staged trip files and publishes the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.csv_format import TRIP_CSV, CsvFormat
from spokehouse.folders import FileInfo
from spokehouse.schemas import NUMBER
from spokehouse.sources.stage import Stage
from spokehouse.sources.views import publish_monthly_summary
from spokehouse.streaming.facts import FactTables
from spokehouse.streaming.ingest import BulkLoad


def load_and_report(
    spark: SparkSession,
    stage_path: str,
    output_path: str,
    database: str,
    csv_format: CsvFormat = TRIP_CSV,
) -> DataFrame:
    """Load a stage's new trip files, update the reports, and return the monthly summary.

    Registers the tables ``trips``, ``trip_files`` (load status per file), ``fact_rides`` and
    ``log_fact_rides``, all stored under ``output_path``, and the view ``trips_summary`` in
    ``database``. Call it whenever files may have arrived, and rerun it after any failure.
    """
    job = TripReportJob(Stage(spark, stage_path, csv_format), output_path, database)
    job.run()
    return publish_monthly_summary(spark, job.table_name, f"{database}.trips_summary")


class TripReportJob(BulkLoad):
    """Bulk loads trips and updates the fact table and the load log with each batch."""

    def __init__(self, stage: Stage, base_path: str, database: str):
        super().__init__(stage, base_path, f"{database}.trips")
        self.facts = FactTables(self.spark, base_path)
        self.outcomes.publish(f"{database}.trip_files")
        self.facts.fact.publish(f"{database}.fact_rides")
        self.facts.log.publish(f"{database}.log_fact_rides")

    def load(self, files: Sequence[FileInfo], batch_id: int) -> DataFrame:
        trips = super().load(files, batch_id)
        if not trips.isEmpty():
            load_no = lit(batch_id + 1).cast(NUMBER)
            self.facts.append_fact(trips.withColumn("load_no", load_no), batch_id)
            self.facts.append_log(batch_id)
        return trips
