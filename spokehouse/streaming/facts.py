"""Monthly fact tables built incrementally from a stream of trips that arrive in numbered loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    localtimestamp,
    row_number,
    when,
)

from spokehouse.operators.facts import (
    FACT_COLUMNS,
    TOTALS_SCHEMA,
    totals_to_fact,
    aggregate_monthly_totals,
    ride_month,
    ride_total_aggregates,
    integer_avg_duration_expr,
)
from spokehouse.schemas import NUMBER, TIME, columns, concat_schemas
from spokehouse.sources.batch_table import BATCH_ID, BatchTable
from spokehouse.sources.table_tracker import TableTracker
from spokehouse.sources.tracked_table import TrackedTable
from spokehouse.streaming.job import ForeachBatchJob, MaterializedAggregateJob

_FACT_SCHEMA = concat_schemas(
    columns(load_no=NUMBER, loaded_at=TIME), TOTALS_SCHEMA, columns(avg_duration=NUMBER)
)
_LOAD_LOG_SCHEMA = columns(
    load_no=NUMBER,
    loaded_at=TIME,
    row_count=NUMBER,
    fact_rows=NUMBER,
    late_rows=NUMBER,
    max_loaded_month=TIME,
    inserted_date=TIME,
)


class FactTables:
    """An append-only fact table with one row per load and month, and its load log.

    ``clock`` is the expression for the log's ``inserted_date``. It may reference the load's
    ``loaded_at`` and defaults to the current time.
    """

    def __init__(self, spark: SparkSession, base_dir: str, clock: Column | None = None):
        self.fact = BatchTable(spark, f"{base_dir}/fact", _FACT_SCHEMA)
        self.log = BatchTable(spark, f"{base_dir}/log", _LOAD_LOG_SCHEMA)
        self._clock = localtimestamp() if clock is None else clock

    def append_fact(self, trips: DataFrame, batch_id: int) -> None:
        """Append monthly aggregates per load. Late-arriving trips add a new row for their month."""
        loaded_at = (
            col("loaded_at") if "loaded_at" in trips.columns else localtimestamp()
        )
        totals_df = trips.groupBy("load_no", ride_month()).agg(
            *ride_total_aggregates(), F.max(loaded_at).alias("loaded_at")
        )
        self.fact.write(
            totals_df.withColumn("avg_duration", integer_avg_duration_expr()), batch_id
        )

    def append_log(self, batch_id: int) -> None:
        """Log each load in a batch from its stored fact rows, which must be written first."""
        # The latest log entries carry the high-water mark, so logged fact rows need no rescan.
        last_logged_batch = max(self.log.batches(before=batch_id), default=-1)
        unlogged_batches = [
            n for n in self.fact.batches(before=batch_id + 1) if n > last_logged_batch
        ]
        latest_log_df = self.log.latest(before=batch_id).select(
            "load_no", col("max_loaded_month").alias("month")
        )
        facts_df = self.fact.scan(unlogged_batches).unionByName(
            latest_log_df, allowMissingColumns=True
        )
        # This unpartitioned window sees only one row per load and month, regardless of load size.
        prior_loads_window = Window.orderBy("load_no").rangeBetween(
            Window.unboundedPreceding, -1
        )
        is_late = col("month") < col("reached")
        log_entries_df = (
            facts_df.withColumn("reached", F.max("month").over(prior_loads_window))
            .filter(col(BATCH_ID) == batch_id)
            .groupBy("load_no")
            .agg(
                F.max("loaded_at").alias("loaded_at"),
                F.sum("number_of_rides").alias("row_count"),
                count("*").alias("fact_rows"),
                F.sum(when(is_late, col("number_of_rides")).otherwise(0)).alias(
                    "late_rows"
                ),
                F.max(greatest("month", "reached")).alias("max_loaded_month"),
            )
        )
        self.log.write(
            log_entries_df.withColumn("inserted_date", self._clock), batch_id
        )

    def fact_rows(self) -> DataFrame:
        """Read the fact table's public columns."""
        return self.fact.read().select("load_no", *FACT_COLUMNS)

    def history(self) -> DataFrame:
        """Return the logged loads with their total and late row counts, ranked newest first."""
        newest_first = desc("load_no")
        return (
            self.log.read()
            .select("load_no", "loaded_at", "row_count", "fact_rows", "late_rows")
            .withColumn("position", row_number().over(Window.orderBy(newest_first)))
            .orderBy(newest_first)
        )


class FactLoad(ForeachBatchJob):
    """Aggregates new loads from a tracked trips table into a fact table, then logs them.

    Set ``logged=False`` to skip the load log.
    """

    def __init__(
        self,
        trips: TrackedTable,
        job_dir: str,
        logged: bool = True,
        clock: Column | None = None,
    ):
        input_cols = {"loaded_at", "starttime", "duration"}.intersection(
            trips.schema.names
        )
        super().__init__(trips.stream().select("load_no", *sorted(input_cols)), job_dir)
        self.tables = FactTables(self.spark, job_dir, clock)
        self._trips = trips
        self._logged = logged

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        self.tables.append_fact(batch_df, batch_id)
        if self._logged:
            self.tables.append_log(batch_id)

    def pending(self) -> DataFrame:
        """Return the changes that the next run would process, without consuming them."""
        progress_table = self.tables.log if self._logged else self.tables.fact
        (last_load_no,) = progress_table.latest().agg(F.max("load_no")).first()
        return self._trips.changes_after(last_load_no)

    def has_pending(self) -> bool:
        """Return whether there are unprocessed changes."""
        return not self.pending().isEmpty()


class CatalogTableFactLoad:
    """Appends monthly totals for trips inserted into a catalog table after tracking starts."""

    def __init__(self, spark: SparkSession, table_name: str, job_dir: str):
        self.tracker = TableTracker(spark, table_name, f"{job_dir}/position")
        self.fact = BatchTable(
            spark,
            f"{job_dir}/fact",
            concat_schemas(columns(run_no=NUMBER), TOTALS_SCHEMA),
        )

    def run(self, run_no: int) -> None:
        """Append totals for pending trips, tagged with ``run_no``. An idle run writes nothing."""

        def append_totals(trips: DataFrame, batch_id: int) -> None:
            run_no_expr = lit(run_no).cast(NUMBER)
            self.fact.write(
                aggregate_monthly_totals(trips).withColumn("run_no", run_no_expr),
                batch_id,
            )

        self.tracker.consume(append_totals)


class FactUpsert(MaterializedAggregateJob):
    """Maintains one fact row per month with its ``last_load_no``, updated as late trips arrive."""

    def __init__(self, trips: DataFrame, job_dir: str):
        last_load_no = F.max("load_no").alias("last_load_no")
        totals_df = trips.groupBy(ride_month()).agg(
            *ride_total_aggregates(), last_load_no
        )
        super().__init__(totals_to_fact(totals_df, "last_load_no"), job_dir, ["month"])
