"""Streaming jobs that maintain tables from incoming sign-ups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from spokehouse.csv_format import CONTACT_CSV
from spokehouse.functions.emails import domain_or_label
from spokehouse.operators.keyed import get_latest_per_key
from spokehouse.operators.lines import ARRIVAL_ORDER, split_fields
from spokehouse.schemas import (
    CONTACT_COLUMNS,
    CONTACTS,
    NUMBER,
    TIME,
    columns,
    concat_schemas,
)
from spokehouse.sources.partitioning import Partitioning
from spokehouse.sources.stage import Stage, assign_line_numbers
from spokehouse.sources.upsert_table import UpsertTable
from spokehouse.streaming.job import ForeachBatchJob, MaterializedAggregateJob

_LATEST_CONTACTS_SCHEMA = concat_schemas(
    CONTACTS, columns(arrived_at=TIME, file_id=NUMBER, line_no=NUMBER)
)


class DomainCountJob(MaterializedAggregateJob):
    """Maintains sign-up counts per email domain. Values without an ``@`` have a null domain."""

    def __init__(self, contacts: DataFrame, job_dir: str):
        by_domain = contacts.groupBy(domain_or_label("email").alias("domain"))
        super().__init__(
            by_domain.agg(count("*").alias("signups")), job_dir, ["domain"]
        )


class ContactUpsertJob(ForeachBatchJob):
    """Upserts the latest record per contact ID from a stream of lines of complete sign-up files.

    Records are ordered by arrival, not processing time, so an old file never overrides a newer one.
    """

    def __init__(self, lines_df: DataFrame, job_dir: str):
        super().__init__(lines_df, job_dir)
        self._table = UpsertTable(
            self.spark,
            f"{job_dir}/contacts",
            _LATEST_CONTACTS_SCHEMA,
            keys=["id"],
            version=ARRIVAL_ORDER,
            partitioning=Partitioning.by_id_range("id"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = split_fields(batch_df, CONTACT_CSV).select(
            *_LATEST_CONTACTS_SCHEMA.names
        )
        valid_df = records_df.filter(isnotnull("id"))
        self._table.upsert(
            get_latest_per_key(valid_df, ["id"], ARRIVAL_ORDER), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per contact ID, with the record's arrival time as ``updated_at``."""
        return self._table.read().select(
            *CONTACT_COLUMNS, col("arrived_at").alias("updated_at")
        )


class StagedContactUpsertJob(ContactUpsertJob):
    """A ``ContactUpsertJob`` for staged CSV files, using modification time as arrival time."""

    def __init__(self, stage: Stage, job_dir: str):
        super().__init__(stage.watch_lines(), job_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(assign_line_numbers(batch_df), batch_id)
