"""Jobs that process sign-ups and their email addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, isnotnull, isnull, when

from spokehouse.csv_format import CONTACT_CSV
from spokehouse.functions import emails
from spokehouse.functions.times import TimestampLike, timestamp_ntz_literal
from spokehouse.functions.udfs import register_python_udf
from spokehouse.operators import identities, lines, sketches
from spokehouse.plans.sql_parts import CONTACT_SELECT_LIST, CONTACT_RECORDS
from spokehouse.sources.datasets import read_table
from spokehouse.sources.stage import Stage, uploaded_file_id
from spokehouse.streaming.contacts import DomainCountJob, ContactUpsertJob
from spokehouse.streaming.ingest import IngestLedger, LandingIngest, summarize_backlog
from spokehouse.streaming.replay import FileReplay, LoadReplay
from spokehouse.workspace import create_scratch_database, new_scratch_path

_DOMAIN = "CASE WHEN contains(email, '@') THEN regexp_replace(email, '^[^@]*@', '') END"
_DOMAIN_OR_LABEL = f"if(coalesce(email, '') = '', 'not valid email', {_DOMAIN})"


def contacts_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sign-ups with a null email."""
    return read_table(spark, data_dir, "contacts").filter(isnull("email"))


CONTACTS_MISSING_EMAIL_SQL = "SELECT * FROM contacts WHERE email IS NULL"


def contacts_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sign-ups with a non-null email, including empty strings."""
    return read_table(spark, data_dir, "contacts").filter(isnotnull("email"))


CONTACTS_WITH_EMAIL_SQL = "SELECT * FROM contacts WHERE email IS NOT NULL"


def email_domain_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain of every non-null email, flagging malformed emails as failed.

    The domain function raises an error on strings without an '@'. Emails are validated first, so
    that one malformed address does not fail the job.
    """
    emails.register_domain_function(spark, lenient=False)
    return _extract_domains(
        contacts_with_email(spark, data_dir), accepted=emails.has_domain("email")
    )


EMAIL_DOMAIN_STRICT_SQL = f"""
    SELECT email, {_DOMAIN} AS domain, domain IS NULL AS failed
    FROM contacts WHERE email IS NOT NULL"""


def email_domain_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email domain of every sign-up, labelling null and empty emails as not valid.

    Any other string without an '@' is still malformed, and is flagged as failed.
    """
    emails.register_domain_function(spark, lenient=True)
    accepted = emails.is_missing("email") | emails.has_domain("email")
    return _extract_domains(read_table(spark, data_dir, "contacts"), accepted)


EMAIL_DOMAIN_LENIENT_SQL = f"""
    SELECT email, {_DOMAIN_OR_LABEL} AS domain, domain IS NULL AS failed FROM contacts"""


def python_scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a registered Python UDF to the emails, replace its definition, and apply it again.

    Returns row counts per version and output value. The second version also accepts missing emails.
    """
    contacts = read_table(spark, data_dir, "contacts")

    def extract_domain_strict(email: str) -> str:
        _, domain = email.split("@", maxsplit=1)
        return domain

    def extract_domain_lenient(
        email: str | None, label: str = emails.INVALID_EMAIL
    ) -> str:
        return extract_domain_strict(email) if email else label

    def apply_udf(version: int, handler, accepted: Column) -> DataFrame:
        register_python_udf(
            spark, "python_domain", {"email": "string"}, "string", handler
        )
        return spark.sql(
            "SELECT {version} AS version, python_domain(email) AS result FROM {accepted}",
            version=version,
            accepted=contacts.filter(accepted),
        )

    has_domain = emails.has_domain("email")
    results = apply_udf(1, extract_domain_strict, has_domain).union(
        apply_udf(2, extract_domain_lenient, emails.is_missing("email") | has_domain)
    )
    return results.groupBy("version", "result").agg(count("*").alias("row_count"))


PYTHON_SCALAR_UDF_SQL = f"""
    SELECT version, result, count(*) AS row_count
    FROM (SELECT 1 AS version, {_DOMAIN} AS result FROM contacts
          UNION ALL SELECT 2, {_DOMAIN_OR_LABEL} FROM contacts)
    WHERE result IS NOT NULL GROUP BY ALL"""


def approx_frequent_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter email domains, those with at least one percent of sign-ups.

    Counts are approximate, and domains slightly below the threshold may appear as false positives.
    """
    return sketches.estimate_frequent_domains(read_table(spark, data_dir, "contacts"))


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sign-up ids that are linked by shared emails, directly or transitively.

    Matching ignores padding and ASCII case, and invalid addresses create no links. A very large
    ``group_size`` usually indicates a shared placeholder address.
    """
    return identities.resolve_identity_groups(read_table(spark, data_dir, "contacts"))


def contacts_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming sign-up file to the landing table exactly once, across a restart.

    Each file's first line is its header. All values remain strings, so that ids such as '007' keep
    their leading zeros.
    """
    replay = FileReplay(read_table(spark, data_dir, "contact_lines"), CONTACT_CSV)
    ingest = _create_landing_ingest(replay.stage)
    replay.feed(ingest)
    return spark.table(ingest.table_name)


CONTACTS_STREAM_INGEST_SQL = f"SELECT {CONTACT_SELECT_LIST} FROM {CONTACT_RECORDS}"


def ingest_backlog(
    spark: SparkSession, data_dir: str, stop: TimestampLike = "2024-04-01"
) -> DataFrame:
    """Report the count and total size of loaded and pending files when ingestion halts at ``stop``.

    Always returns one row for each of the two statuses. The oldest pending arrival time indicates
    the ingestion lag.
    """
    raw_lines = read_table(spark, data_dir, "contact_lines")
    stage = FileReplay(raw_lines, CONTACT_CSV).stage
    ledger = IngestLedger(stage, _create_landing_ingest(stage))
    before_stop, after_stop = lines.split_by_arrival(
        raw_lines, timestamp_ntz_literal(stop)
    )
    stage.upload(before_stop)
    ledger.run()
    stage.upload(after_stop)
    files = ledger.files().withColumn("file_id", uploaded_file_id())
    return summarize_backlog(
        files.join(lines.get_file_arrival_times(raw_lines), "file_id"), "arrival"
    )


INGEST_BACKLOG_SQL = """
    SELECT status, count(file_id) AS file_count,
           CAST(coalesce(sum(size), 0) AS BIGINT) AS size_bytes,
           min(arrival) AS oldest_arrival
    FROM (VALUES ('loaded'), ('pending')) states (status)
    LEFT JOIN (SELECT file_id, sum(strlen(line) + 1) AS size, max(arrived_at) AS arrival,
                      if(arrival < '2024-04-01', 'loaded', 'pending') AS status
               FROM contact_lines GROUP BY file_id) USING (status)
    GROUP BY status"""


def stream_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of sign-ups per email domain as files arrive.

    Missing emails are counted under 'not valid email', and strings without an '@' under null.
    """
    replay = FileReplay(read_table(spark, data_dir, "contact_lines"), CONTACT_CSV)
    job = DomainCountJob(replay.stage.watch(), new_scratch_path(spark, "domains"))
    replay.feed(job)
    return job.read()


STREAM_EMAIL_DOMAINS_SQL = f"""
    SELECT {_DOMAIN_OR_LABEL} AS domain, count(*) AS signups FROM {CONTACT_RECORDS} GROUP BY ALL"""


def stream_contacts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming sign-up files into a table with the latest record for each contact id.

    A newer record overwrites every column, even with nulls. Records with a null id are dropped.
    """
    raw_lines = read_table(spark, data_dir, "contact_lines")
    lines_with_arrival = lines.with_file_aggregate(
        raw_lines, F.max("arrived_at").alias("arrival")
    )
    replay = LoadReplay.in_halves(lines_with_arrival, by=col("arrival"))
    job = ContactUpsertJob(
        replay.table.stream(), new_scratch_path(spark, "latest-contacts")
    )
    replay.feed(job)
    return job.read()


STREAM_CONTACTS_UPSERT_SQL = f"""
    SELECT {CONTACT_SELECT_LIST}, arrived_at AS updated_at FROM {CONTACT_RECORDS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1"""


def _extract_domains(contacts: DataFrame, accepted: Column) -> DataFrame:
    """Apply the domain function to rows matching ``accepted``, and flag the rest as failed."""
    domain = when(accepted, call_function(emails.DOMAIN_FUNCTION, "email"))
    return contacts.select("email", domain.alias("domain"), (~accepted).alias("failed"))


def _create_landing_ingest(stage: Stage) -> LandingIngest:
    table = f"{create_scratch_database(stage.spark, 'landing')}.contacts"
    return LandingIngest(stage, new_scratch_path(stage.spark, "landing"), table)
