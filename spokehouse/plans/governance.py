"""Jobs that mask personal data and audit access to it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokehouse.operators import riders, roles
from spokehouse.operators.document_masking import mask_member
from spokehouse.operators.masking import (
    PERSONAL_DATA,
    PERSONAL_DATA_TAG,
    TableMasks,
    build_personal_data_masks,
)
from spokehouse.plans.sql_parts import MONTH, PRIVILEGED_ROLES
from spokehouse.schemas import CONTACT_COLUMNS, CONTACTS, TABLES, TEXT, TRIPS
from spokehouse.sources.datasets import register_table, read_table
from spokehouse.sources.masked_tables import (
    audit_columns,
    load_masks,
    publish_masked_view,
    read_as_role,
    save_masks,
    set_tag_policy,
)
from spokehouse.streaming.job import ParquetAppendJob
from spokehouse.streaming.replay import LoadReplay
from spokehouse.workspace import create_scratch_database, new_scratch_path

PERSONAL_TRIP_COLUMNS = ("user_birth_date", "gender")

_MASKED_TRIPS = (
    "(SELECT * REPLACE ('****' AS user_birth_date, '****' AS gender) FROM trips)"
)
_ROLE_CHAINS = """
    WITH RECURSIVE chains (account_id, holder_role, held_role, distance)
    USING KEY (account_id, holder_role, held_role) AS (
        SELECT DISTINCT account_id, grantee_role, role_name, 1
        FROM role_grants WHERE grantee_role <> role_name
        UNION ALL
        SELECT DISTINCT c.account_id, c.holder_role, g.role_name, c.distance + 1
        FROM chains c
        JOIN role_grants g ON g.account_id = c.account_id AND g.grantee_role = c.held_role
        ANTI JOIN recurring.chains known
            ON known.account_id = c.account_id AND known.holder_role = c.holder_role
               AND known.held_role = g.role_name
        WHERE g.role_name <> c.holder_role)"""


def _mask_by_tag_sql(table: str) -> str:
    mask_exprs = ", ".join(
        f"if('{field.name}' IN (FROM tagged), '****', {field.name}) AS {field.name}"
        for field in TABLES[table]
        if field.dataType == TEXT
    )
    return f"""
        WITH tagged AS (SELECT lower(column_name) FROM column_tags
                        WHERE lower(table_name) = '{table}' AND lower(tag_name) = 'security_level')
        SELECT * REPLACE ({mask_exprs}) FROM {table}"""


def _build_trip_masks() -> TableMasks:
    masks = TableMasks(TRIPS)
    for column in PERSONAL_TRIP_COLUMNS:
        masks.set_policy(column, PERSONAL_DATA)
    return masks


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips as two roles with a masking policy on the personal columns, then without it.

    Returns the union of the three reads, each labelled with its role and whether the policy was
    set. The stored trips are not modified.
    """
    table = register_table(
        spark, data_dir, "trips", create_scratch_database(spark, "masked")
    )

    def read_with_labels(role: str, policy_set: bool) -> DataFrame:
        labels = lit(role).alias("reader_role"), lit(policy_set).alias("policy_set")
        return read_as_role(spark, table, role).select(*labels, "*")

    masks = _build_trip_masks()
    save_masks(spark, table, masks)
    with_policy_df = read_with_labels("SYSADMIN", True).union(
        read_with_labels("DEVELOPER", True)
    )
    for column in PERSONAL_TRIP_COLUMNS:
        masks.unset_policy(column)
    save_masks(spark, table, masks)
    return with_policy_df.union(read_with_labels("DEVELOPER", False))


MASK_COLUMNS_SQL = f"""
    SELECT 'SYSADMIN' AS reader_role, true AS policy_set, * FROM trips
    UNION ALL SELECT 'DEVELOPER', true, * FROM {_MASKED_TRIPS}
    UNION ALL SELECT 'DEVELOPER', false, * FROM trips"""


def mask_by_tag(
    spark: SparkSession, data_dir: str, role: str = "DEVELOPER"
) -> DataFrame:
    """Read trips as a role sees them when every column tagged as personal is masked.

    The tags come from the ``column_tags`` table, so protecting another column takes no change of
    code.
    """
    masks = build_personal_data_masks(
        TRIPS, read_table(spark, data_dir, "column_tags"), "trips"
    )
    return masks.seen_by(role, read_table(spark, data_dir, "trips"))


MASK_BY_TAG_SQL = _mask_by_tag_sql("trips")


def masked_contacts_view(
    spark: SparkSession, data_dir: str, role: str = "DEVELOPER"
) -> DataFrame:
    """Publish and read a role-specific view of contacts with tagged columns masked."""
    database = create_scratch_database(spark, "masked")
    table = register_table(spark, data_dir, "contacts", database)
    masks = build_personal_data_masks(
        CONTACTS, read_table(spark, data_dir, "column_tags"), "contacts"
    )
    save_masks(spark, table, masks)
    return publish_masked_view(spark, table, role, f"{database}.masked_contacts")


MASKED_CONTACTS_VIEW_SQL = _mask_by_tag_sql("contacts")


def tag_policy_rollout(
    spark: SparkSession, data_dir: str, role: str = "DEVELOPER"
) -> DataFrame:
    """Roll out a tag-based masking policy to two tables, auditing a role's access after each step.

    The four steps are: tag the personal columns, set the policy on the tag, untag the trips
    columns, and unset the policy. Returns one row per step for every string column in both tables.
    """
    database = create_scratch_database(spark, "rollout")
    tags_df = read_table(spark, data_dir, "column_tags")
    tables = {
        name: register_table(spark, data_dir, name, database)
        for name in ("trips", "contacts")
    }

    def audit_tables(step_no: int) -> list[DataFrame]:
        step_col = lit(step_no).alias("step_no")
        return [
            audit_columns(spark, table, role).select(
                step_col, lit(name).alias("table_name"), "*"
            )
            for name, table in tables.items()
        ]

    for name, table in tables.items():
        masks = load_masks(spark, table)
        masks.import_tag(tags_df, name, PERSONAL_DATA_TAG)
        save_masks(spark, table, masks)
    audit_dfs = audit_tables(1)

    set_tag_policy(spark, database, PERSONAL_DATA_TAG, PERSONAL_DATA)
    audit_dfs += audit_tables(2)

    masks = load_masks(spark, tables["trips"])
    for column in TRIPS.names:
        masks.unset_tag(column, PERSONAL_DATA_TAG)
    save_masks(spark, tables["trips"], masks)
    audit_dfs += audit_tables(3)

    set_tag_policy(spark, database, PERSONAL_DATA_TAG, None)
    return reduce(DataFrame.union, audit_dfs + audit_tables(4))


_TEXT_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS all_rows,
               count(*) FILTER ({field.name} = '****') AS starred,
               count(DISTINCT {field.name}) AS stored_values
        FROM {table}"""
    for table in ("trips", "contacts")
    for field in TABLES[table]
    if field.dataType == TEXT
)
TAG_POLICY_ROLLOUT_SQL = f"""
    WITH tagged AS (
        SELECT DISTINCT lower(table_name) AS table_name, lower(column_name) AS column_name, 1 AS tag
        FROM column_tags WHERE lower(tag_name) = 'security_level')
    SELECT step_no, table_name, column_name,
           tag IS NOT NULL
               AND (step_no = 2 OR step_no = 3 AND table_name = 'contacts') AS protected,
           if(protected, all_rows, starred) AS masked_rows,
           if(protected, least(all_rows, 1), stored_values) AS distinct_values
    FROM ({_TEXT_COLUMN_COUNTS}) LEFT JOIN tagged USING (table_name, column_name),
         (VALUES (1), (2), (3), (4)) steps (step_no)"""


def masked_rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rider report as two roles, masking before aggregation so totals do not leak values.

    The analyst sees each month by gender. The developer sees one masked row per month.
    """
    trips_df = read_table(spark, data_dir, "trips")
    masks = _build_trip_masks()

    def build_report(role: str) -> DataFrame:
        summary_df = riders.aggregate_rider_demographics(masks.seen_by(role, trips_df))
        return summary_df.select(lit(role).alias("reader_role"), "*")

    return reduce(DataFrame.union, map(build_report, ("ANALYST", "DEVELOPER")))


MASKED_RIDER_SUMMARY_SQL = f"""
    SELECT reader_role, {MONTH} AS ride_month, gender, count(*) AS number_of_trips,
           count(DISTINCT user_birth_date) AS birth_date_cnt
    FROM (SELECT 'ANALYST' AS reader_role, * FROM trips
          UNION ALL SELECT 'DEVELOPER', * FROM {_MASKED_TRIPS})
    GROUP BY ALL"""


def mask_documents(
    spark: SparkSession, data_dir: str, role: str = "DEVELOPER"
) -> DataFrame:
    """Mask birth dates in the raw documents unless the role is authorized to see them.

    The field is matched at any nesting depth, and ``masked_values`` counts the masked occurrences.
    Documents that are not valid JSON are withheld.
    """
    documents_df = read_table(spark, data_dir, "station_docs")
    return mask_member(documents_df, "userbirthYear", PERSONAL_DATA, role)


def stream_masked_export(
    spark: SparkSession, data_dir: str, role: str = "DEVELOPER"
) -> DataFrame:
    """Stream incoming contacts to a Parquet export, masking tagged columns before writing.

    Unlike with masking on read, the files can be shared with the role because they never contain
    the unmasked values.
    """
    masks = build_personal_data_masks(
        CONTACTS, read_table(spark, data_dir, "column_tags"), "contacts"
    )
    replay = LoadReplay.in_halves(
        read_table(spark, data_dir, "contacts"), by=F.hash("id")
    )
    stream_df = replay.table.stream().select(*CONTACT_COLUMNS)
    job = ParquetAppendJob(
        masks.seen_by(role, stream_df), new_scratch_path(spark, "masked-export")
    )
    replay.feed(job)
    return job.read()


STREAM_MASKED_EXPORT_SQL = _mask_by_tag_sql("contacts")


def users_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users that have an RSA public key."""
    return read_table(spark, data_dir, "account_users").filter("has_rsa_public_key")


USERS_WITH_KEY_SQL = "SELECT * FROM account_users WHERE has_rsa_public_key"


def password_only_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users with neither an RSA public key nor MFA, treating null flags as false."""
    has_key_or_mfa = col("has_rsa_public_key") | col("has_mfa")
    return read_table(spark, data_dir, "account_users").filter(
        ~has_key_or_mfa.eqNullSafe(True)
    )


PASSWORD_ONLY_USERS_SQL = """
    SELECT * FROM account_users WHERE has_rsa_public_key IS NOT TRUE AND has_mfa IS NOT TRUE"""


def grant_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each grant with whether personal data is visible or masked when its role is active."""
    visibility = PERSONAL_DATA.apply(lit("visible"), col("role_name"))
    return read_table(spark, data_dir, "role_grants").withColumn(
        "personal_values", visibility
    )


GRANT_VISIBILITY_SQL = f"""
    SELECT *, if(role_name IN {PRIVILEGED_ROLES}, 'visible', '****') AS personal_values
    FROM role_grants"""


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of role grants: each role's direct and inherited roles.

    ``distance`` is the length of the shortest grant path. Paths stay within an account, and
    self-references are excluded.
    """
    return roles.role_closure(read_table(spark, data_dir, "role_grants"))


ROLE_CLOSURE_SQL = f"{_ROLE_CHAINS} SELECT * FROM chains"


def circular_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grants that form a cycle in the role hierarchy, so stale ones can be revoked."""
    return roles.find_circular_grants(read_table(spark, data_dir, "role_grants"))


CIRCULAR_GRANTS_SQL = f"""{_ROLE_CHAINS}
    SELECT DISTINCT g.account_id, role_name, grantee_role,
           coalesce(distance, 0) + 1 AS circle_length
    FROM role_grants g LEFT JOIN chains c
        ON c.account_id = g.account_id AND holder_role = role_name AND held_role = grantee_role
    WHERE distance IS NOT NULL OR role_name = grantee_role"""


def unmasked_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who can assume a role with unmasked access, through direct or inherited grants.

    Masking policies only check the active role, so these users can see personal data by switching
    roles. Returns one row per user, including their MFA status.
    """
    users_df = read_table(spark, data_dir, "account_users")
    grants_df = read_table(spark, data_dir, "role_grants")
    return roles.audit_role_access(users_df, grants_df, PERSONAL_DATA.allowed_roles)


UNMASKED_ACCESS_AUDIT_SQL = f"""{_ROLE_CHAINS},
    assumable AS (
        SELECT account_id, grantee_user_id AS user_id, role_name, 1 AS distance FROM role_grants
        UNION ALL
        SELECT g.account_id, g.grantee_user_id, c.held_role, c.distance + 1
        FROM role_grants g
        JOIN chains c ON c.account_id = g.account_id AND c.holder_role = g.role_name)
    SELECT user_id, account_id, has_mfa, min(distance) IS NOT NULL AS can_unmask,
           min(distance) AS grant_distance
    FROM account_users
    LEFT JOIN (FROM assumable WHERE role_name IN {PRIVILEGED_ROLES}) USING (account_id, user_id)
    GROUP BY ALL"""
