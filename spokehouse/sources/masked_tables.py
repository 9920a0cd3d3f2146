"""Masking rules stored in table properties, with shared tag policies in database properties."""

import json
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, count_if, posexplode

from spokehouse.functions.columns import exactly, quote_identifier, quote_string_literal
from spokehouse.literals import create_literal_df
from spokehouse.operators.masking import MaskingPolicy, TableMasks
from spokehouse.schemas import TEXT
from spokehouse.sources import catalog

_MASKS_PROPERTY = "spokehouse.masks"


def load_tag_policies(spark: SparkSession, database: str) -> dict[str, MaskingPolicy]:
    """Load the database-wide masking policy for each tag."""
    raw_policies = json.loads(
        catalog.get_database_property(spark, database, _MASKS_PROPERTY) or "{}"
    )
    return {
        tag: MaskingPolicy(tuple(roles), mask)
        for tag, (roles, mask) in raw_policies.items()
    }


def set_tag_policy(
    spark: SparkSession, database: str, tag: str, policy: MaskingPolicy | None
) -> None:
    """Set the masking policy for a tag, or unset it if ``policy`` is None.

    The policy covers all current and future columns with that tag in the database. This is a single
    update to the database's properties; no table is modified.
    """
    policies = load_tag_policies(spark, database) | {tag.lower(): policy}
    active_policies = {
        name: astuple(tag_policy) for name, tag_policy in policies.items() if tag_policy
    }
    catalog.set_database_property(
        spark, database, _MASKS_PROPERTY, json.dumps(active_policies)
    )


def load_masks(spark: SparkSession, table: str) -> TableMasks:
    """Load a table's saved masking rules together with its database's current tag policies."""
    schema = spark.table(table).schema
    masks_json = catalog.get_property(spark, table, _MASKS_PROPERTY)
    tag_policies = load_tag_policies(spark, spark.catalog.getTable(table).database)
    return (
        TableMasks.from_json(schema, masks_json, tag_policies)
        if masks_json
        else TableMasks(schema, tag_policies)
    )


def save_masks(spark: SparkSession, table: str, masks: TableMasks) -> None:
    """Save masking rules as a table property for subsequent ``read_as_role`` calls."""
    catalog.set_property(spark, table, _MASKS_PROPERTY, masks.to_json())


def read_as_role(spark: SparkSession, table: str, role: str) -> DataFrame:
    """Read a table with its saved masking rules applied for the given role."""
    return load_masks(spark, table).seen_by(role, spark.table(table))


def audit_columns(spark: SparkSession, table: str, role: str) -> DataFrame:
    """Report whether each string column is ``protected``, with value counts as seen by ``role``.

    ``masked_rows`` counts values equal to the default mask, and ``distinct_values`` counts distinct
    non-null values.
    """
    masks = load_masks(spark, table)
    df = spark.table(table)
    string_cols = [field.name for field in df.schema if field.dataType == TEXT]
    exploded_values = posexplode(array(*map(exactly, string_cols))).alias(
        "place", "value"
    )
    column_info = [
        (n, name.lower(), bool(masks.policies_on(name)))
        for n, name in enumerate(string_cols)
    ]
    counts_df = (
        masks.seen_by(role, df)
        .select(exploded_values)
        .groupBy("place")
        .agg(
            count_if(col("value") == MaskingPolicy.mask).alias("masked_rows"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    columns_df = create_literal_df(
        spark, column_info, "place int, column_name string, protected boolean"
    )
    return columns_df.join(counts_df, "place", "left").fillna(0).drop("place")


def publish_masked_view(
    spark: SparkSession, table: str, role: str, view: str
) -> DataFrame:
    """Create or replace a view equivalent to ``read_as_role``, for SQL users.

    The view selects columns explicitly, so columns added to the table later are not exposed.
    Republish it when the masking rules change.
    """
    masks, select_exprs = load_masks(spark, table), []
    for name in spark.table(table).columns:
        mask_values = [
            policy.mask for policy in masks.policies_on(name) if not policy.allows(role)
        ]
        select_exprs.append(
            f"{quote_string_literal(mask_values[-1])} AS {quote_identifier(name)}"
            if mask_values
            else quote_identifier(name)
        )
    return catalog.create_view(
        spark, view, f"SELECT {', '.join(select_exprs)} FROM {table}"
    )
