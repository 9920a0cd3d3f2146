"""Resolve role inheritance through transitive grants. Role names are scoped to an account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    isnotnull,
    lit,
    substr,
    substring_index,
    when,
)

from spokehouse.operators.paths import (
    compute_all_pairs_distances,
    compute_distances_to_targets,
    find_shortest_cycles,
)
from spokehouse.schemas import NUMBER
from spokehouse.workspace import materialize


def role_closure(grants: DataFrame) -> DataFrame:
    """Return the transitive closure of role grants, with shortest path lengths as ``distance``."""
    return compute_all_pairs_distances(_grants_to_edges(grants)).select(
        _extract_account_id("source"),
        _extract_role("source").alias("holder_role"),
        _extract_role("target").alias("held_role"),
        col("length").cast("int").alias("distance"),
    )


def find_circular_grants(grants: DataFrame) -> DataFrame:
    """Return each grant that is part of a cycle, with the length of its shortest cycle."""
    return find_shortest_cycles(_grants_to_edges(grants).distinct()).select(
        _extract_account_id("source"),
        _extract_role("target").alias("role_name"),
        _extract_role("source").alias("grantee_role"),
        col("circle_length").cast("int"),
    )


def compute_distance_to_roles(
    grants: DataFrame, target_roles: Sequence[str]
) -> DataFrame:
    """Return the distance to the nearest target role for each non-target role that inherits one.

    Unlike the full transitive closure, the state size is linear in the number of grants.
    """
    non_target_grants = grants.filter(~col("grantee_role").isin(*target_roles))
    is_target_role = col("role_name").isin(*target_roles)
    seed_distances = (
        _grants_to_edges(non_target_grants.filter(is_target_role))
        .drop("target")
        .distinct()
    )
    edges = materialize(
        _grants_to_edges(non_target_grants.filter(~is_target_role)).distinct(),
        "role-links",
    )
    return compute_distances_to_targets(edges, seed_distances).select(
        _extract_account_id("source"),
        _extract_role("source").alias("role_name"),
        col("length").cast("int").alias("distance"),
    )


def audit_role_access(
    users: DataFrame, grants: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Report whether each user can assume one of ``roles``, and the shortest grant distance."""
    user_grants = grants.filter(isnotnull("grantee_user_id")).select(
        "account_id", col("grantee_user_id").alias("user_id"), "role_name"
    )
    role_distance = when(col("role_name").isin(*roles), 0).otherwise(col("distance"))
    user_distances = (
        user_grants.join(
            compute_distance_to_roles(grants, roles),
            ["account_id", "role_name"],
            "left",
        )
        .groupBy("account_id", "user_id")
        .agg((F.min(role_distance) + 1).alias("grant_distance"))
    )
    return users.join(user_distances, ["account_id", "user_id"], "left").select(
        "user_id",
        "account_id",
        "has_mfa",
        isnotnull("grant_distance").alias("can_unmask"),
        "grant_distance",
    )


def _grants_to_edges(grants: DataFrame) -> DataFrame:
    """Build edges from grantee roles to granted roles. Node IDs are ``<account>:<role>``."""
    endpoints = (
        concat("account_id", lit(":"), role_col)
        for role_col in ("grantee_role", "role_name")
    )
    return (
        grants.select(*endpoints, lit(1).cast(NUMBER))
        .toDF("source", "target", "length")
        .dropna()
    )


def _extract_account_id(node_col: str) -> Column:
    return substring_index(node_col, ":", 1).cast(NUMBER).alias("account_id")


def _extract_role(node_col: str) -> Column:
    return substr(node_col, instr(node_col, ":") + 1)
