"""Identity resolution for sign-up ids that share email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from spokehouse.functions.emails import normalise_email
from spokehouse.operators.components import connected_components
from spokehouse.operators.keyed import null_safe_join


def resolve_identity_groups(contacts: DataFrame) -> DataFrame:
    """Return each id's ``group_id`` (the minimum id in its connected component) and group size.

    Each id is linked only to the minimum id for each of its addresses, so a placeholder address
    shared by n ids produces n edges rather than n squared.
    """
    valid_contacts = contacts.filter(isnotnull("id"))
    addresses = valid_contacts.select(
        "id", normalise_email("email").alias("address")
    ).dropna()
    min_ids = addresses.groupBy("address").agg(F.min("id").alias("low"))
    edges = null_safe_join(addresses, min_ids, ["address"]).select(
        col("id").alias("high"), "low"
    )

    components = connected_components(edges).toDF("id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    group_assignments = (
        valid_contacts.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("group_id", coalesce("group_id", "id"))
    )
    return null_safe_join(group_assignments, group_sizes, ["group_id"], "left").select(
        "id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
