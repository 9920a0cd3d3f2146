"""Parse third-party station documents, stored as JSON text in ``body`` and prone to schema drift."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    left,
    lit,
    posexplode,
    raise_error,
    try_parse_json,
    when,
)

from spokehouse.functions.json_tokens import only_members
from spokehouse.functions.objects import (
    extract_array,
    parse_json_variant,
    rewrite_json_in_python,
    extract_string,
    extract_timestamp,
    extract_integer,
)
from spokehouse.operators.summaries import monthly_summary

# All JSON keys that are read from any known station document schema.
KNOWN_MEMBERS = frozenset(
    """stationName stationId stationStation day trips startStation duration endStation
    membershipType verificationMethod userDetails userName userbirthYear""".split()
)

_TOO_LARGE_MESSAGE = (
    "A valid JSON document is too large or too deep in the members that are read: "
)


def parse_bodies(
    documents: DataFrame, members: Collection[str] = KNOWN_MEMBERS
) -> DataFrame:
    """Parse ``body`` into a variant column ``json``, null if and only if it is not valid JSON.

    Bodies that Spark's parser rejects fall back to Python, which prunes valid ones to the keys in
    ``members``. If the pruned document still exceeds Spark's limits, the job fails rather than
    dropping it. For duplicate keys, the last value is used.
    """
    # Using a generator parses the text once; filtering on a projection would parse it again.
    parsed_json = explode(F.filter(array(parse_json_variant("body")), isnotnull))
    parsed_df = documents.withColumn("json", parsed_json)

    pruned_json = rewrite_json_in_python("body", partial(only_members, names=members))
    size_error = raise_error(concat(lit(_TOO_LARGE_MESSAGE), left("body", lit(200))))
    fallback_df = documents.filter(parse_json_variant("body").isNull()).withColumn(
        "json", pruned_json
    )
    reparsed_json = when(
        isnotnull("json"), coalesce(try_parse_json("json"), size_error)
    )
    return parsed_df.union(fallback_df.withColumn("json", reparsed_json))


def is_object() -> Column:
    """Return true for rows from ``parse_bodies`` whose body is a valid JSON object."""
    return isnotnull("json") & col("body").rlike(r"\A\s*\{")


def explode_json_array(documents: DataFrame, path: str) -> DataFrame:
    """Explode the array at ``path`` in ``json`` into rows with ``position`` and ``value``.

    Documents without an array at that path produce no rows.
    """
    elements = posexplode(extract_array("json", path)).alias("position", "value")
    return documents.select("*", elements).drop("json")


def flatten_trips(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``json`` to one typed row per trip. An invalid value nulls only its own column."""
    document_columns = {
        "start_time": extract_timestamp("json", "$.day"),
        "start_station": extract_string("json", "$.stationName"),
    }
    return explode_json_array(
        documents.withColumns(document_columns), "$.trips"
    ).select(
        *extra_columns,
        "position",
        *document_columns,
        extract_integer("value", "$.duration").alias("duration"),
        extract_string("value", "$.endStation").alias("end_station"),
        extract_string("value", "$.membershipType").alias("membership_type"),
        extract_string("value", "$.userDetails.userName").alias("user_name"),
        extract_string("value", "$.userDetails.userbirthYear").alias("user_birth_year"),
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each document's JSON object flag, station, day, trip count and first rider's name."""
    return parse_bodies(documents).select(
        "doc_id",
        is_object().alias("is_object"),
        extract_string("json", "$.stationName").alias("station_name"),
        extract_timestamp("json", "$.day").alias("day"),
        array_size(extract_array("json", "$.trips")).alias("trip_count"),
        extract_string("json", "$.trips[0].userDetails.userName").alias(
            "first_user_name"
        ),
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Build the monthly trip summary after deduplicating documents by ``body``."""
    trips = flatten_trips(parse_bodies(documents.select("body").distinct()))
    return monthly_summary(trips.withColumnRenamed("start_time", "starttime"))
