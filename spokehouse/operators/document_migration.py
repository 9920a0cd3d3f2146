"""Migrate station documents from three legacy schemas to a single nested schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, transform, when

from spokehouse.functions.objects import (
    extract_array,
    build_object,
    extract_string,
    extract_timestamp,
    extract_integer,
)
from spokehouse.operators.documents import is_object, parse_bodies

# Names of the station field across schema versions, in order of precedence.
STATION_KEYS = ("stationName", "stationId", "stationStation")
CONVERTED_COLUMNS = ("station_key", "station_name", "day", "trips")


def migrate_documents(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with ``CONVERTED_COLUMNS``, or a rejection ``reason`` and ``body``.

    The reason is the first match among 'not_object', 'no_station' and 'no_trips'.
    """
    station_names = {key: extract_string("json", f"$.{key}") for key in STATION_KEYS}
    converted = parse_bodies(documents).withColumns(
        {
            "station_key": coalesce(
                *(when(v.isNotNull(), key) for key, v in station_names.items())
            ),
            "station_name": coalesce(*station_names.values()),
            "day": extract_timestamp("json", "$.day"),
            "trips": transform(extract_array("json", "$.trips"), _convert_trip),
        }
    )
    reason = (
        when(~is_object(), "not_object")
        .when(isnull("station_key"), "no_station")
        .when(isnull("trips"), "no_trips")
    )
    return converted.withColumn("reason", reason).select(
        "doc_id",
        "reason",
        *(when(isnull("reason"), col(name)).alias(name) for name in CONVERTED_COLUMNS),
        when(isnotnull("reason"), col("body")).alias("body"),
    )


def _convert_trip(element: Column) -> Column:
    def get_string(path: str) -> Column:
        return extract_string(element, f"$.{path}")

    birth_year = coalesce(
        get_string("userDetails.userbirthYear"), get_string("userbirthYear")
    )
    return build_object(
        {
            "startStation": get_string("startStation"),
            "duration": extract_integer(element, "$.duration"),
            "endStation": get_string("endStation"),
            "membershipType": get_string("membershipType"),
            "verificationMethod": get_string("verificationMethod"),
            "userDetails": {
                "userName": get_string("userDetails.userName"),
                "userbirthYear": birth_year,
            },
        }
    )
