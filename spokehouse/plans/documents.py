"""Jobs that build, store and read JSON documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from spokehouse.functions.objects import (
    Shape,
    build_object,
    to_json_string,
    extract_string,
)
from spokehouse.functions.times import TimestampLike
from spokehouse.operators import documents, nesting
from spokehouse.operators.document_migration import CONVERTED_COLUMNS, migrate_documents
from spokehouse.operators.document_paths import profile_json_paths
from spokehouse.plans import selections
from spokehouse.plans.sql_parts import DAY, SUMMARY_MEASURES, parse_integer_sql
from spokehouse.sources import catalog, json_files
from spokehouse.sources.datasets import read_table
from spokehouse.workspace import materialize, create_scratch_database, new_scratch_path

_log = logging.getLogger(__name__)

_FLAT_TRIP = f"""
    {DAY} AS start_time, start_station_id AS start_station, duration, end_station_id AS end_station,
    membership_type, user_name, user_birth_date AS user_birth_year"""
_TRIP_WITHOUT_NAME = """{
    'duration': duration, 'endStation': end_station_id, 'userbirthYear': user_birth_date,
    'membershipType': membership_type, 'verificationMethod': verification_method}"""
_TRIP_ORDER = """
    ORDER BY duration NULLS FIRST, end_station_id NULLS FIRST, user_birth_date NULLS FIRST,
             membership_type NULLS FIRST, verification_method NULLS FIRST"""
_PARSED = "(SELECT doc_id, TRY_CAST(body AS JSON) AS doc FROM station_docs)"
_DOCUMENT_DAY = r"""
    CASE WHEN regexp_full_match(doc ->> '$.day', '\d{4}-\d\d-\d\d([ T][\d:.]+)?')
         THEN TRY_CAST(doc ->> '$.day' AS TIMESTAMP) END"""
_ELEMENTS = f"""(
    SELECT doc_id, {_DOCUMENT_DAY} AS start_time, doc ->> '$.stationName' AS start_station,
           CAST(generate_subscripts(json_extract(doc, '$.trips[*]'), 1) - 1 AS INTEGER) AS position,
           unnest(json_extract(doc, '$.trips[*]')) AS trip
    FROM {_PARSED})"""


def _json_strip_nulls_sql(value: str) -> str:
    return f"CAST(json_merge_patch('{{}}', to_json({value})) AS VARCHAR)"


def trip_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each trip as a flat JSON object without the rider's name."""
    trip_json = to_json_string(build_object(nesting.TRIP_WITHOUT_NAME))
    return read_table(spark, data_dir, "trips").select(
        "trip_id", trip_json.alias("json")
    )


TRIP_OBJECTS_SQL = (
    f"SELECT trip_id, {_json_strip_nulls_sql(_TRIP_WITHOUT_NAME)} AS json FROM trips"
)


def trip_objects_with_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each trip as a JSON object with nested rider details."""
    trip_json = to_json_string(build_object(nesting.TRIP_WITH_RIDER))
    return read_table(spark, data_dir, "trips").select(
        "trip_id", trip_json.alias("json")
    )


_TRIP_WITH_RIDER = """{
    'startStation': start_station_id, 'duration': duration, 'endStation': end_station_id,
    'membershipType': membership_type,
    'userDetails': {'userName': user_name, 'userbirthYear': user_birth_date}}"""
TRIP_OBJECTS_WITH_RIDER_SQL = f"""
    SELECT trip_id, {_json_strip_nulls_sql(_TRIP_WITH_RIDER)} AS json FROM trips"""


def trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per trip, including the ride types for its station and day.

    Each row has the serialized document in ``json``, alongside its source columns.
    """
    return nesting.build_trip_documents(read_table(spark, data_dir, "trips"))


_TRIP_DOCUMENT = """{
    'StartStationId': start_station_id, 'day': strftime(day, '%Y-%m-%d %H:%M:%S.%f'),
    'rideType': ride_types,
    'tripDetails': {'endStationId': end_station_id, 'duration': duration}}"""
TRIP_DOCUMENTS_SQL = f"""
    SELECT *, {_json_strip_nulls_sql(_TRIP_DOCUMENT)} AS json
    FROM (SELECT trip_id, start_station_id, {DAY} AS day,
                 list_sort(list_distinct(list(ride_type) OVER same_day)) AS ride_types,
                 end_station_id, duration
          FROM trips WINDOW same_day AS (PARTITION BY start_station_id, {DAY}))"""


def nest_documents(
    spark: SparkSession,
    data_dir: str,
    station_key: str = "stationId",
    shape: Shape = nesting.TRIP_WITHOUT_NAME,
) -> DataFrame:
    """Write one JSON document of trips per station and day, and return the nested rows.

    Trips are sorted by their fields to make the output deterministic. Trips with a null station
    or day are also written, so none are dropped.
    """
    nested_df = nesting.nest_by_station_day(read_table(spark, data_dir, "trips"), shape)
    nested_df = materialize(nested_df, "nested-trips")
    output_path = new_scratch_path(spark, "documents")
    json_files.write_documents(
        nesting.to_documents(nested_df, station_key), output_path
    )
    return nested_df


NEST_DOCUMENTS_SQL = f"""
    SELECT start_station_id, {DAY} AS day, count(*) AS trip_count,
           list({_TRIP_WITHOUT_NAME} {_TRIP_ORDER}) AS trips
    FROM trips GROUP BY ALL"""


def paged_documents(
    spark: SparkSession, data_dir: str, page_size: int = 25
) -> DataFrame:
    """Nest and paginate trips by station and day, for consumers with a document size limit."""
    trips_df = read_table(spark, data_dir, "trips")
    return nesting.nest_with_pagination(trips_df, nesting.TRIP_WITH_ORIGIN, page_size)


PAGED_DOCUMENTS_SQL = f"""
    SELECT start_station_id, day, (place - 1) // 25 AS page, count(*) AS trip_count,
           list(struct_concat({{'startStation': start_station_id}}, {_TRIP_WITHOUT_NAME})
                ORDER BY place) AS trips
    FROM (SELECT *, {DAY} AS day,
                 row_number() OVER (PARTITION BY start_station_id, {DAY} {_TRIP_ORDER}) AS place
          FROM trips)
    GROUP BY ALL"""


def documents_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per station and day, then read and flatten the files."""
    trips_df = read_table(spark, data_dir, "trips")
    nested_df = nesting.nest_by_station_day(trips_df, nesting.TRIP_WITH_RIDER)
    documents_df = nesting.to_documents(nested_df, "stationName")
    output_path = new_scratch_path(spark, "documents")
    json_files.write_documents(documents_df, output_path)
    return nesting.unnest(
        json_files.read_documents(spark, output_path, documents_df.schema)
    )


DOCUMENTS_ROUND_TRIP_SQL = f"SELECT {_FLAT_TRIP} FROM trips"


def station_documents_store_flatten(
    spark: SparkSession,
    data_dir: str,
    station: str = "448",
    first_day: TimestampLike = "2020-10-16",
    last_day: TimestampLike = "2020-10-18",
) -> DataFrame:
    """Store one full-day document for each of a station's trips, then flatten the table.

    Every document contains all of that day's trips, so a day with n trips yields n * n rows.
    """
    trips_df = selections.station_trips(spark, data_dir, station, first_day, last_day)
    stored_df = catalog.create_table_as(
        f"{create_scratch_database(spark, 'documents')}.json_trips_per_station",
        nesting.build_day_document_per_trip(
            trips_df, nesting.TRIP_WITH_RIDER, "stationName"
        ),
    )
    _log.info("Stored %d documents for station %s", stored_df.count(), station)
    return documents.flatten_trips(stored_df).drop("position")


STATION_DOCUMENTS_STORE_FLATTEN_SQL = f"""
    WITH chosen AS (SELECT {_FLAT_TRIP} FROM ({selections.STATION_TRIPS_SQL}))
    SELECT element.* FROM chosen element JOIN chosen USING (start_time, start_station)"""


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw documents into trips, with the document's station and each trip's start station."""
    parsed_df = documents.parse_bodies(read_table(spark, data_dir, "station_docs"))
    with_station_df = parsed_df.withColumn(
        "station_name", extract_string("json", "$.stationName")
    )
    exploded_df = documents.explode_json_array(with_station_df, "$.trips")
    return exploded_df.select(
        "doc_id",
        "station_name",
        "position",
        extract_string("value", "$.startStation").alias("start_station"),
    )


DOCUMENT_ELEMENTS_SQL = f"""
    SELECT doc_id, start_station AS station_name, position,
           trip ->> '$.startStation' AS start_station
    FROM {_ELEMENTS}"""


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw station documents into one typed row per trip.

    ``doc_id`` and ``position`` identify the source array element. Documents that are malformed or
    have no trips array produce no rows, and values that cannot be cast become null.
    """
    parsed_df = documents.parse_bodies(read_table(spark, data_dir, "station_docs"))
    return documents.flatten_trips(parsed_df, "doc_id")


FLATTEN_DOCUMENTS_SQL = f"""
    SELECT doc_id, position, start_time, start_station,
           {parse_integer_sql("trip ->> '$.duration'")} AS duration,
           trip ->> '$.endStation' AS end_station, trip ->> '$.membershipType' AS membership_type,
           trip ->> '$.userDetails.userName' AS user_name,
           trip ->> '$.userDetails.userbirthYear' AS user_birth_year
    FROM {_ELEMENTS}"""


def path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw document and extract top-level and nested values by JSON path.

    Returns one row per document. The ``is_object`` column distinguishes malformed documents from
    those that are only missing a key.
    """
    return documents.describe_documents(read_table(spark, data_dir, "station_docs"))


PATH_EXTRACT_SQL = f"""
    SELECT doc_id, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           doc ->> '$.stationName' AS station_name, {_DOCUMENT_DAY} AS day,
           CASE WHEN json_type(doc, '$.trips') = 'ARRAY'
                THEN CAST(json_array_length(doc, '$.trips') AS INTEGER) END AS trip_count,
           doc ->> '$.trips[0].userDetails.userName' AS first_user_name
    FROM {_PARSED}"""


def document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and value type in the raw documents to detect schema drift.

    A rare path, or one with multiple types, usually indicates an older or newer producer schema.
    """
    return profile_json_paths(read_table(spark, data_dir, "station_docs"))


def documents_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw documents and summarize their trips by month.

    The columns match ``monthly_summary``, so other bike-share operators' trips can be
    compared with our own.
    """
    return documents.summarize_documents(read_table(spark, data_dir, "station_docs"))


DOCUMENTS_MONTHLY_SUMMARY_SQL = f"""
    SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS ride_month, {SUMMARY_MEASURES}
    FROM ({FLATTEN_DOCUMENTS_SQL})
    WHERE doc_id IN (SELECT min(doc_id) FROM station_docs GROUP BY body)
    GROUP BY ALL"""


def documents_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the raw documents from all three historical schemas to one nested schema.

    Documents that are not JSON objects, or lack a station or trips array, go to a quarantine table
    with the rejection reason and original body. Returns the union of both tables.
    """
    results_df = materialize(
        migrate_documents(read_table(spark, data_dir, "station_docs")), "migrated"
    )
    database = create_scratch_database(spark, "migration")
    converted_df = results_df.filter(isnull("reason")).select(
        "doc_id", *CONVERTED_COLUMNS
    )
    rejected_df = results_df.filter(isnotnull("reason")).select(
        "doc_id", "reason", "body"
    )
    stored_df = catalog.create_table_as(f"{database}.station_documents", converted_df)
    quarantine_df = catalog.create_table_as(f"{database}.quarantine", rejected_df)
    return quarantine_df.drop("body").unionByName(stored_df, allowMissingColumns=True)


_MIGRATED_TRIP = f"""{{
    'startStation': trip ->> '$.startStation', 'duration': {parse_integer_sql("trip ->> '$.duration'")},
    'endStation': trip ->> '$.endStation', 'membershipType': trip ->> '$.membershipType',
    'verificationMethod': trip ->> '$.verificationMethod',
    'userDetails': {{
        'userName': trip ->> '$.userDetails.userName',
        'userbirthYear':
            coalesce(trip ->> '$.userDetails.userbirthYear', trip ->> '$.userbirthYear')}}}}"""
DOCUMENTS_MIGRATE_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN (doc ->> '$.stationName') IS NOT NULL THEN 'stationName'
                       WHEN (doc ->> '$.stationId') IS NOT NULL THEN 'stationId'
                       WHEN (doc ->> '$.stationStation') IS NOT NULL THEN 'stationStation'
                  END AS station_key,
               CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                    WHEN station_key IS NULL THEN 'no_station'
                    WHEN json_type(doc, '$.trips') IS DISTINCT FROM 'ARRAY' THEN 'no_trips'
               END AS reason
        FROM {_PARSED})
    SELECT doc_id, reason, station_key, doc ->> station_key AS station_name, {_DOCUMENT_DAY} AS day,
           coalesce(trips, []) AS trips
    FROM judged LEFT JOIN (SELECT doc_id, list({_MIGRATED_TRIP} ORDER BY position) AS trips
                           FROM {_ELEMENTS} GROUP BY doc_id) USING (doc_id)
    WHERE reason IS NULL
    UNION ALL BY NAME SELECT doc_id, reason FROM judged WHERE reason IS NOT NULL"""
