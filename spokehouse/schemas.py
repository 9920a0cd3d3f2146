"""Warehouse table schemas. All timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLAG = BooleanType()
NUMBER = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


TRIPS = columns(
    trip_id=NUMBER,
    starttime=TIME,
    stoptime=TIME,
    duration=NUMBER,
    start_station_id=TEXT,
    end_station_id=TEXT,
    trip_order=TEXT,
    bike_type=TEXT,
    bike_id=TEXT,
    user_name=TEXT,
    user_birth_date=TEXT,
    gender=TEXT,
    ride_type=TEXT,
    membership_type=TEXT,
    verification_method=TEXT,
)
TRIP_COLUMNS = tuple(TRIPS.names)

CONTACTS = columns(
    id=TEXT, first_name=TEXT, last_name=TEXT, email=TEXT, gender=TEXT, city=TEXT
)
CONTACT_COLUMNS = tuple(CONTACTS.names)

# Uploaded text files stored as a table, one row per line.
FILE_LINES = columns(file_id=NUMBER, line_no=NUMBER, arrived_at=TIME, line=TEXT)

TABLES = {
    "trips": TRIPS,
    "trip_lines": FILE_LINES,
    "trip_loads": concat_schemas(columns(load_no=NUMBER, loaded_at=TIME), TRIPS),
    "trip_changes": concat_schemas(
        columns(change_id=NUMBER, changed_at=TIME, op=TEXT), TRIPS
    ),
    "station_docs": columns(doc_id=NUMBER, body=TEXT),
    "contacts": CONTACTS,
    "contact_lines": FILE_LINES,
    "credit_usage": columns(
        usage_id=NUMBER,
        account_id=NUMBER,
        consumer_id=NUMBER,
        used_at=TIME,
        credits=DecimalType(18, 3),
    ),
    "account_users": columns(
        user_id=NUMBER,
        account_id=NUMBER,
        login_name=TEXT,
        created_on=TIME,
        has_rsa_public_key=FLAG,
        has_mfa=FLAG,
    ),
    "role_grants": columns(
        account_id=NUMBER, role_name=TEXT, grantee_role=TEXT, grantee_user_id=NUMBER
    ),
    "column_tags": columns(
        table_name=TEXT, column_name=TEXT, tag_name=TEXT, tag_value=TEXT
    ),
}
