"""DuckDB SQL fragments shared by the queries of several jobs."""

from spokehouse.schemas import CONTACT_COLUMNS, TRIP_COLUMNS

TRIP_SELECT_LIST = ", ".join(TRIP_COLUMNS)
CONTACT_SELECT_LIST = ", ".join(CONTACT_COLUMNS)
DAY = "CAST(date_trunc('day', starttime) AS TIMESTAMP)"
MONTH = "CAST(date_trunc('month', starttime) AS TIMESTAMP)"
TOTAL_DURATION = "CAST(sum(duration) AS BIGINT) AS total_duration"
SUMMARY_MEASURES = f"{TOTAL_DURATION}, count(*) AS number_of_trips, count(DISTINCT user_name) AS unique_user_cnt"
PRIVILEGED_ROLES = "('ANALYST', 'SYSADMIN', 'SECURITYADMIN', 'ACCOUNTADMIN')"

# Average duration computed with integer arithmetic, rounded half away from zero.
_AVG_DURATION_HUNDREDTHS = (
    "((200 * abs(sum(duration)) + count(duration)) // nullif(2 * count(duration), 0))"
)
AVG_DURATION = f"""
    CAST(CAST(sign(sum(duration)) * {_AVG_DURATION_HUNDREDTHS} AS BIGINT) * 0.01 AS DECIMAL(38, 2))"""
INTEGER_AVG_DURATION = (
    f"CAST(sign(sum(duration)) * (({_AVG_DURATION_HUNDREDTHS} + 50) // 100) AS BIGINT)"
)
MONTH_TOTALS = f"{MONTH} AS month, count(*) AS number_of_rides, {TOTAL_DURATION}"

IS_STATION_448 = r"regexp_full_match(start_station_id, ' *\+?0*448(\.0*)? *')"
IN_STATION_DATE_RANGE = (
    "CAST(starttime AS DATE) BETWEEN DATE '2020-10-16' AND DATE '2020-10-18'"
)


def _csv_records_sql(table: str, names: tuple[str, ...], header_lines: int) -> str:
    fields = ", ".join(
        f"""nullif(CASE WHEN starts_with(f[{n}], '"') THEN replace(f[{n}][2:-2], '""', '"')
                        ELSE f[{n}] END, '') AS {name}"""
        for n, name in enumerate(names, 1)
    )
    return rf"""(
        SELECT file_id, line_no, arrived_at, line, {fields}
        FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
              FROM {table}
              WHERE regexp_matches(line, '[^\x00-\x20]')
              QUALIFY rank() OVER (PARTITION BY file_id ORDER BY line_no) > {header_lines}))"""


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses a string to BIGINT, rounding half away from zero (null if invalid)."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38, 15))) AS BIGINT) END"""


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS TIMESTAMP), NULL)"


CONTACT_RECORDS = _csv_records_sql("contact_lines", CONTACT_COLUMNS, header_lines=1)
TRIP_RECORDS = _csv_records_sql("trip_lines", TRIP_COLUMNS, header_lines=0)
VALIDATED_TRIP_RECORDS = f"""(
    SELECT * EXCLUDE (a, b, c, d)
             REPLACE (a AS trip_id, b AS starttime, c AS stoptime, d AS duration),
           CASE WHEN r.trip_id IS NOT NULL AND a IS NULL THEN 'trip_id'
                WHEN r.starttime IS NOT NULL AND b IS NULL THEN 'starttime'
                WHEN r.stoptime IS NOT NULL AND c IS NULL THEN 'stoptime'
                WHEN r.duration IS NOT NULL AND d IS NULL THEN 'duration' END AS error_column
    FROM (SELECT *, {parse_integer_sql("trip_id")} AS a, {_parse_timestamp_sql("starttime")} AS b,
                 {_parse_timestamp_sql("stoptime")} AS c, {parse_integer_sql("duration")} AS d
          FROM {TRIP_RECORDS}) r)"""
LOADABLE_TRIP_RECORDS = f"""(
    SELECT * FROM {VALIDATED_TRIP_RECORDS}
    QUALIFY count(error_column) OVER (PARTITION BY file_id) = 0)"""
