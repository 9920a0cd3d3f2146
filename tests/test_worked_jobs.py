"""End-to-end job tests with hand-computed results for inputs with nulls, ties and duplicates."""

import json

import pytest

from spokehouse.plans import (
    audits,
    corrections,
    documents,
    governance,
    loading,
    network,
    reports,
)
from tests.support import parse_timestamp, to_multiset, write_tables

JAN = parse_timestamp("2024-01-01")
FEB = parse_timestamp("2024-02-01")
MAR = parse_timestamp("2024-03-01")
JAN_2 = parse_timestamp("2024-01-02")
JAN_3 = parse_timestamp("2024-01-03")

DOCUMENT = """{"stationName": 448, "day": "2024-01-02", "trips": [
    {"duration": "2.5", "endStation": "B", "userDetails": {"userName": "Ann"}, "userbirthYear": 90},
    null, {"duration": -2.5, "MembershipType": "day", "userDetails": {"userName": "Ann"}}]}"""
BODIES = [
    (1, DOCUMENT),
    (2, DOCUMENT),
    (3, DOCUMENT[:-1]),
    (4, None),
    (
        5,
        '{"stationName": null, "stationId": "X", "day": "2024-02-30", "trips": ["text"]}',
    ),
    (6, '{"stationName": "", "trips": {}}'),
    (7, '{"trips": []}'),
]
LINES = [
    (1, 1, FEB, '1,,,10,"a,""b"""'),
    (1, 2, FEB, "1,,,10.5"),
    (1, 3, FEB, ",,,7"),
    (1, 4, FEB, "4,,,1"),
    (2, 1, FEB, "4,,,2"),
    (3, 1, JAN, "4,,,3"),
    (4, 1, MAR, "2,,,9"),
    (4, 5, MAR, "2,,noon,x"),
    (4, 9, MAR, "x"),
    (5, 1, MAR, " "),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def trips(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def test_flatten_documents(run):
    expected_trips = [(0, 3, "B", "Ann"), (1, None, None, None), (2, -3, None, "Ann")]
    assert to_multiset(
        run(documents.flatten_documents, station_docs=BODIES)
    ) == to_multiset(
        [
            (
                doc_id,
                position,
                JAN_2,
                "448",
                duration,
                end_station,
                None,
                user_name,
                None,
            )
            for doc_id in (1, 2)
            for position, duration, end_station, user_name in expected_trips
        ]
        + [(5, 0, *[None] * 7)]
    )


def test_path_extract(run):
    assert sorted(run(documents.path_extract, station_docs=BODIES).collect()) == [
        (1, True, "448", JAN_2, 3, "Ann"),
        (2, True, "448", JAN_2, 3, "Ann"),
        (3, False, None, None, None, None),
        (4, False, None, None, None, None),
        (5, True, None, None, 1, None),
        (6, True, "", None, None, None),
        (7, True, None, None, 0, None),
    ]


def test_documents_monthly_summary(run):
    summary_df = run(documents.documents_monthly_summary, station_docs=BODIES)
    assert to_multiset(summary_df) == to_multiset([(JAN, 0, 3, 1), (None, None, 1, 0)])


def test_documents_migrate(run):
    rows = sorted(run(documents.documents_migrate, station_docs=BODIES).collect())
    expected_reasons = [
        None,
        None,
        "not_object",
        "not_object",
        None,
        "no_trips",
        "no_station",
    ]
    assert [row.reason for row in rows] == expected_reasons
    assert all(row[2:] == (None,) * 4 for row in rows if row.reason)
    assert rows[0].trips[0] == (None, 3, "B", None, None, ("Ann", "90"))
    assert rows[4][2:] == ("stationId", "X", None, [(*[None] * 5, (None, None))])


def test_trip_documents(run):
    rows = trips(
        "start_station_id starttime ride_type",
        *[("A", JAN, "tour")] * 2,
        ("A", parse_timestamp("2024-01-01 23:59:59"), "Errand"),
        (None, None, None),
    )
    actual_docs = [
        json.loads(row.json)
        for row in run(documents.trip_documents, trips=rows).collect()
    ]
    station_a_doc = {
        "StartStationId": "A",
        "day": "2024-01-01 00:00:00.000000",
        "tripDetails": {},
    }
    assert sorted(actual_docs, key=len) == [
        {"rideType": [], "tripDetails": {}},
        *[station_a_doc | {"rideType": ["Errand", "tour"]}] * 3,
    ]


def test_load_file_report(run):
    assert sorted(run(loading.load_file_report, trip_lines=LINES).collect()) == [
        (1, "LOADED", 4, 4, 0, None, None),
        (2, "LOADED", 1, 1, 0, None, None),
        (3, "LOADED", 1, 1, 0, None, None),
        (4, "SKIPPED", 3, 0, 2, 5, "stoptime"),
        (5, "LOADED", 0, 0, 0, None, None),
    ]


def test_load_quarantine(run):
    result_df = run(loading.load_quarantine, trip_lines=LINES).filter(
        "file_id IN (1, 4, 5)"
    )
    selected_columns = [
        "trip_id",
        "duration",
        "start_station_id",
        "error_column",
        "raw_line",
    ]
    assert result_df.orderBy("file_id", "line_no").select(
        *selected_columns
    ).collect() == [
        (1, 10, 'a,"b"', None, None),
        (1, 11, None, None, None),
        (None, 7, None, None, None),
        (4, 1, None, None, None),
        (2, 9, None, None, None),
        (None, None, None, "stoptime", "2,,noon,x"),
        (None, None, None, "trip_id", "x"),
    ]


def test_stage_upsert(run):
    existing_rows = trips("trip_id duration", (1, 5), (1, 6), (2, 5), (2, 5), (None, 5))
    merged_df = run(corrections.stage_upsert, trips=existing_rows, trip_lines=LINES)
    assert to_multiset(
        merged_df.select("trip_id", "duration", "origin")
    ) == to_multiset(
        [
            (1, 11, "updated"),
            (4, 2, "inserted"),
            (2, 5, "kept"),
            (2, 5, "kept"),
            (None, 5, "kept"),
        ]
    )


def test_summary_rollup(run):
    rows = trips(
        "starttime membership_type duration user_name",
        *[(JAN, "day", 1, "Ann")] * 2,
        (FEB, None, None, "Ann"),
        (None, "day", 5, None),
    )
    assert to_multiset(run(reports.summary_rollup, trips=rows)) == to_multiset(
        [
            *[
                ("month", JAN, False, "day", 2, 2, 1),
                ("month", JAN, True, None, 2, 2, 1),
            ],
            *[
                ("month", FEB, False, None, None, 1, 1),
                ("month", FEB, True, None, None, 1, 1),
            ],
            *[
                ("month", None, False, "day", 5, 1, 0),
                ("month", None, True, None, 5, 1, 0),
            ],
            *[
                ("year", JAN, False, "day", 2, 2, 1),
                ("year", JAN, False, None, None, 1, 1),
            ],
            ("year", JAN, True, None, 2, 3, 1),
            *[
                ("year", None, False, "day", 5, 1, 0),
                ("year", None, True, None, 5, 1, 0),
            ],
            *[
                ("all", None, False, "day", 7, 3, 1),
                ("all", None, False, None, None, 1, 1),
            ],
            ("all", None, True, None, 7, 4, 1),
        ]
    )


def test_rider_cohorts(run):
    rides = [("Ann", JAN), ("Ann", JAN), ("Ann", MAR), ("ann", JAN_2), ("Bo", FEB)]
    rows = trips("user_name starttime", *rides, (None, JAN), ("Bo", None))
    cohorts_df = run(reports.rider_cohorts, trips=rows)
    assert sorted(cohorts_df.collect()) == [
        (JAN, 0, 2, 2),
        (JAN, 2, 1, 2),
        (FEB, 0, 1, 1),
    ]


def test_top_routes(run):
    tied_rows = [(JAN, "A", end_station, None) for end_station in "jihgfedcbaZ"]
    null_key_rows = [(None, "A", "A", 1), (JAN, None, "A", 1)] * 3
    column_names = "starttime start_station_id end_station_id duration"
    rows = trips(column_names, *tied_rows, *null_key_rows, *[(JAN_2, "z", "z", 4)] * 2)
    assert sorted(run(network.top_routes, trips=rows).collect()) == [
        (JAN, 1, "z", "z", 2, 8),
        *(
            (JAN, rank, "A", end_station, 1, None)
            for rank, end_station in enumerate("Zabcdefgh", 2)
        ),
    ]


def test_station_daily_flows(run):
    rows = trips(
        "start_station_id starttime end_station_id stoptime",
        *[("A", JAN, "A", JAN_3)] * 2,
        ("A", None, "B", JAN),
        ("B", JAN, None, JAN),
    )
    assert sorted(run(network.station_daily_flows, trips=rows).collect()) == [
        ("A", JAN, 2, 0, -2, -2),
        ("A", JAN_3, 0, 2, 2, 0),
        ("B", JAN, 1, 1, 0, 0),
    ]


def test_peak_concurrent_trips(run):
    noon = parse_timestamp("2024-01-01 12:00:00")
    evening = parse_timestamp("2024-01-01 18:00:00")
    rows = trips(
        "starttime stoptime",
        *[(noon, evening)] * 2,
        (evening, JAN_3),
        (evening, parse_timestamp("2024-01-03 06:00:00")),
        (parse_timestamp("2024-01-03 07:00:00"), FEB),
        *[(JAN_2, JAN_2), (JAN_2, None)],
    )
    peaks_df = run(network.peak_concurrent_trips, trips=rows)
    assert sorted(peaks_df.collect()) == [(JAN, 2, noon, 0), (JAN_3, 1, JAN_3, 1)]


def test_trips_deduplicate(run):
    rows = [(1, None), (1, None), (1, ""), (2, "F"), (2, "F"), (None, "F"), (None, "f")]
    deduplicated_df = run(
        audits.trips_deduplicate, trips=trips("trip_id gender", *rows)
    )
    assert to_multiset(
        deduplicated_df.select("trip_id", "gender", "copies", "id_conflict")
    ) == to_multiset(
        [(1, None, 2, True), (1, "", 1, True), (2, "F", 2, False)]
        + [(None, "F", 1, False), (None, "f", 1, False)]
    )


def test_trips_column_profile(run):
    rows = trips(
        "trip_id gender",
        (1, "😀😀"),
        (1, ""),
        (None, "F"),
        (2, "f"),
        (2, "f"),
        (3, None),
    )
    profile = {
        row[0]: row[1:]
        for row in run(audits.trips_column_profile, trips=rows).collect()
    }
    assert len(profile) == 15
    assert profile["trip_id"] == (6, 1, 3, None, None)
    assert profile["gender"] == (6, 1, 4, 1, 2)
    assert profile["bike_id"] == (6, 6, 0, 0, None)


def test_trips_quality_checks(run):
    rows = trips(
        "trip_id starttime stoptime duration start_station_id end_station_id",
        *[(1, JAN, JAN_2, 86_401, "A", " ")] * 2,
        (2, JAN, JAN_2, 86_402, "A", ""),
        (None, JAN_2, JAN, None, "A", "B"),
        (None, None, JAN, 5, None, "B"),
    )
    expected_failures = {
        "missing_id": 2,
        "repeated_id": 2,
        "missing_time": 1,
        "missing_station": 2,
    }
    expected_failures |= {"stop_before_start": 1, "duration_mismatch": 1}
    checks_df = run(audits.trips_quality_checks, trips=rows)
    assert to_multiset(checks_df) == to_multiset(
        (rule, count, 5) for rule, count in expected_failures.items()
    )


def test_masked_rider_summary(run):
    riders = [
        (JAN, "F", "1990"),
        (JAN, "F", "1990"),
        (JAN, "F", "1991"),
        (JAN, None, None),
    ]
    rows = trips("starttime gender user_birth_date", *riders, (None, "f", None))
    assert to_multiset(run(governance.masked_rider_summary, trips=rows)) == to_multiset(
        [
            ("ANALYST", JAN, "F", 3, 2),
            ("ANALYST", JAN, None, 1, 0),
            ("ANALYST", None, "f", 1, 0),
        ]
        + [("DEVELOPER", JAN, "****", 4, 1), ("DEVELOPER", None, "****", 1, 1)]
    )
