"""Small synthetic test tables with nulls, duplicates, ties and boundary values."""

import csv
import io
import json
import random
from datetime import timedelta
from decimal import Decimal

from spokehouse.schemas import CONTACT_COLUMNS, TRIP_COLUMNS
from tests.support import parse_timestamp

_TIMES = [
    None,
    parse_timestamp("2020-10-15 23:59:59.999999"),
    parse_timestamp("2020-10-16"),
    parse_timestamp("2020-10-18 23:59:59.999999"),
    parse_timestamp("2020-10-19"),
    parse_timestamp("2023-11-05 01:30:00"),
    parse_timestamp("2023-12-31 23:59:59.999999"),
    parse_timestamp("2024-01-01"),
    parse_timestamp("2024-01-30 12:00:00.5"),
    parse_timestamp("2024-01-31 23:59:59"),
    parse_timestamp("2024-02-01"),
    parse_timestamp("2024-02-04"),
    parse_timestamp("2024-03-03 01:59:59"),
    parse_timestamp("2024-03-03 02:00:00"),
    parse_timestamp("2024-03-10 02:00:00"),
    parse_timestamp("2024-03-10 02:30:00"),
]
_STATIONS = [
    None,
    "",
    "448",
    "448",
    "448",
    "448.0",
    "0448",
    " 448",
    "4480",
    "A448",
    "7",
    "Ｚ",
    "😀",
]
_NAMES = [
    None,
    "",
    " ",
    "Ann",
    "Ann",
    "ann",
    "Ann ",
    "Zoë",
    "Zoë",
    'a,"b"\\',
    "#1",
    "\r",
]
_EMAILS = [
    None,
    "",
    " ",
    "a@x.test",
    " A@X.test ",
    "b@x.test",
    "a@b@c",
    "a@",
    "@x",
    "é@y",
    "no-at",
]
_ROLES = ["ANALYST", "analyst", "SYSADMIN", "DEVELOPER", *"ABCDEFGHIJ"]
_BAD_TRIP_LINES = [
    "12x,2024-01-01 00:00:00",
    "1,2024-02-30 00:00:00,also bad",
    "1,2024-01-01 00:00:00,2024-01-01 24:00:00",
    "1,,,9223372036854775807.5",
    ",".join(TRIP_COLUMNS),
    "1;2024-01-01 00:00:00;;5",
]


def build_tables() -> dict[str, list[dict]]:
    """Build all test tables deterministically from a fixed seed."""
    rng = random.Random(7)
    trips = _with_duplicates(rng, [_make_trip(rng) for _ in range(250)] + [{}])
    contacts = _with_duplicates(rng, [_make_contact(rng) for _ in range(60)] + [{}])
    return {
        "trips": trips,
        "trip_lines": _make_trip_lines(rng),
        "trip_loads": _make_trip_loads(rng),
        "trip_changes": _make_trip_changes(rng, trips),
        "station_docs": _make_station_docs(rng),
        "contacts": contacts,
        "contact_lines": _make_contact_lines(rng),
        "credit_usage": _make_credit_usage(rng),
        "account_users": _make_account_users(rng),
        "role_grants": _generate_role_grants(rng),
        "column_tags": [
            ("TRIPS", "Gender", "Security_Level", None),
            ("trips", "gender", "security_level", "pii"),
            ("trips", "user_name ", "security_level", "pii"),
            ("trips", "bike_id", "steward", "pii"),
            ("trips", "duration", "security_level", "pii"),
            ("trips", "no_such_column", "security_level", "pii"),
            ("contacts", "EMAIL", "security_level", "internal"),
            ("other", "city", "security_level", "pii"),
        ],
    }


def to_csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _with_duplicates(rng, rows):
    result = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(result)
    return result


def _make_trip(rng):
    start = rng.choice(_TIMES)
    seconds = rng.choice([-30, 0, 1, 59, 600, 3600, 200_000])
    stop = start and start + timedelta(
        seconds=seconds + rng.choice([0, 0, 1, 1.000001, -2])
    )
    return {
        "trip_id": rng.choice([None, 1, *rng.sample(range(400), 6)]),
        "starttime": start,
        "stoptime": rng.choice([None, stop, stop, stop]),
        "duration": rng.choice([None, seconds, seconds, seconds]),
        "start_station_id": rng.choice(_STATIONS),
        "end_station_id": rng.choice(_STATIONS),
        "trip_order": rng.choice([None, "1", "2.5", "x"]),
        "bike_type": rng.choice([None, "", "classic", "Classic ", "electric"]),
        "bike_id": rng.choice([None, "B1", "B1", "B1", "B2", "b2"]),
        "user_name": rng.choice(_NAMES),
        "user_birth_date": rng.choice([None, "", "1990-01-31", "1990-02-31", "1990"]),
        "gender": rng.choice([None, "", "F", "f", "****"]),
        "ride_type": rng.choice([None, None, "", "tour", "Ｔ", "🚲"]),
        "membership_type": rng.choice([None, "annual", "Annual", "day"]),
        "verification_method": rng.choice([None, "email", "key fob"]),
    }


def _make_contact(rng):
    ids = [None, "", "7", "007", *map(str, range(20))]
    column_values = [
        ids,
        _NAMES,
        _NAMES,
        _EMAILS,
        [None, "F"],
        ["North, Upper", "x" * 5000],
    ]
    return dict(zip(CONTACT_COLUMNS, map(rng.choice, column_values)))


def _make_ragged_line(rng, row):
    values = [*row.values(), "extra", "more"][
        : rng.choice([2, *[len(row)] * 4, len(row) + 2])
    ]
    return to_csv_line(values, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))


def _files_to_line_rows(rng, files):
    """Return one row per line. Alternate files have line number gaps, and some have two arrival times."""
    arrival_times = [
        parse_timestamp("2024-02-01"),
        parse_timestamp("2024-03-10 02:30:00"),
        parse_timestamp("2024-04-01"),
        parse_timestamp("2024-04-02"),
    ]
    rows = []
    for file_id, lines in enumerate(files, -1):
        file_times = rng.choices(arrival_times, k=rng.choice([1, 1, 2]))
        for position, line in enumerate(lines, 1):
            rows.append(
                (
                    file_id,
                    position * (1 + file_id % 2 * 2),
                    rng.choice(file_times),
                    line,
                )
            )
    rng.shuffle(rows)
    return rows


def _make_trip_lines(rng):
    def make_valid_lines(count):
        return [_make_ragged_line(rng, _make_trip(rng)) for _ in range(count)]

    duplicate_file = make_valid_lines(6) + [
        "",
        "  ",
        "5.5,,,-2.5",
        "+6,,,0.4999",
        ",,,",
    ]
    malformed_files = [
        make_valid_lines(2) + [bad_line, _BAD_TRIP_LINES[0]]
        for bad_line in _BAD_TRIP_LINES
    ]
    return _files_to_line_rows(
        rng,
        [
            make_valid_lines(40),
            duplicate_file,
            duplicate_file,
            duplicate_file[::-1],
            ["", ""],
            make_valid_lines(9),
            *malformed_files,
        ],
    )


def _make_contact_lines(rng):
    def make_records(count):
        return [_make_ragged_line(rng, _make_contact(rng)) for _ in range(count)]

    header = ",".join(CONTACT_COLUMNS)
    duplicate_file = [header, *make_records(5), "", header]
    files = [
        [header, *make_records(30)],
        duplicate_file,
        duplicate_file,
        [header],
        [""],
        ["", " ", header, *make_records(4)],
    ]
    return _files_to_line_rows(rng, [*files, make_records(4)])


def _make_trip_loads(rng):
    """Generate loads with non-consecutive load numbers. The first load has only null start times."""
    trip_pool = [_make_trip(rng) for _ in range(90)]
    loads = {
        2: [trip | {"starttime": None, "duration": None} for trip in trip_pool[:3]],
        6: [trip for trip in trip_pool[:60] if trip["starttime"] != _TIMES[-1]],
        10: _with_duplicates(rng, trip_pool[40:]),
    }
    return [
        trip
        | {
            "load_no": load_no,
            "loaded_at": parse_timestamp("2024-04-01")
            + timedelta(load_no, rng.randrange(3)),
        }
        for load_no, trips in loads.items()
        for trip in trips
    ]


def _make_trip_changes(rng, trips):
    rows = []
    for change_id in rng.sample(range(10**12), 150):
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"])
        trip = rng.choice([_make_trip(rng), rng.choice(trips)])
        change = {
            "change_id": change_id,
            "changed_at": rng.choice(_TIMES[1:]),
            "op": op,
        }
        change["trip_id"] = trip.get("trip_id") or 0
        rows.append(change if op == "DELETE" else trip | change)
    return _with_duplicates(rng, rows)


def _make_station_docs(rng):
    def make_trip_element():
        rider = {
            "userName": rng.choice(_NAMES),
            "userbirthYear": rng.choice([None, "1990", 5]),
        }
        trip = {
            "startStation": "448",
            rng.choice(["duration", "duration", "Duration"]): rng.choice(
                [None, 5, -2.5, 1.5, "7", "8.5", "n/a", True, 1e30]
            ),
            "endStation": rng.choice([None, 448, "x"]),
            "userDetails": rng.choice([None, rider, rider]),
        }
        return rng.choice([trip, trip, trip, None, "text", [trip]])

    def make_document_json():
        days = [
            "2024-03-10 02:30:00.000",
            "2024-01-31",
            "2024-02-30",
            "2024",
            "unknown",
            None,
            7,
        ]
        document = {
            rng.choice(["stationName", "stationName", "stationId"]): rng.choice(
                ["é", 448]
            ),
            "day": rng.choice(days),
            "trips": rng.choice(
                [None, "text", [], *[[make_trip_element() for _ in range(4)]] * 4]
            ),
        }
        return json.dumps(document, indent=rng.choice([None, 2]))

    valid_docs = [make_document_json() for _ in range(40)]
    invalid_docs = [None, "", "null", "7", '"text"', f"[{valid_docs[0]}]"]
    invalid_docs += [valid_docs[1][:-1], valid_docs[2] + " x", "{}{}"]
    return list(enumerate(_with_duplicates(rng, valid_docs + invalid_docs + [" {} "])))


def _make_credit_usage(rng):
    amounts = [
        None,
        *map(Decimal, ["0", "0.001", "12.5", "11.5", "37.5", "-40", "500"]),
    ]
    readings = [
        (usage_id, rng.choice([1, 1, 2]), rng.choice([None, 1, 1, 2, 3, 4]))
        + (rng.choice(_TIMES[6:]), rng.choice(amounts))
        for usage_id in range(150)
    ]
    return _with_duplicates(rng, readings + [(999, 3, 9, _TIMES[1], None)])


def _make_account_users(rng):
    flags = [None, True, False]
    return [
        (user_id, rng.choice([1, 2, 3]), "login", _TIMES[1], *rng.choices(flags, k=2))
        for user_id in range(30)
    ]


def _generate_role_grants(rng):
    grants = [
        (rng.choice([1, 2]), rng.choice(_ROLES))
        + (rng.choice([None] * 9 + _ROLES), rng.choice([None, rng.randrange(35)]))
        for _ in range(70)
    ]
    return _with_duplicates(rng, grants)
