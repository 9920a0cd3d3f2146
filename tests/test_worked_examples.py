"""Small tests with hand-computed results, to catch bugs shared by a job and its reference SQL."""

from decimal import Decimal

from pyspark.sql.functions import col

from spokehouse.operators import changes, riders, stations
from spokehouse.operators.usage import Quota, find_quota_crossings
from spokehouse.plans.incremental import monthly_fact_tasks
from tests.support import parse_timestamp, to_multiset, column, create_df, write_tables

CHANGE_FEED_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, op string, id bigint, note string"
)


def test_quota_crossings_sum_usage_per_timestamp_and_persist_after_usage_drops(spark):
    readings = [
        (1, "2024-01-01", 9),
        (2, "2024-01-01", -8),
        (3, "2024-01-02", 4),
        (3, "2024-01-02", 4),
        (4, "2024-01-03", 4),
        (5, "2024-01-04", -9),
        (6, "2024-02-01", 10),
    ]
    usage_df = create_df(
        spark,
        "credit_usage",
        [(n, 1, 1, parse_timestamp(ts), Decimal(amount)) for n, ts, amount in readings],
    )
    crossings_df = find_quota_crossings(
        usage_df, "consumer_id", Quota(10, {"STOP": 100, "WARN": 50})
    )
    assert crossings_df.columns[2:] == ["credits_used", "warn_at", "stop_at"]
    assert sorted(crossings_df.drop("consumer_id").collect()) == [
        (parse_timestamp("2024-01-01"), 0, parse_timestamp("2024-01-02"), None),
        (
            parse_timestamp("2024-02-01"),
            10,
            parse_timestamp("2024-02-01"),
            parse_timestamp("2024-02-01"),
        ),
    ]


def test_quota_action_uses_highest_threshold_reached(spark):
    usage_df = create_df(
        spark,
        "credits decimal(9,3)",
        [(Decimal(amount),) for amount in ("4.999", "5", "10")],
    )
    action = Quota(10, {"STOP": 100, "WARN": 50}).action_at(col("credits"))
    assert column(usage_df, action) == ["NONE", "WARN", "STOP"]


def test_net_changes_exclude_changes_that_cancel_out(spark):
    base_rows = [(1, None), (2, "twice"), (2, "twice"), (3, "gone"), (None, "no id")]
    change_rows = [
        (1, None, "UPDATE", 1, "for a while"),
        (2, None, "UPDATE", 1, None),
        (3, None, "UPDATE", 2, "twice"),
        (4, None, "DELETE", 3, None),
        (6, None, "DELETE", 4, None),
        (5, None, "INSERT", 4, "came and went"),
        (7, None, "UPDATE", 5, "new"),
    ]
    base_df = create_df(spark, "id bigint, note string", base_rows)
    assert to_multiset(
        changes.net_changes(
            base_df, create_df(spark, CHANGE_FEED_SCHEMA, change_rows), "id"
        )
    ) == to_multiset(
        [
            (2, "twice", "DELETE", True),
            (2, "twice", "DELETE", True),
            (2, "twice", "INSERT", True),
            (3, "gone", "DELETE", False),
            (5, "new", "INSERT", False),
        ]
    )


def test_version_numbering_continues_after_delete(spark):
    monday = parse_timestamp("2024-01-01")
    tuesday = parse_timestamp("2024-01-02")
    change_rows = [
        (1, tuesday, "INSERT", 7, "a"),
        (2, monday, "DELETE", 7, None),
        (3, tuesday, "INSERT", 7, "b"),
    ]
    assert sorted(
        changes.build_version_history(
            create_df(spark, CHANGE_FEED_SCHEMA, change_rows * 2), "id"
        ).collect()
    ) == [
        (1, 1, tuesday, monday, False, 7, "a"),
        (3, 2, tuesday, None, True, 7, "b"),
    ]


def test_rider_is_active_through_last_day_of_rolling_window(spark):
    rider_by_day = {"01": "Ann", "07": "Bo", "08": None, "30": "Bo", "31": None}
    trips = [
        {"starttime": parse_timestamp(f"2024-01-{day}"), "user_name": name}
        for day, name in rider_by_day.items()
    ]
    counts = sorted(
        riders.count_rolling_active_riders(create_df(spark, "trips", trips)).collect()
    )
    assert [row[1:] for row in counts] == [
        (1, 1, 1),
        (1, 2, 2),
        (0, 1, 2),
        (1, 1, 2),
        (0, 1, 1),
    ]


def test_relocation_requires_distinct_non_null_stations(spark):
    routes = [("a", "b"), ("b", "c"), ("d", None), ("e", "c"), ("d", "a")]
    trips = [
        {
            "bike_id": "B1",
            "starttime": parse_timestamp("2024-01-01"),
            "trip_id": trip_id,
        }
        | {"start_station_id": start, "end_station_id": end}
        for trip_id, (start, end) in enumerate(routes)
    ]
    relocations_df = stations.bike_relocations(create_df(spark, "trips", trips * 2))
    assert relocations_df.collect() == [("c", "d", 2, 1)]


def test_empty_month_consumes_run_number_but_writes_no_rows(spark, tmp_path):
    trips = [
        {"starttime": parse_timestamp("2024-02-29 23:59:59"), "duration": duration}
        for duration in (-1, -2, None)
    ]
    runs_df = monthly_fact_tasks(spark, write_tables(tmp_path, {"trips": trips}))
    assert runs_df.collect() == [
        (2, parse_timestamp("2024-02-01"), 3, -3, -2, parse_timestamp("2024-02-01"))
    ]
