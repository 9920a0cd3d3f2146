"""Tests for column expressions and registered UDFs."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from spokehouse.functions import conversions, emails, objects, predicates, times
from spokehouse.functions.udfs import register_python_udf
from tests.support import parse_timestamp, column, create_df


def apply_column_function(spark, function, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, column(df, function(col("value")))))


def test_timestamps_in_dst_gap_preserve_wall_clock_time(spark):
    timestamp = times.timestamp_ntz_literal("2024-03-10T02:30:00.5Z")
    assert spark.range(1).select(
        times.hour_start(timestamp),
        times.day_start(timestamp),
        times.month_start(timestamp),
        times.year_start(timestamp),
        times.seconds_between(
            times.timestamp_ntz_literal("2024-03-10 01:00:00"), timestamp
        ),
    ).first() == (
        parse_timestamp("2024-03-10 02:00"),
        parse_timestamp("2024-03-10"),
        parse_timestamp("2024-03-01"),
        parse_timestamp("2024-01-01"),
        Decimal("5400.5"),
    )


def test_integer_parsing_rounds_once_and_enforces_bigint_range(spark):
    expected = {
        "007": 7,
        "+1.": 1,
        "-.5": -1,
        "2.5": 3,
        "0." + "4" + "9" * 60: 0,
        "1e3": 1000,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775807.5", "9" * 50, "1e999999999", "1,204", "NaN"]
        ),
        **dict.fromkeys(["", ".", "-", "5\n", "١٢", None]),
    }
    assert (
        apply_column_function(spark, conversions.parse_whole_number, expected)
        == expected
    )


def test_incomplete_or_invalid_timestamps_parse_to_null(spark):
    expected = {
        "2024-02-29 23:59:59": parse_timestamp("2024-02-29 23:59:59"),
        "2024-03-10 02:30:00.1234567": parse_timestamp("2024-03-10 02:30:00.123456"),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60"]
        ),
        **dict.fromkeys(
            ["0000-01-01 00:00:00", "2024-01-01", "2024", "now", "10:00:00", None]
        ),
    }
    assert apply_column_function(spark, conversions.parse_time, expected) == expected


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        (99, 20000, "0.00"),
        (1, 200, "0.01"),
        (-1, 200, "-0.01"),
        (2**63 - 1, 2, f"{2**62 - 1}.50"),
    ],
)
def test_mean_rounds_half_up_without_double_rounding(spark, total, count, mean):
    mean_expr = conversions.exact_mean(lit(total), lit(count))
    assert column(spark.range(1), mean_expr) == [Decimal(mean)]


@pytest.mark.parametrize(
    ("number", "equal", "unequal"),
    [
        (
            448,
            ["448", "448.0", "0448", " 448 ", "+448."],
            ["4480", "448.05", "A448", "-448", ""],
        ),
        ("5201.1", ["5201.10", "05201.1"], ["5201", "5201.01", "5201x1"]),
        (100, ["100", "100.0"], ["1", "10"]),
        (0, ["0", "-0.0", ".0"], ["", ".", " "]),
    ],
)
def test_equals_number_compares_strings_numerically(spark, number, equal, unequal):
    results = apply_column_function(
        spark, lambda text: predicates.equals_number(text, number), equal + unequal
    )
    assert [text for text, matches in results.items() if matches] == equal


def test_json_parsing_requires_exactly_one_valid_value(spark):
    valid = ["{}", " [1] ", "null", '"text"', "7"]
    invalid = [
        None,
        "",
        "{",
        "{} x",
        "{}{}",
        "1,2",
        "{}]",
        "{},1] x",
        "{'a': 1}",
        "NaN",
        "[01]",
    ]
    results = apply_column_function(
        spark,
        lambda text: objects.parse_json_variant(text).isNotNull(),
        valid + invalid,
    )
    assert [text for text, is_valid in results.items() if is_valid] == valid


@pytest.mark.parametrize(
    ("lenient", "email"),
    [(False, None), (False, ""), (False, "no-at"), (True, "no-at"), (True, " ")],
)
def test_domain_udf_raises_without_at_sign(spark, lenient, email):
    emails.register_domain_function(spark, lenient=lenient)
    with pytest.raises(PySparkException, match="no at sign"):
        spark.sql("SELECT get_email_domain(:email)", {"email": email}).collect()


def test_lenient_domain_udf_replaces_strict_udf(spark):
    emails.register_domain_function(spark, lenient=False)
    emails.register_domain_function(spark, lenient=True)
    expected = {"a@b@c": "b@c", "a@": "", "@ X ": " X "}
    expected |= dict.fromkeys(["", None], "not valid email")
    assert (
        apply_column_function(
            spark, lambda _: expr("get_email_domain(value)"), expected
        )
        == expected
    )
    assert apply_column_function(spark, emails.domain_or_label, expected) == expected


def test_python_udf_casts_arguments_and_can_be_replaced(spark):
    arg_types = {"text": "string", "times": "int"}
    register_python_udf(
        spark, "repeated", arg_types, "string", lambda text, n: text * n
    )
    original_df = spark.sql("SELECT repeated(id, '2') FROM range(7, 8)")
    register_python_udf(
        spark, "repeated", arg_types, "int", lambda text, n: len(text) * n
    )
    assert spark.sql("SELECT repeated(id, '2') FROM range(7, 8)").first() == (2,)
    assert original_df.first() == ("77",)
