"""Test JSON schema discovery, masking and export against Python's JSON parser."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from spokehouse.functions.json_tokens import only_members
from spokehouse.operators import nesting
from spokehouse.operators.document_masking import mask_member
from spokehouse.operators.document_paths import profile_json_paths
from spokehouse.operators.documents import (
    describe_documents,
    flatten_trips,
    parse_bodies,
)
from spokehouse.operators.masking import PERSONAL_DATA, MaskingPolicy
from spokehouse.plans.documents import document_schema, documents_round_trip
from spokehouse.plans.governance import mask_documents
from spokehouse.sources.json_files import write_documents
from tests.support import (
    parse_timestamp,
    to_multiset,
    column,
    create_df,
    read_rows,
    write_tables,
)

INVALID = object()

# Synthetic edge cases designed to break text-based matching.
EDGE_CASE_BODIES = [
    r'{"userbirthYear" : "1990", "userbirthyear": "kept"}',
    r'{"note": "\"userbirthYear\": 1", "a\"userbirthYear": 2, "b\\": {"userbirthYear": "x\"y\\"}}',
    '[{"userbirthYear": null}, [{"userbirthYear": -1.5e+3}], "userbirthYear"]',
    '{"userbirthYear": true}',
    '{"userbirthYear": {"userbirthYear": ["}", 1]}, '
    '"next": {"userbirthYear": []}, "userbirthYears": 1}',
    '{"exact": 0.12345678901234567890123456789012345678901234567890, "": {"a.b": [[], [null]]}}',
    '{"a":' * 200 + '{"userbirthYear": "deep"}' + "}" * 200,
    '{"userbirthYear": "' + r"long \" text " * 50_000 + '"}',
    '{"userbirthYear": "1990"} trailing',
    '{"userbirthYear": NaN}',
    '{"long": ' + "7" * 1001 + ', "userbirthYear": 1}',
]


def parsed(body):
    try:
        return json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def iter_json_values(value, path="$"):
    yield path, value
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_json_values(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_values(element, f"{path}[]")


def masked(value):
    if isinstance(value, dict):
        return {
            k: "****" if k == "userbirthYear" else masked(v) for k, v in value.items()
        }
    return list(map(masked, value)) if isinstance(value, list) else value


@pytest.fixture(scope="module")
def bodies(medium_data, awkward_data):
    rows = read_rows(medium_data, "station_docs") + read_rows(
        awkward_data, "station_docs"
    )
    return EDGE_CASE_BODIES + [row["body"] for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, bodies):
    return write_tables(
        tmp_path_factory.mktemp("documents"), {"station_docs": enumerate(bodies)}
    )


def test_schema_counts_every_path_and_type(spark, data_dir, bodies):
    type_by_prefix = dict(
        zip('{["tfn', ["object", "array", "string", "boolean", "boolean", "null"])
    )
    value_counts = Counter()
    document_counts = Counter()
    for document in map(parsed, bodies):
        if document is not INVALID:
            path_types = [
                (p, type_by_prefix.get(json.dumps(v)[0], "number"))
                for p, v in iter_json_values(document)
            ]
            value_counts.update(path_types)
            document_counts.update(set(path_types))
    expected = to_multiset(
        (*key, value_counts[key], document_counts[key]) for key in value_counts
    )
    assert to_multiset(document_schema(spark, data_dir)) == expected


def test_masking_changes_only_birth_year_fields(spark, data_dir, bodies):
    rows = sorted(mask_documents(spark, data_dir).collect())
    assert len(rows) == len(bodies)
    for row, document in zip(rows, map(parsed, bodies)):
        if document is INVALID:
            assert (row.masked_values, row.masked_body) == (None, None)
        else:
            expected = masked(document)
            assert json.loads(row.masked_body) == expected
            masked_paths = [
                path
                for path, _ in iter_json_values(expected)
                if path.endswith(".userbirthYear")
            ]
            assert row.masked_values == len(masked_paths)


def test_masking_is_idempotent(spark, data_dir):
    masked_df = mask_documents(spark, data_dir)
    input_df = masked_df.select("doc_id", masked_df.masked_body.alias("body"))
    assert to_multiset(
        mask_member(input_df, "userbirthYear", PERSONAL_DATA, "DEVELOPER")
    ) == to_multiset(masked_df)


def test_authorized_role_reads_unmasked_documents(spark, data_dir, bodies):
    result_df = mask_documents(spark, data_dir, role="ANALYST").orderBy("doc_id")
    assert column(result_df, "masked_body") == bodies


def test_mask_supports_special_characters(spark):
    policy = MaskingPolicy((), mask='$1 \\ "é"')
    documents_df = create_df(
        spark, "station_docs", [(1, '{"a": 1}'), (2, '{"a": [1]}')]
    )
    masked_bodies = column(
        mask_member(documents_df, "a", policy, "ANYONE"), "masked_body"
    )
    assert list(map(json.loads, masked_bodies)) == [{"a": policy.mask}] * 2


def test_exported_document_uses_mapped_keys_and_omits_nulls(spark, tmp_path):
    base_trip = {
        "starttime": parse_timestamp("2024-03-10 02:30:00"),
        "start_station_id": "448",
    }
    trips_df = create_df(
        spark, "trips", [base_trip | {"duration": 9, "user_name": "Ann"}, base_trip]
    )
    field_mapping = {"seconds": "duration", "by": {"name": "user_name"}}
    nested_df = nesting.nest_by_station_day(trips_df, field_mapping)
    write_documents(nesting.to_documents(nested_df, "dock"), str(tmp_path / "out"))
    (line,) = "".join(
        path.read_text() for path in tmp_path.glob("out/*.json")
    ).splitlines()
    assert json.loads(line) == {
        "dock": "448",
        "day": "2024-03-10 00:00:00.000000",
        "trips": [{"by": {}}, {"seconds": 9, "by": {"name": "Ann"}}],
    }


def test_fallback_parser_matches_stdlib_on_random_input():
    rng, valid_count = random.Random(1), 0
    fragments = [
        *"{}[],: -01.e",
        '"a"',
        '"a":',
        '{"a":',
        "[]",
        "null",
        '"\\u00e9"',
        '"\\x"',
        '"\t"',
    ]
    for _ in range(50_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(7)))
        try:
            actual = json.loads(only_members(text, {"a", "é"}))
            valid_count += 1
        except ValueError:
            actual = INVALID
        assert actual == parsed(text)
    assert valid_count > 1000


def test_fields_exceeding_spark_limits_do_not_drop_documents(spark):
    edge_case_fields = [
        '"deep": ' + "[" * 1001 + "]" * 1001,
        '"long": ' + "7" * 1001,
        f'"{"k" * 50_001}": 1',
        f'"huge": "{"x" * 20_000_001}"',
        '"stationName": "overridden"',
    ]
    valid_fields = (
        '"stationName": 448, "trips": [{"duration": 2.5, "userbirthYear": 1}]'
    )
    texts = [f"{{{field}, {valid_fields}}}" for field in edge_case_fields]
    documents_df = create_df(
        spark, "station_docs", enumerate([*texts, texts[0][:-1], "[" * 100_000])
    )
    trips_df = flatten_trips(parse_bodies(documents_df), "doc_id")
    assert to_multiset(
        trips_df.select("doc_id", "start_station", "duration")
    ) == to_multiset((doc_id, "448", 3) for doc_id in range(5))
    assert to_multiset(describe_documents(documents_df).select("is_object")) == {
        (True,): 5,
        (False,): 2,
    }
    masked_df = mask_member(documents_df, "userbirthYear", PERSONAL_DATA, "DEVELOPER")
    assert [row.masked_body for row in sorted(masked_df.collect())] == [
        *(text.replace('Year": 1', 'Year": "****"') for text in texts),
        *(None, None),
    ]


def test_valid_json_exceeding_depth_limit_raises(spark):
    def create_nested_df(depth):
        return create_df(
            spark, "station_docs", [(1, '{"trips": ' + "[" * depth + "]" * depth + "}")]
        )

    with pytest.raises(
        PySparkException, match="valid JSON document is too large or too deep"
    ):
        describe_documents(create_nested_df(1001)).collect()
    with pytest.raises(PySparkException, match="valid JSON document is too deep"):
        profile_json_paths(create_nested_df(20_000)).collect()
    assert profile_json_paths(create_nested_df(10_500)).count() == 10_501
    assert profile_json_paths(
        create_df(spark, "station_docs", [(1, "[" * 100_000)])
    ).isEmpty()


def test_large_station_day_is_exported_as_one_document(spark, tmp_path):
    trips = [
        {"start_station_id": "448", "starttime": parse_timestamp("2024-01-01")}
    ] * 100_001
    result_df = documents_round_trip(spark, write_tables(tmp_path, {"trips": trips}))
    assert result_df.count() == 100_001
    assert spark.read.text(result_df.inputFiles()).count() == 1


def test_paginated_documents_include_page_number(spark):
    pages_df = nesting.nest_with_pagination(
        create_df(spark, "trips", [{}] * 3), nesting.TRIP_COMPACT, 2
    )
    assert sorted(column(nesting.to_documents(pages_df, "station"), "page")) == [0, 1]
