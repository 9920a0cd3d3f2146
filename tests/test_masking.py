"""Tests for column-level and tag-based masking policies."""

import pytest

from spokehouse.operators.masking import PERSONAL_DATA, MaskingPolicy, TableMasks
from spokehouse.schemas import CONTACTS, TRIPS
from spokehouse.sources import catalog
from spokehouse.sources.masked_tables import (
    load_masks,
    publish_masked_view,
    read_as_role,
    save_masks,
    set_tag_policy,
)
from spokehouse.sources.tracked_table import TrackedTable
from spokehouse.streaming.job import ParquetAppendJob
from spokehouse.workspace import create_scratch_database
from tests.support import column, create_df

VALUES = ["F", "", None]
MASKED = ["****"] * 3


@pytest.fixture
def masks():
    return TableMasks(TRIPS)


@pytest.fixture
def genders(spark, masks):
    trips_df = create_df(spark, "trips", [{"gender": value} for value in VALUES])
    return lambda role: column(masks.seen_by(role, trips_df), "gender")


def test_only_allowed_roles_see_unmasked_values(masks, genders):
    masks.set_policy("GENDER", PERSONAL_DATA)
    for role in ("ANALYST", "SYSADMIN", "SECURITYADMIN", "ACCOUNTADMIN"):
        assert genders(role) == VALUES
    for role in ("DEVELOPER", "analyst", "", None):
        assert genders(role) == MASKED
    masks.unset_policy("gender")
    assert genders("DEVELOPER") == VALUES


def test_tag_masking_requires_column_tag_and_tag_policy(masks, genders):
    masks.set_tag("gender", "Secret")
    assert genders("DEVELOPER") == VALUES
    masks.set_tag_policy("secret", PERSONAL_DATA)
    assert genders("DEVELOPER") == MASKED
    masks.unset_tag("gender", "SECRET")
    assert genders("DEVELOPER") == VALUES
    masks.set_tag("gender", "secret")
    masks.unset_tag_policy("secret")
    assert genders("DEVELOPER") == VALUES


def test_all_tag_policies_must_allow_role_unless_column_policy_overrides(
    masks, genders
):
    for tag, policy in {
        "wide": PERSONAL_DATA,
        "narrow": MaskingPolicy(("SYSADMIN",)),
    }.items():
        masks.set_tag("gender", tag)
        masks.set_tag_policy(tag, policy)
    assert (genders("SYSADMIN"), genders("ANALYST")) == (VALUES, MASKED)
    masks.set_policy("gender", PERSONAL_DATA)
    assert genders("ANALYST") == VALUES


@pytest.mark.parametrize("name", ["duration", "gendre"])
def test_policy_requires_existing_string_column(masks, name):
    with pytest.raises(ValueError, match=name):
        masks.set_policy(name, PERSONAL_DATA)


def test_view_masks_by_role_and_reflects_base_table_inserts(spark, masks):
    database = create_scratch_database(spark, "test")
    catalog.create_table(spark, f"{database}.trips", TRIPS)
    masks.set_policy("gender", MaskingPolicy(("ANALYST",), mask="it's \\ {hidden}"))
    save_masks(spark, f"{database}.trips", masks)
    for role in ("ANALYST", "DEVELOPER"):
        publish_masked_view(spark, f"{database}.trips", role, f"{database}.{role}")
    catalog.insert_into(
        f"{database}.trips", create_df(spark, "trips", [{"gender": "F"}])
    )
    assert column(spark.table(f"{database}.analyst"), "gender") == ["F"]
    assert column(spark.table(f"{database}.developer"), "gender") == [
        "it's \\ {hidden}"
    ]


def test_saved_masks_apply_in_new_sessions(spark, masks):
    table = f"{create_scratch_database(spark, 'test')}.trips"
    catalog.create_table_as(
        table, create_df(spark, "trips", [{"gender": "F", "user_name": "Ann"}])
    )

    def read_as_developer():
        return (
            read_as_role(spark.newSession(), table, "DEVELOPER")
            .select("gender", "user_name")
            .first()
        )

    assert read_as_developer() == ("F", "Ann")
    masks.set_policy("gender", MaskingPolicy((), mask="it's \\ é"))
    masks.set_tag_policy("secret", PERSONAL_DATA)
    save_masks(spark, table, masks)
    assert read_as_developer() == ("it's \\ é", "Ann")
    reloaded_masks = load_masks(spark, table)
    reloaded_masks.unset_policy("gender")
    reloaded_masks.set_tag("user_name", "secret")
    save_masks(spark, table, reloaded_masks)
    assert read_as_developer() == ("F", "****")


def test_exported_files_contain_no_protected_values(spark, tmp_path):
    masks = TableMasks(CONTACTS)
    masks.set_policy("email", PERSONAL_DATA)
    source = TrackedTable(spark, str(tmp_path / "in"), CONTACTS)
    # The email address is synthetic test data.
    source.append(
        create_df(spark, "contacts", [{"id": "plain-id", "email": "hidden@x.test"}])
    )
    ParquetAppendJob(
        masks.seen_by("DEVELOPER", source.stream()), str(tmp_path / "out")
    ).run()
    output_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("out/**/*") if path.is_file()
    )
    assert b"plain-id" in output_bytes
    assert b"hidden" not in output_bytes


def test_tag_policy_change_propagates_to_all_tables(spark):
    database = create_scratch_database(spark, "test")
    tables = {name: f"{database}.{name}" for name in ("trips", "contacts")}

    def read_genders():
        return [
            read_as_role(spark.newSession(), name, "DEV").first().gender
            for name in tables.values()
        ]

    set_tag_policy(spark, database, "Secret", PERSONAL_DATA)
    for name, table in tables.items():
        catalog.create_table_as(table, create_df(spark, name, [{"gender": "F"}]))
        masks = load_masks(spark, table)
        masks.set_tag("gender", "secret")
        save_masks(spark, table, masks)
    assert read_genders() == ["****"] * 2
    set_tag_policy(spark, database, "secret", MaskingPolicy((), mask="?"))
    assert read_genders() == ["?"] * 2
    set_tag_policy(spark, database, "SECRET", None)
    assert read_genders() == ["F"] * 2
