"""Boundary tests for each validation rule, using otherwise valid rows."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.model import Field, Table
from wardgate.model.clinic import DOB_IN_PAST, CLINIC, REFERENCE_TIME, VALID_GENDER
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.row_rules import failing_rows
from wardgate.operators.validate import admit, validate_table

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)

# The (passing, failing) values for each check. The card numbers are synthetic.
CHECK_CASES = {
    ("staff", "ck_role"): (
        [(True, False, False), (False, False, None), (True, True, None)],
        [(False, False, False), (True, True, False), (True, True, True)],
    ),
    ("appointments", "chk_status"): (
        [(False, False, False), (False, True, False), (True, True, None)],
        [(True, True, False), (True, True, True)],
    ),
    ("doctors", "ck_email"): ([("a@b",), ("@",), (None,)], [("ab",), ("",)]),
    ("nurse", "ck_gender"): ([("Female",), ("male ",)], [(" Male",), ("M",), ("",)]),
    ("patients", "ck_dob"): (
        [(date(2024, 12, 31),), (date(2025, 1, 1),)],
        [(date(2025, 1, 2),)],
    ),
    ("prescriptions", "chk_expiry_date"): (
        [(DAY, NEXT_DAY), (None, DAY), (DAY, None)],
        [(DAY, DAY), (NEXT_DAY, DAY)],
    ),
    ("payment_methods", "chk_amount"): (
        [(Decimal("0.01"),), (None,)],
        [(Decimal(0),), (Decimal(-1),)],
    ),
    ("payment_methods", "chk_credit_card_length"): (
        [("0" * 16,), ("x" * 16,), ("0" * 16 + " ",), (None,)],
        [("0" * 15,), ("0" * 15 + " ",), ("0" * 17,), ("",)],
    ),
    ("reviews", "ck_rating"): ([(1,), (5,), (None,)], [(0,), (6,)]),
}

CODE = Field("code", "string", 3, unique=True)
ITEMS = Table(
    "items",
    (
        Field("id", "bigint", required=True),
        CODE,
        Field("box", "bigint", parent="boxes"),
        Field("size", "int", required=True, default=1),
    ),
)
INPUT_COLUMNS = ("id", "code", "box", "raw_size")


def create_conformed_items(spark, cases):
    return conform_to_schema(
        create_df(
            spark,
            "id bigint, code string, box bigint, size string",
            [c[:4] for c in cases],
        ),
        ITEMS,
    )


@pytest.fixture
def boxes(spark):
    return {"boxes": create_df(spark, "id bigint", [(7,)])}


@pytest.mark.parametrize(("table", "rule"), CHECK_CASES)
def test_check_fails_only_when_predicate_is_false(spark, table, rule):
    check = next(check for check in CLINIC[table].checks if check.rule == rule)
    types = {field.name: field.sql_type for field in CLINIC[table].fields}
    passing, failing = CHECK_CASES[table, rule]
    df = create_df(
        spark,
        ", ".join(f"{name} {types[name]}" for name in check.columns),
        passing + failing,
    )
    assert_rows_equal(failing_rows(df, check, REFERENCE_TIME), failing)


def test_dob_must_be_strictly_before_reference_time(spark):
    df = create_df(spark, "dob date", [(DAY,)])
    assert failing_rows(df, DOB_IN_PAST, datetime(2024, 1, 1)).count() == 1
    assert (
        failing_rows(df, DOB_IN_PAST, datetime(2024, 1, 1, microsecond=1)).count() == 0
    )


def test_allowed_values_check_can_be_case_sensitive(spark):
    df = create_df(spark, "gender string", zip(["Male ", "male"]))
    assert_rows_equal(
        failing_rows(df, replace(VALID_GENDER, case_sensitive=True), REFERENCE_TIME),
        [("male",)],
    )


def test_default_applies_only_to_omitted_column(spark):
    omitted_df = conform_to_schema(create_df(spark, "id bigint", [(1,)]), ITEMS)
    explicit_null_df = conform_to_schema(
        create_df(spark, "id bigint, size int", [(1, None)]), ITEMS
    )
    assert collect_rows(omitted_df.select(ITEMS.columns)) == [(1, None, None, 1)]
    assert collect_rows(explicit_null_df.select(ITEMS.columns)) == [
        (1, None, None, None)
    ]


def test_validate_table_reports_all_violations_per_row(spark, boxes):
    expected = [
        (0, "abc  ", 7, "1", []),
        (-1, "", None, "1", []),
        (1, "long", 8, None, ["fk_box", "len_code", "nn_size", "pk"]),
        (1, "X ", 7, "one", ["pk", "type_size", "uq_code"]),
        (None, "x", 7, "1", ["nn_id", "uq_code"]),
        (None, None, 7, "1", ["nn_id"]),
    ]
    df = create_conformed_items(spark, expected)
    assert_rows_equal(
        validate_table(df, ITEMS, boxes, REFERENCE_TIME).select(
            *INPUT_COLUMNS, "violations"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("options", "colliding"),
    [
        ({}, [1, 2, 3, 4]),
        ({"nulls_distinct": True}, [1, 2]),
        ({"case_sensitive": True}, [3, 4]),
    ],
)
def test_unique_constraint_options(spark, options, colliding):
    table = Table("items", (ITEMS.fields[0], replace(CODE, **options)))
    df = create_df(
        spark, "id bigint, code string", [(1, "a"), (2, "A"), (3, None), (4, None)]
    )
    assert_rows_equal(
        validate_table(df, table, {}, REFERENCE_TIME)
        .filter("size(violations) > 0")
        .select("id"),
        zip(colliding),
    )


def test_admit_stops_at_first_failed_stage_and_keeps_valid_row_with_same_key(
    spark, boxes
):
    expected = [
        (1, "long", 8, "one", "type", ["type_size"]),
        (1, "long", 8, "1", "row", ["len_code"]),
        (1, "old", 8, "1", "parent", ["fk_box"]),
        (1, "OLD", 7, "1", "stored", ["uq_code"]),
        (1, "new", 7, "1", None, None),
        (2, None, 7, "1", "stored", ["uq_code"]),
        (3, "two", 7, "1", "key", ["pk", "uq_code"]),
        (3, "two", 7, "1", "key", ["pk", "uq_code"]),
    ]
    stored_df = conform_to_schema(
        create_df(spark, "id bigint, code string", [(8, "old"), (9, None)]), ITEMS
    )
    batch_df = create_conformed_items(spark, expected)
    validated_df = admit(batch_df, ITEMS, boxes, REFERENCE_TIME, stored_df)
    assert_rows_equal(
        validated_df.select(*INPUT_COLUMNS, "stage", "violations"), expected
    )
