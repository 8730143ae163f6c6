"""Tests for the completeness of the clinic model and the rejection of invalid model definitions."""

from collections import Counter
from graphlib import CycleError

import pytest

from wardgate.model import Field, Model, Table
from wardgate.model.checks import Positive
from wardgate.model.clinic import CLINIC

ID = Field("id", "bigint", required=True)


def test_clinic_model_has_expected_tables_and_constraints():
    fields = [field for table in CLINIC for field in table.fields]
    assert (len(CLINIC.names), len(fields), len(CLINIC.foreign_keys)) == (20, 86, 24)
    assert sum(field.unique for field in fields) == 7
    assert sum(field.required for field in fields) == 50
    assert sum(field.width is not None for field in fields) == 26
    assert sum(field.default is not None for field in fields) == 3
    assert sum(len(table.checks) for table in CLINIC) == 12
    assert sum(table.is_bridge for table in CLINIC) == 5
    assert sum(table.is_value_list for table in CLINIC) == 3
    assert [table.name for table in CLINIC if table.is_extension] == ["patient_payment"]


def test_tables_are_topologically_sorted():
    assert Counter(map(CLINIC.level, CLINIC.names)) == {0: 4, 1: 4, 2: 1, 3: 8, 4: 3}
    assert all(
        CLINIC.number(fk.parent) < CLINIC.number(fk.table) for fk in CLINIC.foreign_keys
    )


def test_ancestors_and_descendants():
    assert CLINIC.with_ancestors(["reviews"]) == [
        "departments",
        "nurse",
        "patients",
        "reviews",
    ]
    assert CLINIC.with_descendants("reviews") == ["reviews", "reviews_comment"]
    assert len(CLINIC.with_descendants("patients")) == 12


def test_rejects_nullable_primary_key():
    with pytest.raises(ValueError, match="must be required"):
        Table("things", (Field("id", "bigint"),))


def test_rejects_check_on_unknown_column():
    with pytest.raises(ValueError, match="unknown columns"):
        Table("things", (ID,), (Positive("ck_price", ("price",)),))


def test_rejects_foreign_key_without_parent_table():
    with pytest.raises(ValueError, match="one-column key"):
        Model([Table("things", (ID, Field("box_id", "bigint", parent="boxes")))])


def test_rejects_foreign_key_cycle():
    with pytest.raises(CycleError):
        Model([Table("boxes", (ID, Field("box_id", "bigint", parent="boxes")))])
