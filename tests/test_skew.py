"""Test that tasks stay balanced when one hot key, or duplicates of one row, make up a third of a table."""

from datetime import timedelta
from statistics import median

import pytest

from tests.support.extracts import (
    DECEMBER,
    appointment,
    doctor,
    patient,
    request,
    make_visit,
    write_extracts,
)
from tests.support.shuffles import collect_shuffle_row_counts

NUM_ROWS = 450_000
NUM_BOOKINGS = 30_000
TEXTS, DIAGNOSES = 5000, 100


def make_unskewed_appointment(appointment_id: int) -> dict:
    return appointment(
        appointment_id,
        patient_id=appointment_id * 7 % 20_200,
        doctor_id=appointment_id % 1510,
    )


@pytest.fixture(scope="module")
def shuffles(spark, tmp_path_factory) -> dict[str, list[list[int]]]:
    def write_input(**tables) -> str:
        parents = {
            "patients": map(patient, range(20_000)),
            "doctors": map(doctor, range(1500)),
        }
        return write_extracts(tmp_path_factory.mktemp("skewed"), **parents, **tables)

    duplicates_dir = write_input(
        appointments=(
            make_unskewed_appointment(n if n % 3 else 1) for n in range(NUM_ROWS)
        )
    )
    hot_key = {"patient_id": 1}
    hot_patient_dir = write_input(
        appointments=(
            make_unskewed_appointment(n) | ({} if n % 3 else hot_key)
            for n in range(NUM_ROWS)
        )
    )
    bookings = (
        appointment(n if n % 3 else 1, booked_at=DECEMBER + timedelta(seconds=n))
        for n in range(NUM_BOOKINGS)
    )
    hot_id_dir = write_input(
        appointments=bookings, change_requests=[request(1, "appointments", "delete", 1)]
    )
    labelled = [("ache", f"kind {n}") for n in range(DIAGNOSES)] * 30 + [
        ("cough", "flu")
    ] * 60 * DIAGNOSES
    visits = enumerate(labelled + [(f"ache {n}", None) for n in range(TEXTS)])
    hot_symptom_dir = write_input(
        medical_records=(
            make_visit(n, 1, symptoms=text, diagnosis=label)
            for n, (text, label) in visits
        )
    )
    inputs = dict.fromkeys(
        ["load_model", "validate_appointments", "join_parent"], duplicates_dir
    )
    inputs |= dict.fromkeys(
        ["orphan_references", "approx_orphan_screen", "audit_summary"], hot_patient_dir
    )
    inputs["suggest_diagnosis"] = hot_symptom_dir
    return collect_shuffle_row_counts(
        tmp_path_factory.mktemp("events"),
        inputs | {"stream_booking_amendments": hot_id_dir},
    )


@pytest.mark.parametrize("job", ["load_model", "validate_appointments", "join_parent"])
def test_duplicate_rows_are_not_shuffled_to_one_task(shuffles, job):
    assert max(map(max, shuffles[job])) < NUM_ROWS / 10


@pytest.mark.parametrize("job", ["load_model", "validate_appointments"])
def test_validation_shuffles_fewer_rows_than_it_reads(shuffles, job):
    assert sum(map(sum, shuffles[job])) < NUM_ROWS


@pytest.mark.parametrize(
    "job", ["orphan_references", "approx_orphan_screen", "audit_summary"]
)
def test_hot_foreign_key_does_not_skew_shuffles(shuffles, job):
    large_shuffles = [
        row_counts for row_counts in shuffles[job] if sum(row_counts) > NUM_ROWS / 100
    ]
    assert large_shuffles and all(
        max(row_counts) <= 3 * median(row_counts) for row_counts in large_shuffles
    )


def test_hot_id_is_spread_across_streaming_state_partitions(shuffles):
    assert max(map(max, shuffles["stream_booking_amendments"])) < NUM_BOOKINGS / 8


def test_text_is_not_shuffled_once_per_candidate_diagnosis(shuffles):
    assert sum(map(sum, shuffles["suggest_diagnosis"])) < TEXTS * DIAGNOSES / 4
