"""Tests for the output and idempotency of the jobs that apply change requests."""

from random import Random
from unittest.mock import Mock

import pytest

from tests.support import by_hand
from tests.support.extracts import (
    appointment,
    doctor,
    insert,
    patient,
    make_payment,
    request,
    make_visit,
    write_extracts,
)
from tests.support.results import assert_rows_equal, configured, collect_rows
from wardgate.model.clinic import CLINIC, REFERENCE_TIME, FEED_TABLES
from wardgate.operators import commits, sequential
from wardgate.operators.audit import rule_summary
from wardgate.plans import changes, identity, loading
from wardgate.plans.changes.updates import LAST_REPLAYED_METADATA_KEY
from wardgate.sources.store import Store


def column(store: Store, table: str, column_name: str) -> list:
    return sorted(value for (value,) in collect_rows(store[table].select(column_name)))


def test_late_arriving_parent_releases_quarantined_descendants_exactly_once(
    spark, tmp_path, output_dir
):
    input_dir = write_extracts(
        tmp_path / "in",
        doctors=[doctor(1)],
        patients=[patient(1)],
        medical_records=[
            make_visit(1, 1),
            make_visit(1, 2),
            make_visit(2, 2),
            make_visit(3, 2),
            make_visit(3, 2),
            make_visit(4, 3),
        ],
        medic_doctors=[(2, 1), (3, 1)],
        change_requests=[
            insert(1, "appointments", appointment(1, patient_id=2)),
            insert(2, "patients", patient(2)),
            insert(3, "patients", patient(3, gender="M")),
        ],
    )
    first_run_df = changes.requeue_quarantine(spark, input_dir, output_dir).filter(
        "rows_offered > 0"
    )
    assert_rows_equal(
        first_run_df,
        [("medical_records", 5, 1, 1, 1, 2), ("medic_doctors", 2, 1, 1, 0, 0)],
    )
    second_run_df = changes.requeue_quarantine(spark, input_dir, output_dir).filter(
        "rows_offered > 0"
    )
    assert_rows_equal(
        second_run_df,
        [("medical_records", 1, 0, 1, 0, 0), ("medic_doctors", 1, 0, 1, 0, 0)],
    )

    store = Store(spark, output_dir)
    assert (
        column(store, "patients", "patient_id")
        == column(store, "medical_records", "medical_record_id")
        == [1, 2]
    )
    assert column(store, "appointments", "patient_id") == [2]
    assert column(store, "refused_inserts/patients", "violations") == [["ck_gender"]]
    assert column(store, "quarantine/medical_records", "stage") == [
        "key",
        "key",
        "parent",
        "stored",
    ]
    assert (
        rule_summary(store, CLINIC, REFERENCE_TIME)
        .filter("rows_violating > 0")
        .isEmpty()
    )


def test_update_batches_allow_email_swaps_and_are_rejected_atomically(
    spark, tmp_path, output_dir
):
    input_dir = write_extracts(
        tmp_path / "in",
        doctors=[doctor(1), doctor(2)],
        change_requests=[
            request(1, "doctors", "update", 1, batch_id=1, email=doctor(2)["email"]),
            request(2, "doctors", "update", 2, batch_id=1, email=doctor(1)["email"]),
            request(3, "doctors", "update", 1, batch_id=2, first_name="Ti"),
            request(4, "doctors", "update", 2, batch_id=2, email="nowhere"),
            request(
                5, "doctors", "update", 1, batch_id=3, email=doctor(2)["email"].upper()
            ),
        ],
    )
    verdicts_df = changes.admit_updates(spark, input_dir, output_dir).select(
        "batch_id", "violations", "rows_changed"
    )
    assert_rows_equal(
        verdicts_df, [(1, [], 2), (2, ["ck_email"], 0), (3, ["uq_email"], 0)]
    )
    store = Store(spark, output_dir)
    assert_rows_equal(
        store["accepted_updates/doctors"].select(
            "batch_id", "doctor_id", "first_name", "email"
        ),
        [(1, 1, "Do", doctor(2)["email"]), (1, 2, "Do", doctor(1)["email"])],
    )
    assert column(store, "refused_updates/doctors", "change_id") == [3, 4, 5]


def test_individually_valid_but_conflicting_batches_are_resolved_in_order(
    spark, tmp_path, output_dir
):
    input_dir = write_extracts(
        tmp_path / "in",
        doctors=[doctor(1), doctor(2)],
        change_requests=[
            request(1, "doctors", "update", 1, batch_id=1, phone_number=7),
            request(2, "doctors", "update", 2, batch_id=2, phone_number=7),
            request(3, "doctors", "update", 1, batch_id=3, first_name="Ti"),
        ],
    )
    first_run_df, second_run_df = (
        changes.commit_updates(spark, input_dir, output_dir).select(
            "batch_id", "outcome"
        )
        for _ in range(2)
    )
    assert_rows_equal(
        first_run_df, [(1, "committed"), (2, "refused"), (3, "committed")]
    )
    assert_rows_equal(second_run_df, [])
    assert column(
        Store(spark, output_dir), "refused_commits/doctors", "violations"
    ) == [["uq_phone_number"]]
    doctors_df = Store(spark, output_dir)["doctors"].select(
        "first_name", "phone_number"
    )
    assert_rows_equal(doctors_df, [("Ti", 7), ("Do", doctor(2)["phone_number"])])


def assert_commit_matches_reference(spark, input_dir, output_dir):
    reference_db = by_hand.Database(input_dir)
    expected = by_hand.commit_updates(reference_db)
    assert {outcome for _, _, outcome, _ in expected} == {"committed", "refused"}
    assert_rows_equal(changes.commit_updates(spark, input_dir, output_dir), expected)
    for name in ("staff", "appointments"):
        assert_rows_equal(
            Store(spark, output_dir)[name],
            [tuple(row.values()) for row in reference_db.rows[name].values()],
        )


def test_many_batches_on_one_row_are_resolved_in_a_single_pass(
    spark, tmp_path, output_dir, monkeypatch
):
    rng = Random(1)
    flags = ["confirmed", "completed", "canceled"]
    change_log = [
        request(
            change_id,
            "appointments",
            "update",
            1,
            batch_id=change_id,
            **{rng.choice(flags): rng.random() < 0.5},
        )
        for change_id in range(1000)
    ]
    initial_appointment = appointment(1, **dict.fromkeys(flags, False))
    input_dir = write_extracts(
        tmp_path / "in", appointments=[initial_appointment], change_requests=change_log
    )
    one_pass_spy = Mock(wraps=commits._one_pass)
    monkeypatch.setattr(commits, "_one_pass", one_pass_spy)
    assert_commit_matches_reference(spark, input_dir, output_dir)
    assert one_pass_spy.call_count <= len(FEED_TABLES)


def test_batches_with_role_and_phone_conflicts_are_resolved_in_chunks(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(commits, "CHAIN_STRETCH", 250)
    rng = Random(2)
    roles = {"accountant": True, "admin": False, "receptionist": False}
    staff = [
        {
            "staff_id": staff_id,
            "staff_name": "Ut",
            "phone_number": f"p{staff_id}",
            **roles,
        }
        for staff_id in range(30)
    ]
    phones = [None, *(f"{prefix}{number}" for prefix in "pP" for number in range(70))]
    change_log = []
    for batch_id in rng.sample(range(1000), 400):
        for row_key in rng.sample(range(31), rng.choice([1, 1, 2, 3])):
            updated_roles = rng.sample(list(roles), rng.randrange(3))
            cells = {
                role: rng.choice([True, False, False, None]) for role in updated_roles
            }
            cells |= rng.choice(
                [
                    {},
                    {"phone_number": rng.choice(phones)},
                    {"staff_name": f"Ut {batch_id}"},
                ]
            )
            change_log.append(
                request(
                    len(change_log),
                    "staff",
                    "update",
                    row_key,
                    batch_id=batch_id,
                    **cells,
                )
            )
    assert_commit_matches_reference(
        spark,
        write_extracts(tmp_path / "in", staff=staff, change_requests=change_log),
        output_dir,
    )


def test_commit_rewrites_only_files_containing_changed_rows(
    spark, tmp_path, output_dir
):
    change_log = [
        request(1, "appointments", "update", 5, confirmed=True),
        request(2, "appointments", "rekey", 25) | {"new_key": 1000},
        request(3, "appointments", "delete", 45),
        request(4, "appointments", "delete", None),
    ]
    input_dir = write_extracts(
        tmp_path / "in",
        appointments=map(appointment, range(60)),
        change_requests=change_log,
    )
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        loading.load_model(spark, input_dir, output_dir)
    for job in (
        changes.commit_updates,
        changes.commit_key_changes,
        changes.commit_deletes,
    ):
        files_before = set(Store(spark, output_dir)["appointments"].inputFiles())
        verdicts_df = job(spark, input_dir, output_dir)
        files_after = set(Store(spark, output_dir)["appointments"].inputFiles())
        assert len(files_before) >= 6 and len(files_before - files_after) == 1
    assert_rows_equal(
        verdicts_df.select("change_id", "verdict"), [(3, "allowed"), (4, "not_found")]
    )
    expected = [
        (row_key, row_key == 5 or None)
        for row_key in [*range(60), 1000]
        if row_key not in (25, 45)
    ]
    assert_rows_equal(
        Store(spark, output_dir)["appointments"].select("appointment_id", "confirmed"),
        expected,
    )
    assert (
        loading.audit_loaded_model(spark, input_dir, output_dir)
        .filter("rows_violating > 0")
        .isEmpty()
    )


def test_erasure_removes_patients_from_stored_and_quarantine_tables(
    spark, tmp_path, output_dir
):
    input_dir = write_extracts(
        tmp_path / "in",
        doctors=[doctor(1)],
        patients=[patient(1), patient(2, gender="M"), patient(3)],
        medical_records=[
            make_visit(1, 1),
            make_visit(2, 2),
            make_visit(3, 3),
            make_visit(3, 1, visit_date=None),
            make_visit(4, 9),
        ],
        medic_doctors=[(1, 1), (2, 1), (3, 1), (4, 1)],
        change_requests=[
            request(1, "patients", "delete", 1),
            request(2, "patients", "delete", 2),
        ],
    )
    reports = (
        changes.erase_stored_patients(spark, input_dir, output_dir) for _ in range(2)
    )
    first_run_df, second_run_df = (
        report_df.filter("rows_removed > 0") for report_df in reports
    )
    expected_counts = [
        (name, 2, 1, 1)
        for name in (
            "patients",
            "medical_records",
            "medic_doctors",
            "quarantine/medic_doctors",
        )
    ]
    assert_rows_equal(
        first_run_df,
        [
            *expected_counts,
            ("quarantine/patients", 1, 1, 0),
            ("quarantine/medical_records", 3, 2, 1),
        ],
    )
    assert second_run_df.isEmpty()
    assert collect_rows(Store(spark, output_dir)["medic_doctors"]) == [(3, 1)]
    assert (
        loading.audit_loaded_model(spark, input_dir, output_dir)
        .filter("rows_violating > 0")
        .isEmpty()
    )


def test_delete_links_matches_on_normalised_keys(spark, tmp_path, output_dir):
    links = {
        "patient_phone": [(1, "ext A"), (1, "ext B"), (2, "ext A")],
        "patients_doctors": [(1, 1), (2, 1)],
    }
    input_dir = write_extracts(
        tmp_path / "in", doctors=[doctor(1)], patients=[patient(1), patient(2)], **links
    )
    loading.load_model(spark, input_dir, output_dir)
    deletes_dir = write_extracts(
        tmp_path / "list",
        patient_phone=[(1, "EXT a "), (1, "ext a"), (2, None), (3, "x")],
        patients_doctors=[(2, 1)],
    )
    first_run_df, second_run_df = (
        changes.delete_links(spark, deletes_dir, output_dir).filter("rows_removed > 0")
        for _ in range(2)
    )
    assert_rows_equal(
        first_run_df, [("patient_phone", 3, 1, 2), ("patients_doctors", 2, 1, 1)]
    )
    assert second_run_df.isEmpty()
    assert_rows_equal(
        Store(spark, output_dir)["patient_phone"], links["patient_phone"][1:]
    )


def test_patient_upsert_is_idempotent(spark, odd_clinic, output_dir):
    upserted_rows = collect_rows(
        changes.upsert_patients(spark, odd_clinic, output_dir).drop("outcome")
    )
    changes.upsert_patients(spark, odd_clinic, output_dir)
    store = Store(spark, output_dir)
    assert_rows_equal(store["patients"], upserted_rows)
    assert set(column(store, "skipped_upserts/patients", "stage")) == {
        "cells",
        "type",
        "row",
    }
    assert set(column(store, "refused_upserts/patients", "stage")) == {"row", "parent"}


def test_replay_resumes_from_checkpoint_and_rejects_late_changes(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(sequential, "BLOCK_SIZE", 2)
    change_log = [
        request(10, "appointments", "update", 1, canceled=True),
        request(11, "appointments", "update", 1, confirmed=False),
        request(12, "appointments", "update", 1, canceled=True),
        request(13, "appointments", "insert", 1),
        request(14, "appointments", "delete", 1, ward=3),
        request(20, "appointments", "update", 1, completed=True),
        request(21, "appointments", "insert", 1, appointment_time="00:01"),
    ]

    def replay(dir_name: str, requests: list[dict]) -> list[tuple]:
        initial_appointments = [
            appointment(1, confirmed=True, completed=False, canceled=False)
        ]
        input_dir = write_extracts(
            tmp_path / dir_name,
            appointments=initial_appointments,
            change_requests=requests,
        )
        return collect_rows(
            changes.replay_appointment_changes(spark, input_dir, output_dir)
        )

    assert replay("early", change_log[:5]) == []
    late_request = request(5, "appointments", "insert", 2)
    assert replay("whole", [*change_log, *change_log, late_request]) == [
        (1, 60_000_000, None, None, None, None, None, None, 4)
    ]
    store = Store(spark, output_dir)
    assert store.notes[LAST_REPLAYED_METADATA_KEY] == 21
    assert_rows_equal(
        store["refused_changes/appointments"].select("change_id", "violations"),
        [(10, ["chk_status"]), (13, ["pk"]), (20, ["unknown_key"]), (5, ["late"])],
    )


def test_rejected_doctor_does_not_block_later_inserts_and_rerun_is_idempotent(
    spark, tmp_path, output_dir
):
    candidates = [doctor(1), doctor(2, email=doctor(1)["email"]), doctor(2), doctor(9)]
    requests = [
        insert(change_id, "doctors", row)
        for change_id, row in enumerate(candidates, start=1)
    ]
    input_dir = write_extracts(
        tmp_path / "in", doctors=[doctor(9)], change_requests=requests
    )
    for _ in range(2):
        assert_rows_equal(
            changes.admit_doctors_in_order(spark, input_dir, output_dir),
            [
                (1, 1, "accepted", None),
                (2, 2, "lost", 1),
                (3, 2, "accepted", None),
                (4, 9, "stored", None),
            ],
        )
    assert column(Store(spark, output_dir), "doctors", "doctor_id") == [1, 2, 9]


@pytest.fixture
def small_clinic(spark, tmp_path):
    """Write extracts where patient 1 has a visit and a payment, and its duplicate, patient 2, has neither."""
    shared_fields = {"last_name": "La", "address": "1 Elm Way"}
    return write_extracts(
        tmp_path / "in",
        patients=[patient(1, **shared_fields), patient(2, **shared_fields), patient(3)],
        medical_records=[make_visit(1, 1), make_visit(2, 3)],
        medic_doctors=[(1, 1), (2, 1)],
        payment_methods=[make_payment(1)],
        patient_payment=[(1, 1)],
        change_requests=[
            request(1, "patients", "delete", 1),
            request(2, "patients", "delete", 2),
            request(3, "patients", "rekey", 1) | {"new_key": 11},
            request(4, "patients", "rekey", 2) | {"new_key": 12},
        ],
    )


def test_only_unreferenced_rows_are_deleted_or_rekeyed(spark, small_clinic, output_dir):
    changes.restrict_delete(spark, small_clinic, output_dir)
    changes.restrict_key_update(spark, small_clinic, output_dir)
    store = Store(spark, output_dir)
    assert column(store, "after_deletes/patients", "patient_id") == [1, 3]
    assert column(store, "refused_deletes", "blocking_tables") == [
        ["medical_records", "patient_payment"]
    ]
    assert column(store, "after_rekeys/patients", "patient_id") == [1, 3, 12]
    assert column(store, "refused_rekeys", "verdict") == ["referenced"]


def test_applying_full_change_log_keeps_stored_model_valid(
    spark, odd_clinic, output_dir
):
    changes.admit_inserts(spark, odd_clinic, output_dir)
    changes.commit_updates(spark, odd_clinic, output_dir)
    for job in (changes.commit_key_changes, changes.commit_deletes):
        verdicts_df = job(spark, odd_clinic, output_dir)
        assert not verdicts_df.filter("verdict = 'allowed'").isEmpty()
        store_before_rerun = Store(spark, output_dir)
        assert_rows_equal(job(spark, odd_clinic, output_dir), collect_rows(verdicts_df))
        store = Store(spark, output_dir)
        assert all(
            store.files(name) == store_before_rerun.files(name) for name in FEED_TABLES
        )
    for table, deleted_key in collect_rows(
        verdicts_df.filter("verdict = 'allowed'")
        .groupBy("table_name")
        .agg({"row_key": "min"})
    ):
        assert deleted_key not in column(store, table, CLINIC[table].id_column)
    assert (
        loading.audit_loaded_model(spark, odd_clinic, output_dir)
        .filter("rows_violating > 0")
        .isEmpty()
    )


def test_erasure_cascades_transitively_and_is_idempotent(
    spark, small_clinic, output_dir
):
    changes.erase_patients(spark, small_clinic, output_dir)
    assert (
        changes.erase_patients(spark, small_clinic, output_dir)
        .filter("rows_removed > 0")
        .isEmpty()
    )
    store = Store(spark, output_dir)
    assert column(store, "after_erasure/patients", "patient_id") == [3]
    assert collect_rows(store["after_erasure/medic_doctors"]) == [(2, 1)]
    assert store["after_erasure/patient_payment"].isEmpty()


def test_patient_merge_leaves_no_references_to_retired_ids(
    spark, odd_clinic, output_dir
):
    identity.merge_duplicate_patients(spark, odd_clinic, output_dir)
    store = Store(spark, output_dir)
    retired_ids = {
        merged_id
        for merged_id, survivor_id in collect_rows(store["patient_merges"])
        if merged_id != survivor_id
    }
    assert retired_ids
    for table in ["patients", *(fk.table for fk in CLINIC.links_to("patients"))]:
        assert retired_ids.isdisjoint(
            value
            for (value,) in collect_rows(
                store[f"after_merge/{table}"].select("patient_id")
            )
        )
