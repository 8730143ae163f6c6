"""Tests for the output, failure recovery and idempotency of the loading jobs."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.by_hand import Database
from tests.support.extracts import (
    appointment,
    doctor,
    make_nurse,
    patient,
    make_payment,
    read_table,
    make_visit,
    write_extracts,
)
from tests.support.results import (
    assert_matches_reference,
    assert_rows_equal,
    create_df,
    collect_rows,
)
from wardgate.model import Field, Model, Table
from wardgate.model.checks import Positive
from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.audit import rule_summary
from wardgate.plans import loading
from wardgate.plans.loading.model_load import (
    ModelLoad,
    ensure_tables_loaded,
    quarantine_table_name,
)
from wardgate.plans.loading.payments import PAYMENTS_TABLE, REJECTED_PAYMENTS_TABLE
from wardgate.sources.catalog import create_tables
from wardgate.sources.extracts import Extracts
from wardgate.sources.store import Store


def test_resumed_load_matches_uninterrupted_load(
    spark, odd_clinic, output_dir, monkeypatch
):
    original_write_table = ModelLoad.write_table
    write_calls = []

    def fail_once_after_writing_appointments(load: ModelLoad, name: str):
        files = original_write_table(load, name)
        write_calls.append((load.start, name))
        if (load.start, name) == (1, "appointments"):
            raise OSError("the cluster went away")
        return files

    monkeypatch.setattr(ModelLoad, "write_table", fail_once_after_writing_appointments)
    with pytest.raises(OSError, match="went away"):
        loading.load_model(spark, odd_clinic, output_dir)
    assert not any(name in Store(spark, output_dir) for name in CLINIC.names)

    report_df = loading.resume_model_load(spark, odd_clinic, output_dir)
    assert [name for run_number, name in write_calls if run_number == 2] == [
        "appointments"
    ]
    assert collect_rows(
        report_df.filter("finished_in_run = 2").select("table_name")
    ) == [("appointments",)]
    store = Store(spark, output_dir)
    reference_db = Database(odd_clinic)
    for name in CLINIC.names:
        assert_rows_equal(
            store[name],
            [tuple(row.values()) for row in reference_db.rows[name].values()],
        )

    loading.resume_model_load(spark, odd_clinic, output_dir)
    assert Store(spark, output_dir).version == store.version


def test_restart_keeps_original_reference_time_and_quarantine_cascades(
    spark, tmp_path, output_dir
):
    input_dir = write_extracts(
        tmp_path / "in",
        departments=[(1, "Ears")],
        doctors=[doctor(1)],
        nurse=[make_nurse(1, 1, dob=date(2030, 1, 1))],
        patients=[patient(1, nurse_id=1), patient(2)],
        medical_records=[make_visit(1, 1), make_visit(2, 2)],
        medic_doctors=[(1, 1), (2, 1)],
        appointments=[appointment(1, appointment_time="noon", patient_id=1)],
    )
    extracts = Extracts(spark, input_dir)
    ModelLoad(Store(spark, output_dir), CLINIC, extracts, datetime(2025, 1, 1)).finish(
        ["departments"]
    )
    store = ensure_tables_loaded(
        extracts, output_dir, datetime(2040, 1, 1), ["medic_doctors", "appointments"]
    )

    def get_quarantined_rows(table: str, column: str) -> list[tuple]:
        return collect_rows(
            store[quarantine_table_name(table)].select(column, "stage", "violations")
        )

    assert get_quarantined_rows("nurse", "id_nurse") == [(1, "row", ["ck_dob"])]
    assert get_quarantined_rows("medic_doctors", "medic_record_id") == [
        (1, "parent", ["fk_medic_record_id"])
    ]
    assert get_quarantined_rows("appointments", "raw_appointment_time") == [
        ("noon", "type", ["type_appointment_time"])
    ]
    assert collect_rows(store["medic_doctors"]) == [(2, 1)]


def test_recreating_catalog_tables_points_them_at_latest_data(
    spark, odd_clinic, output_dir
):
    create_tables(Store(spark, output_dir), CLINIC, "second_clinic", {})
    assert spark.table("second_clinic.staff").count() == 0
    for _ in range(2):
        loading.create_model_tables(spark, odd_clinic, output_dir, "second_clinic")
        assert spark.table("second_clinic.staff").count() == len(
            read_table(odd_clinic, "staff")
        )


def test_completed_payment_batch_is_not_appended_again(spark, tmp_path, output_dir):
    q2_end = datetime(2024, 6, 30, 23, 59)
    q3_start = datetime(2024, 7, 1)
    first_batch = [
        make_payment(1, q2_end),
        make_payment(2, q2_end),
        make_payment(2, q2_end),
    ]
    loading.load_payments_incrementally(
        spark,
        write_extracts(tmp_path / "first", payment_methods=first_batch),
        output_dir,
    )
    combined_dir = write_extracts(
        tmp_path / "both",
        payment_methods=[
            *first_batch,
            make_payment(1, q3_start),
            make_payment(2, q3_start),
        ],
    )
    report_df = loading.load_payments_incrementally(spark, combined_dir, output_dir)
    assert_matches_reference(
        report_df, loading.load_payments_incrementally, combined_dir
    )
    store = Store(spark, output_dir)
    assert_rows_equal(
        store[PAYMENTS_TABLE].select("payment_id", "received_at"),
        [(1, q2_end), (2, q3_start)],
    )
    assert_rows_equal(
        store[REJECTED_PAYMENTS_TABLE].select("payment_id", "batch_start", "stage"),
        [
            (2, date(2024, 4, 1), "key"),
            (2, date(2024, 4, 1), "key"),
            (1, date(2024, 7, 1), "stored"),
        ],
    )


def test_late_arriving_payments_for_completed_quarter_are_processed_once(
    spark, tmp_path, output_dir
):
    initial_payments = [
        make_payment(1),
        make_payment(2),
        make_payment(2),
        make_payment(3, amount=None),
    ]
    loading.load_payments_incrementally(
        spark,
        write_extracts(tmp_path / "early", payment_methods=initial_payments),
        output_dir,
    )
    full_dir = write_extracts(
        tmp_path / "whole",
        payment_methods=[
            *initial_payments,
            make_payment(1),
            make_payment(4),
            make_payment(None),
        ],
    )
    partial_dir = write_extracts(
        tmp_path / "part", payment_methods=initial_payments[1:]
    )
    for input_dir in (full_dir, full_dir, partial_dir):
        report_df = loading.load_payments_incrementally(spark, input_dir, output_dir)
        assert_rows_equal(report_df, [(date(2024, 10, 1), 7, 1, 1, 2, 3, 3, 20)])


def test_custom_model_is_audited_and_loaded_from_string_columns(spark, output_dir):
    shops = Table(
        "shops",
        (
            Field("shop_id", "int", required=True),
            Field("email", "string", 80, unique=True),
        ),
    )
    sale_id = Field("sale_id", "bigint", required=True)
    shop_id = Field("shop_id", "int", parent="shops")
    sales = Table(
        "sales",
        (sale_id, shop_id, Field("price", "int")),
        (Positive("ck_price", ("price",)),),
    )
    model = Model([sales, shops])
    sales_rows = [("1", "01", "5"), ("2", "2", "5"), ("3", "1", "0"), ("4", "x", "5")]
    raw_tables = {
        "shops": create_df(spark, "shop_id string", [("1",)]),
        "sales": create_df(
            spark, "sale_id string, shop_id string, price string", sales_rows
        ),
    }
    violations_df = rule_summary(raw_tables, model, REFERENCE_TIME).filter(
        "rows_violating > 0"
    )
    assert_rows_equal(
        violations_df,
        [("sales", rule, 4, 1) for rule in ("fk_shop_id", "ck_price", "type_shop_id")],
    )
    ModelLoad(Store(spark, output_dir), model, raw_tables, REFERENCE_TIME).run(
        model.names
    )
    assert collect_rows(Store(spark, output_dir)["sales"]) == [(1, 1, 5)]
