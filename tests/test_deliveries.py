"""Tests for file ingestion. All malformed lines and values are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.results import assert_rows_equal, create_df
from wardgate.model.clinic import CLINIC
from wardgate.plans.loading import ingest_csv_visits, ingest_files, ingest_json_payments
from wardgate.sources.deliveries import UnknownColumnError, read_csv, read_delivery
from wardgate.sources.store import Store

NULL_LIKE_STRINGS = [None, "", " ", "\\N", "null"]
CSV_SPECIAL_STRINGS = [
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t x ",
    "#",
]
EDGE_CASE_TEXTS = [*NULL_LIKE_STRINGS, *CSV_SPECIAL_STRINGS, "𐐀" * 30_000]


def write_delivery(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@settings(max_examples=3)
@given(random_texts=st.lists(st.text('ab ,"\\\n\r\té'), min_size=20))
def test_csv_text_round_trips_unchanged(
    spark, tmp_path_factory, line_end, random_texts
):
    texts = EDGE_CASE_TEXTS + random_texts
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    ]
    lines = [
        "symptoms,medical_record_id,diagnosis",
        *(f"{field},{n},{field}" for n, field in enumerate(fields)),
        "",
    ]
    input_dir = write_delivery(
        tmp_path_factory.mktemp("csv"), {"visits.csv": line_end.join(lines)}
    )
    visits_df = read_csv(spark, input_dir, CLINIC["medical_records"]).rows
    assert_rows_equal(
        visits_df.select("medical_record_id", "symptoms", "diagnosis"),
        [(n, t, t) for n, t in enumerate(texts)],
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, output_dir):
    files = {
        "plain.csv": "medical_record_id,visit_date\n1,2024-01-31\n2,2024-02-31\n3,2024-01-01,extra\n",
        "other order [2].csv": '\ufeff"DIAGNOSIS",Medical_Record_Id\ndiagnosis,4\n',
        "repeated.csv": "medical_record_id,MEDICAL_RECORD_ID\n5,5\n",
        "unknown.csv": "medical_record_id,ward\nmedical_record_id,diagnosis\n",
    }
    typed_df = ingest_csv_visits(
        spark, write_delivery(tmp_path / "in", files), output_dir
    )
    assert_rows_equal(
        typed_df,
        [(1, None, date(2024, 1, 31), None, None), (4, None, None, None, "diagnosis")],
    )
    store = Store(spark, output_dir)
    assert_rows_equal(
        store["unreadable/medical_records"].select("raw_visit_date", "violations"),
        [("2024-02-31", ["type_visit_date"]), ("2024-01-01", ["cells"])],
    )
    assert [
        Path(file).name for file in store.notes["refused_files/medical_records"]
    ] == ["repeated.csv", "unknown.csv"]


def test_malformed_json_lines_are_quarantined_without_failing_the_job(
    spark, tmp_path, output_dir
):
    lines = [
        '{"change_id": 1, "PAYMENT_ID": 10, "Amount": 1.005, "cash": true, "credit_card": " 12 "}',
        '{"change_id": 2, "payment_id": null, "amount": "0.004", "cash": null}',
        '{"change_id": 3, "payment_id": "x", "amount": "5", "cash": "yes"}',
        '{"change_id": 4, "payment_id": 40, "amount": "5", "tip": "1"}',
        '{"change_id": 5, "payment_id": 50, "amount": "5", "amount": "6"}',
        '{"change_id": 6, "payment_id": 60, "payment_id": "61"}',
        "",
        "not json",
    ]
    result_df = ingest_json_payments(
        spark,
        write_delivery(tmp_path / "in", {"payments.json": "\n".join(lines)}),
        output_dir,
    )
    assert_rows_equal(
        result_df.select(
            "change_id", "payment_id", "credit_card", "amount", "cash", "problems"
        ),
        [
            (1, 10, " 12 ", Decimal("1.01"), True, []),
            (2, None, None, Decimal("0.00"), None, []),
            (3, None, None, Decimal("5.00"), None, ["type_cash", "type_payment_id"]),
            *(
                (change_id, change_id * 10, None, None, None, ["cells"])
                for change_id in (4, 5, 6)
            ),
            (None, None, None, None, None, ["cells"]),
        ],
    )
    assert_rows_equal(
        Store(spark, output_dir)["unreadable/payment_methods"].select("raw_line"),
        zip(filter(None, lines[2:])),
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_all_formats_match_columns_case_insensitively_and_apply_defaults(
    spark, tmp_path, file_format
):
    staff_df = create_df(spark, "ADMIN string, Staff_Id int", [("2", 1), ("maybe", 2)])
    staff_df.write.save(str(tmp_path / "in"), file_format, header=True)
    typed_df = ingest_files(spark, str(tmp_path / "in"), "staff", file_format)
    assert_rows_equal(typed_df, [(1, None, False, True, False, None, None)])


def test_columnar_files_with_unknown_column_are_rejected(spark, tmp_path):
    create_df(spark, "staff_id int, ward int", [(1, 1)]).write.parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(UnknownColumnError, match="ward"):
        ingest_files(spark, str(tmp_path / "in"), "staff", "parquet")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_missing_column_defaults_are_applied_per_file(spark, tmp_path, file_format):
    path = str(tmp_path / "staff")
    create_df(
        spark, "staff_id bigint, admin boolean", [(1, True), (2, None)]
    ).write.save(path, file_format)
    create_df(spark, "staff_id bigint, ACCOUNTANT int", [(3, 1), (4, None)]).write.save(
        path, file_format, "append"
    )
    roles_df = read_delivery(spark, path, file_format, CLINIC["staff"]).rows.select(
        "staff_id", "accountant", "admin"
    )
    assert_rows_equal(
        roles_df,
        [(1, False, True), (2, False, None), (3, True, False), (4, None, False)],
    )
    assert_rows_equal(
        roles_df.filter("NOT admin"), [(3, True, False), (4, None, False)]
    )
