"""Helpers for writing small test extracts. All people, contact details and card numbers are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardgate.model.clinic import CLINIC
from wardgate.sources.extracts import (
    CHANGE_REQUESTS,
    PAIR_ROWS,
    PAIR_TABLES,
    file_schema,
)

EXTRACT_FILES = [
    *(name for name in CLINIC.names if name not in PAIR_TABLES),
    PAIR_ROWS,
    CHANGE_REQUESTS,
]

DECEMBER = datetime(2024, 12, 1)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def write_extracts(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all extract files. Omitted tables are empty and omitted columns are null. Pair table rows are tuples."""
    pair_rows = [
        {"table_name": name, **dict(zip(CLINIC[name].columns, row, strict=True))}
        for name in PAIR_TABLES
        for row in tables.get(name, ())
    ]
    rows_by_file = {**tables, PAIR_ROWS: [*pair_rows, *tables.get(PAIR_ROWS, ())]}
    folder.mkdir(parents=True, exist_ok=True)
    for file in EXTRACT_FILES:
        schema = arrow_schema(file_schema(file))
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_file.get(file, ())), schema),
            folder / f"{file}.parquet",
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    """Read the rows of a model table or the change log."""
    if name not in PAIR_TABLES:
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    filters = [("table_name", "=", name)]
    return pq.read_table(
        f"{folder}/{PAIR_ROWS}.parquet", columns=CLINIC[name].columns, filters=filters
    ).to_pylist()


def doctor(number: int, **values: object) -> dict:
    contact = {
        "phone_number": 5550000 + number,
        "email": f"doctor{number}@clinic.example",
    }
    return {
        "doctor_id": number,
        "first_name": "Do",
        "last_name": "Re",
        "specialization": "Ears",
        **contact,
        **values,
    }


def make_nurse(number: int, department_id: int, **values: object) -> dict:
    contact = {
        "phone_number": f"555-{number}",
        "email": f"nurse{number}@clinic.example",
    }
    person = {"name_nurse": "Mi Fa", "gender": "Male", "dob": date(1980, 1, 1)}
    return {
        "id_nurse": number,
        "department_id": department_id,
        **person,
        **contact,
        **values,
    }


def patient(number: int, **values: object) -> dict:
    person = {
        "first_name": "So",
        "last_name": f"La{number}",
        "dob": date(1990, 1, 1),
        "gender": "Female",
    }
    return {"patient_id": number, **person, **values}


def appointment(number: int, **values: object) -> dict:
    return {"appointment_id": number, "booked_at": DECEMBER, **values}


def make_visit(number: int, patient_id: int, **values: object) -> dict:
    return {
        "medical_record_id": number,
        "patient_id": patient_id,
        "visit_date": date(2024, 1, 1),
        **values,
    }


def make_payment(
    number: int, received_at: datetime = DECEMBER, **values: object
) -> dict:
    return {
        "payment_id": number,
        "amount": Decimal("10.00"),
        "received_at": received_at,
        **values,
    }


def request(
    change_id: int,
    table: str,
    op: str,
    row_key: int | None,
    batch_id: int = 1,
    **cells: object,
) -> dict:
    return {
        "change_id": change_id,
        "batch_id": batch_id,
        "changed_at": DECEMBER + timedelta(minutes=change_id),
        "table_name": table,
        "op": op,
        "row_key": row_key,
        "cells": [
            {"col": name, "raw": None if value is None else str(value)}
            for name, value in cells.items()
        ],
    }


def insert(change_id: int, table: str, row: dict) -> dict:
    """Build an insert change request for a row."""
    values = {
        field.name: row[field.name]
        for field in CLINIC[table].value_fields
        if field.name in row
    }
    return request(change_id, table, "insert", row[CLINIC[table].id_column], **values)
