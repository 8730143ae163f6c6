"""Generate a small random clinic dataset with many, often overlapping, data quality issues.

Values are sampled from small pools so that ties, key collisions and boundary cases are common.
All data, including the card numbers and corrupted text, is synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from wardgate.model import Field, Table
from wardgate.model.clinic import CLINIC, FEED_TABLES
from wardgate.sources.extracts import PAIR_TABLES

TABLE_SIZES = {
    "departments": 8,
    "insurance_providers": 6,
    "doctors": 20,
    "nurse": 15,
    "staff": 40,
    "patients": 90,
    "department_doctor": 30,
    "department_location": 20,
    "patient_phone": 120,
    "reviews": 80,
    "medic_doctors": 700,
}
DEFAULT_SIZE = 300

NAMES = [
    "Ana",
    "ANA ",
    "Anna",
    "Hanna",
    "Ann",
    "Дубен",
    "дубин",
    "𐐀na",
    "Zoë",
    " Ana",
    "n" * 33,
    "n" * 31 + "xy",
]
DAYS = [
    date(2023, 1, 1),
    date(2024, 2, 28),
    date(2024, 11, 1),
    date(2024, 12, 1),
    date(2024, 12, 31),
]
OFFSETS = [-1, 0, 0, 0, 1, 2, 30, 31, 61]

# Column name -> (typical values, edge case values).
VALUE_POOLS = {
    "first_name": (NAMES[:6], NAMES),
    "last_name": (NAMES[:2] + NAMES[-2:], NAMES),
    "address": (["1 Elm Way", "1 ELM WAY  ", "2 Oak Way"], [" 1 Elm Way"]),
    "gender": (["Male", "female", "FEMALE  "], [" Male", "M", "Female\t"]),
    "dob": (
        [date(2006, 3, 1), date(1980, 2, 29), date(1959, 12, 1)],
        [date(2025, 1, 1), date(2025, 1, 2), date.min],
    ),
    "appointment_time": (
        ["09:30", "09:30:00", " 09:30:00.0000004 ", "23:59:59.9999999"],
        [
            "24:00:00",
            "9:30",
            "09:30\n",
            "09:30:00.",
            "09:60",
            "",
            "\t09:30",
            "00:00:00.5",
            "０9:30",
        ],
    ),
    "diagnosis": (["Flu", "flu  ", "Gout", "Ödem"], ["\t", "ｚ", "𐐀"]),
    "medication_name": (["Alpha", "ALPHA ", "Beta", "Gamma"], ["ｚ", "𐐀"]),
    "symptoms": (
        ["sore knee", "dry eye, sore knee"],
        ['say "ah",\r\n\\"\\', " \\N\t", "x" * 30_000, "a\rb\n"],
    ),
    "comment_text": (
        ["Good nurse.", "good NURSE. ", "Slow desk!", "Parking was fine"],
        ["…", "ｚ", "𐐀"],
    ),
    "credit_card": (
        ["0" * 16, None],
        ["0" * 15 + " ", "0" * 16 + "  ", "X" * 16, "0" * 15 + "\n", "𐐀" * 16],
    ),
    "amount": (
        [Decimal(n) / 4 for n in range(1, 60)],
        [Decimal(0), Decimal(-5), Decimal("99999999.99")],
    ),
    "rating": ([1, 2, 3, 4, 5], [0, 6]),
}

BOUNDARY_AMOUNTS = ["99999999.995", "99999999.994" + "9" * 40]
EARLY_DATES = ["0000-01-01", "0001-01-01", "1582-10-10"]
EDGE_CASE_STRINGS = {
    "bigint": [
        "1.5",
        "1.",
        " +02 ",
        "9223372036854775808",
        "-9223372036854775808",
        "1e1",
        "٣",
        "1\n",
        "\t1",
        "1L",
    ],
    "int": ["2147483648", "-2147483648", "3.0", " 03", "0" * 30 + "4"],
    "boolean": [
        "yes",
        "2",
        "-0.00",
        "0." + "0" * 400 + "1",
        " TRUE ",
        "t",
        "fAlSe",
        ".5",
        "true\n",
    ],
    "decimal(10,2)": [
        *BOUNDARY_AMOUNTS,
        "0.004",
        "1.005",
        "-1.005",
        "1e2",
        ".5",
        "0" * 50 + "7",
    ],
    "date": [
        *EARLY_DATES,
        "2024-02-30",
        "2024",
        " 2024-02-29 ",
        "2024-1-01",
        "2024-01-01T",
    ],
}


class _DataGenerator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some_id(self, table: str) -> int:
        if self.chance(0.04):
            return self.choice([0, -1, 2**40])
        return (
            1
            if self.chance(0.25)
            else self.randint(1, TABLE_SIZES.get(table, DEFAULT_SIZE) + 2)
        )

    def day(self) -> date:
        return self.choice(DAYS) + timedelta(days=self.choice(OFFSETS))

    def moment(self, day: date) -> datetime:
        return datetime(day.year, day.month, day.day) + timedelta(
            hours=self.choice([0, 0, 23, 168, 191, 192])
        )

    def value(self, field: Field) -> object:
        if self.chance(0.02 if field.required else 0.08):
            return None
        if field.parent:
            return self.some_id(field.parent)
        if field.is_text and self.chance(0.03):
            width = field.width or 5
            return self.choice(
                ["", "  ", "w" * width + " ", "w" * (width + 1), "𐐀" * width]
            )
        if field.name in VALUE_POOLS:
            typical_values, edge_cases = VALUE_POOLS[field.name]
            return self.choice(edge_cases if self.chance(0.06) else typical_values)
        number = self.randint(1, 150)
        if field.name == "email":
            return self.choice(
                ["m{}@x.example"] * 15 + ["M{}@X.example "] * 8 + ["m{}"]
            ).format(number)
        if field.is_text:
            return self.choice(["x{}", "X{} "]).format(number)
        return {"bigint": number, "boolean": self.chance(0.3), "date": self.day()}[
            field.kind
        ]

    def rows(self, table: Table) -> list[dict]:
        rows = []
        for row_id in range(1, TABLE_SIZES.get(table.name, DEFAULT_SIZE) + 1):
            row = {field.name: self.value(field) for field in table.fields}
            if table.key_size == 1:
                row[table.id_column] = (
                    self.choice([None, row_id - 1, -1]) if self.chance(0.04) else row_id
                )
            rows += [row] * (2 if self.chance(0.03) else 1)
        # Add every edge case value explicitly, since random sampling would miss some.
        for name in (name for name in table.columns if name in VALUE_POOLS):
            for value in VALUE_POOLS[name][1]:
                new_id = (
                    {table.id_column: 1000 + len(rows)} if table.key_size == 1 else {}
                )
                rows.append(self.choice(rows) | new_id | {name: value})
        return rows

    def intake(self, table: str, row: dict) -> dict:
        if table == "patients":
            phones = [
                self.value(CLINIC["patient_phone"].fields[1])
                for _ in range(self.randint(0, 3))
            ]
            return {
                "form_phones": self.choice([None, phones, [*phones, None, "x1", "X1 "]])
            }
        if table == "appointments":
            return {"booked_at": self.moment(self.day())}
        if table == "payment_methods":
            return {
                "received_at": self.moment(
                    self.choice([row["transaction_date"], None]) or self.day()
                )
            }
        return {}

    def cell(self, field: Field) -> dict:
        value = self.value(field)
        if field.kind in EDGE_CASE_STRINGS and self.chance(0.05):
            value = self.choice(["", *EDGE_CASE_STRINGS[field.kind]])
        return {
            "col": self.choice([field.name, field.name.upper()]),
            "raw": None if value is None else str(value),
        }

    def cells(self, table: Table, op: str) -> list | None:
        cells = [
            self.cell(field)
            for field in table.value_fields
            if self.chance(0.95 if op == "insert" else 0.3)
        ]
        if self.chance(0.08):
            invalid_columns = [
                None,
                "ward",
                table.id_column,
                "change_id",
                f" {table.columns[-1]}",
            ]
            invalid_cells = [
                None,
                *({"col": name, "raw": "1"} for name in invalid_columns),
            ]
            cells.append(
                self.choice(
                    invalid_cells + [self.cell(field) for field in table.value_fields]
                )
            )
        self.shuffle(cells)
        return None if self.chance(0.03) else cells

    def request(self, change_id: int) -> dict:
        table = self.choice([*FEED_TABLES, "appointments", "patients"])
        op = self.choices(
            ["insert", "update", "delete", "rekey", "INSERT"], [8, 10, 2, 2, 0.3]
        )[0]
        size = TABLE_SIZES.get(table, DEFAULT_SIZE)

        def generate_key() -> int | None:
            if self.chance(0.03):
                return None
            if table == "appointments" and self.chance(0.7):
                return self.randint(size - 6, size + 6)
            is_new = self.chance(0.9 if op == "insert" else 0.2)
            return (
                self.randint(size - 3, size + 40) if is_new else self.randint(1, size)
            )

        return {
            "change_id": change_id,
            "batch_id": change_id // 40,
            "changed_at": self.moment(self.choice(DAYS)),
            "table_name": table.upper() if self.chance(0.01) else table,
            "op": op,
            "row_key": generate_key(),
            "new_key": (
                self.choice([generate_key(), size + self.randint(1, 8)])
                if op == "rekey"
                else None
            ),
            "cells": self.cells(CLINIC[table], op),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows by table name, to pass as keyword arguments to ``write_extracts``."""
    generator = _DataGenerator(seed)
    tables: dict[str, list] = {}
    for table in CLINIC:
        rows = [
            row | generator.intake(table.name, row) for row in generator.rows(table)
        ]
        tables[table.name] = (
            [tuple(row.values()) for row in rows] if table.name in PAIR_TABLES else rows
        )
    tables["patient_phone"] += [(patient_id, "NONE") for patient_id in range(30, 60)]
    tables["pair_rows"] = [
        {"table_name": "Departments", "dept_id": 1},
        {"table_name": "medic_doctors", "dept_id": 1},
    ]
    requests = [generator.request(change_id) for change_id in range(1, 1500)]
    tables["change_requests"] = requests + generator.sample(requests, 80)
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
