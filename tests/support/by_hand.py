"""Row-by-row, pure Python reference implementations of the jobs that modify stored rows."""

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support.extracts import read_table
from wardgate.model import Table
from wardgate.model.clinic import CLINIC, FEED_TABLES

CHECKS = {
    "ck_role": lambda *flags: sum(flags) == 1,
    "chk_status": lambda *flags: sum(flags) <= 1,
    "ck_email": lambda email: "@" in email,
    "ck_gender": lambda gender: normalise(gender) in ("male", "female"),
    "ck_dob": lambda dob: dob <= date(2025, 1, 1),
    "chk_expiry_date": lambda issue_date, expiry_date: expiry_date > issue_date,
    "ck_rating": lambda rating: 1 <= rating <= 5,
    "chk_amount": lambda amount: amount > 0,
    "chk_credit_card_length": lambda card: len(card.rstrip(" ")) == 16,
}

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def normalise(value: object) -> object:
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def convert(text: str | None, data_type: str) -> object:
    """Parse text as the given data type, raising ValueError if it is invalid."""
    if text is None or data_type == "string":
        return text
    text = text.strip(" ")
    if data_type in ("int", "bigint") and re.fullmatch("[+-]?[0-9]+", text):
        limit = 2**31 if data_type == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    if data_type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if data_type == "boolean" and re.fullmatch(NUMBER_PATTERN, text):
        return Decimal(text) != 0
    if data_type == "decimal(10,2)" and re.fullmatch(NUMBER_PATTERN, text):
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=1000)
        )
        if abs(amount) < 10**8:
            return amount
    if data_type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if data_type == "time" and (
        parts := re.fullmatch(
            r"([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?", text
        )
    ):
        hours, minutes, seconds = (int(part or 0) for part in parts.groups()[:3])
        if hours < 24 and minutes < 60 and seconds < 60:
            return ((hours * 60 + minutes) * 60 + seconds) * 10**6 + int(
                (parts[4] or "").ljust(6, "0")[:6]
            )
    raise ValueError(text)


def parse_cells(table: Table, cells: list | None) -> tuple[dict, str | None, list[str]]:
    """Return the parsed values by column, the failed validation stage (or None) and the violated rules."""
    column_types = {field.name: field.kind for field in table.value_fields}
    names = [
        cell["col"].lower() if cell and cell["col"] else None for cell in cells or []
    ]
    if len(set(names)) < len(names) or not set(names) <= set(column_types):
        return {}, "cells", ["cells"]
    values, violations = {}, []
    for name, cell in zip(names, cells or [], strict=True):
        try:
            values[name] = convert(cell["raw"], column_types[name])
        except ValueError:
            violations.append(f"type_{name}")
    return values, "type" if violations else None, violations


def row_violations(table: Table, row: dict) -> list[str]:
    violations = [
        f"nn_{f.name}" for f in table.fields if f.required and row[f.name] is None
    ]
    violations += [
        f"len_{f.name}"
        for f in table.fields
        if f.width and len((row[f.name] or "").rstrip(" ")) > f.width
    ]
    for check in table.checks:
        values = [row[name] for name in check.columns]
        if None not in values and not CHECKS[check.rule](*values):
            violations.append(check.rule)
    return violations


def unique_key_values(table: Table, row: dict) -> list[tuple]:
    """Return the rule name and normalised values for each unique key that applies to the row."""
    values = [
        (key, [normalise(row[field.name]) for field in key.fields])
        for key in table.keys
    ]
    return [
        (key.rule, *value)
        for key, value in values
        if key.nulls_collide or None not in value
    ]


class Database:
    """In-memory tables loaded from a folder of extracts, with rows indexed by primary key."""

    def __init__(self, folder: str) -> None:
        self.log = sorted(
            {r["change_id"]: r for r in read_table(folder, "change_requests")}.items()
        )
        self.rows: dict[str, dict] = defaultdict(dict)
        self.load_verdicts: dict[str, list] = {}
        for table in CLINIC:
            rows = []
            for row in read_table(folder, table.name):
                time_cells = [
                    {"col": f.name, "raw": row[f.name]}
                    for f in table.fields
                    if f.kind == "time"
                ]
                values, failed_stage, _ = parse_cells(table, time_cells)
                if failed_stage is None:
                    rows.append({name: row[name] for name in table.columns} | values)
            self.load_verdicts[table.name] = list(
                zip(rows, self.admit(table, rows), strict=True)
            )

    def quarantined(self, table: Table, *stages: str) -> list[dict]:
        return [
            row for row, (stage, _) in self.load_verdicts[table.name] if stage in stages
        ]

    def requests(self, table: str, *ops: str) -> list[dict]:
        return [
            request
            for _, request in self.log
            if request["table_name"] == table and request["op"] in ops
        ]

    def missing_parents(self, table: Table, row: dict) -> list[str]:
        foreign_keys = [fk for fk in table.foreign_keys if row[fk.column] is not None]
        return [
            fk.rule for fk in foreign_keys if row[fk.column] not in self.rows[fk.parent]
        ]

    def is_valid(self, table: Table, row: dict) -> bool:
        return not row_violations(table, row) and not self.missing_parents(table, row)

    def admit(self, table: Table, rows: list[dict]) -> list[tuple[str, list[str]]]:
        existing_keys = {
            key
            for row in self.rows[table.name].values()
            for key in unique_key_values(table, row)
        }

        def find_first_failure(row: dict) -> tuple[str, list[str]] | None:
            conflicts = [
                key[0] for key in unique_key_values(table, row) if key in existing_keys
            ]
            stages = [
                ("row", row_violations(table, row)),
                ("parent", self.missing_parents(table, row)),
                ("stored", conflicts),
            ]
            return next((stage for stage in stages if stage[1]), None)

        outcomes = [find_first_failure(row) for row in rows]
        valid_indices = [
            index for index, outcome in enumerate(outcomes) if outcome is None
        ]
        key_counts = Counter(
            key
            for index in valid_indices
            for key in unique_key_values(table, rows[index])
        )
        for index in valid_indices:
            row = rows[index]
            batch_conflicts = [
                key[0] for key in unique_key_values(table, row) if key_counts[key] > 1
            ]
            outcomes[index] = (
                "key" if batch_conflicts else "accepted",
                batch_conflicts,
            )
            if not batch_conflicts:
                self.rows[table.name][
                    row[table.id_column] if table.key_size == 1 else tuple(row.values())
                ] = row
        return outcomes


def _build_row(table: Table, row_key: int | None, values: dict) -> dict:
    return (
        {field.name: field.default for field in table.fields}
        | {table.id_column: row_key}
        | values
    )


def admit_inserts(database: Database) -> list[tuple]:
    result = []
    for table in (table for table in CLINIC if table.name in FEED_TABLES):
        requests = database.requests(table.name, "insert")
        parsed = [
            (request, *parse_cells(table, request["cells"])) for request in requests
        ]
        rows = [
            _build_row(table, request["row_key"], values)
            for request, values, stage, _ in parsed
            if stage is None
        ]
        outcomes = iter(database.admit(table, rows))
        for request, _, *parse_failure in parsed:
            stage, rules = parse_failure if parse_failure[0] else next(outcomes)
            result.append(
                (
                    request["change_id"],
                    table.name,
                    request["row_key"],
                    stage,
                    sorted(rules),
                )
            )
    return result


def _retry_rows(database: Database, table: Table, rows: list[dict]) -> tuple:
    stage_counts = Counter(stage for stage, _ in database.admit(table, rows))
    return (
        table.name,
        stage_counts.total(),
        *(stage_counts[name] for name in ("accepted", "parent", "stored", "key")),
    )


def requeue_quarantine(database: Database) -> list[tuple]:
    admit_inserts(database)
    return [
        _retry_rows(database, table, database.quarantined(table, "parent"))
        for table in CLINIC
    ]


def release_exact_copies(database: Database) -> list[tuple]:
    def deduplicate(rows: list[dict]) -> list[dict]:
        return list({tuple(row.values()): row for row in rows}.values())

    return [
        _retry_rows(
            database, table, deduplicate(database.quarantined(table, "parent", "key"))
        )
        for table in CLINIC
    ]


def _update_violations(
    database: Database, table: Table, requests: list[dict]
) -> set[str]:
    violations = set()
    staged_rows = dict(database.rows[table.name])
    for request in requests:
        key = request["row_key"]
        values, failed_stage, rules = parse_cells(table, request["cells"])
        if key not in staged_rows:
            violations.add("unknown_key")
        elif sum(other["row_key"] == key for other in requests) > 1:
            violations.add("repeated_key")
        elif failed_stage:
            violations.update(rules)
        else:
            staged_rows[key] = staged_rows[key] | values
            violations.update(
                row_violations(table, staged_rows[key]),
                database.missing_parents(table, staged_rows[key]),
            )
    if table.unique_keys:
        key_counts = Counter(
            unique_key
            for row in staged_rows.values()
            for unique_key in unique_key_values(table, row)
        )
        violations.update(
            unique_key[0] for unique_key, count in key_counts.items() if count > 1
        )
    return violations


def _update_batches(database: Database) -> list[tuple[tuple[int, str], list[dict]]]:
    batches = defaultdict(list)
    for name in FEED_TABLES:
        for request in database.requests(name, "update"):
            batches[request["batch_id"], name].append(request)
    return sorted(batches.items())


def admit_updates(database: Database) -> list[tuple]:
    result = []
    for (batch_id, name), requests in _update_batches(database):
        violations = _update_violations(database, CLINIC[name], requests)
        result.append(
            (
                batch_id,
                name,
                len(requests),
                sorted(violations),
                not violations,
                0 if violations else len(requests),
            )
        )
    return result


def commit_updates(database: Database) -> list[tuple]:
    result = []
    for (batch_id, name), requests in _update_batches(database):
        violations = _update_violations(database, CLINIC[name], requests)
        for request in [] if violations else requests:
            database.rows[name][request["row_key"]] |= parse_cells(
                CLINIC[name], request["cells"]
            )[0]
        result.append(
            (batch_id, name, "refused" if violations else "committed", len(requests))
        )
    return result


def upsert_patients(database: Database) -> list[tuple]:
    table = CLINIC["patients"]
    existing_rows = database.rows["patients"]
    merged_rows: dict[int, dict] = {}
    for request in database.requests(table.name, "insert", "update"):
        key = request["row_key"]
        values, failed_stage, _ = parse_cells(table, request["cells"])
        if key is not None and failed_stage is None:
            merged_rows[key] = (
                merged_rows.get(key)
                or existing_rows.get(key)
                or _build_row(table, key, {})
            ) | values
    result = {key: (*row.values(), "untouched") for key, row in existing_rows.items()}
    for key, row in merged_rows.items():
        if database.is_valid(table, row):
            result[key] = (
                *row.values(),
                "updated" if key in existing_rows else "inserted",
            )
        elif key in existing_rows:
            result[key] = (*existing_rows[key].values(), "refused")
    return list(result.values())


def replay_appointment_changes(database: Database) -> list[tuple]:
    table = CLINIC["appointments"]
    rows = database.rows["appointments"]
    applied_counts = Counter()
    for request in database.requests(table.name, "insert", "update", "delete"):
        key, op = request["row_key"], request["op"]
        if key is None or (op == "insert") == (key in rows):
            continue
        if op == "delete":
            del rows[key]
        else:
            values, failed_stage, _ = parse_cells(table, request["cells"])
            row = rows.get(key, _build_row(table, key, {})) | values
            if failed_stage or not database.is_valid(table, row):
                continue
            rows[key] = row
        applied_counts[key] += 1
    return [(*row.values(), applied_counts[key]) for key, row in rows.items()]


def admit_doctors_in_order(database: Database) -> list[tuple]:
    table = CLINIC["doctors"]
    existing_keys = {
        key
        for row in database.rows[table.name].values()
        for key in unique_key_values(table, row)
    }
    change_id_by_key, result = {}, []
    for request in database.requests(table.name, "insert"):
        values, failed_stage, _ = parse_cells(table, request["cells"])
        row = _build_row(table, request["row_key"], values)
        unique_keys = unique_key_values(table, row)
        if failed_stage or row_violations(table, row):
            outcome = ("invalid", None)
        elif existing_keys.intersection(unique_keys):
            outcome = ("stored", None)
        elif conflicting_ids := [
            change_id_by_key[key] for key in unique_keys if key in change_id_by_key
        ]:
            outcome = ("lost", min(conflicting_ids))
        else:
            outcome = ("accepted", None)
            change_id_by_key.update(dict.fromkeys(unique_keys, request["change_id"]))
        result.append((request["change_id"], request["row_key"], *outcome))
    return result


REFERENCE_JOBS = {
    job.__name__: job
    for job in (
        admit_inserts,
        requeue_quarantine,
        release_exact_copies,
        admit_updates,
        commit_updates,
        upsert_patients,
        replay_appointment_changes,
        admit_doctors_in_order,
    )
}
