"""Replay a change log of inserts, updates and deletes against a table with sequential semantics.

A request's outcome depends on earlier requests only through a small state: whether the row exists,
and the boolean flags used by multi-column checks. All other rules can be evaluated from the
request alone, because the values it leaves unchanged were already valid.
"""

from collections.abc import Mapping
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, max_by, struct, substring, when

from wardgate.functions.flags import any_of
from wardgate.model import Check, Table
from wardgate.operators.keys import holders
from wardgate.operators.lookup import lookup, materialize_for_join
from wardgate.operators.requests import (
    prepare_stored_for_join,
    names_column,
    stored_column_name,
    parse_requests,
)
from wardgate.operators.row_rules import null_violations, length_violations
from wardgate.operators.sequential import compute_prior_states
from wardgate.operators.updates import merge_latest_values
from wardgate.operators.validate import (
    STAGE,
    VIOLATIONS,
    is_valid,
    foreign_key_violations,
    reject_rows,
)
from wardgate.sources.scratch import materialize

_ABSENT = ""


def _sets_column(column: str) -> Column:
    """Return whether a request sets the column. An insert sets every column."""
    return (col("op") == "insert") | ((col("op") == "update") & names_column(column))


def _multi_column_checks(table: Table) -> list[Check]:
    return [check for check in table.checks if len(check.columns) > 1]


class _RowState:
    """Per-id state machine. A state is empty if the row is absent, else '+' and a code per flag (t, f or n for null).

    Requests use the same string encoding, with '.' for a flag that is left unchanged.
    """

    def __init__(self, table: Table, clock: datetime) -> None:
        self.clock = clock
        self.checks = _multi_column_checks(table)
        check_columns = {name for check in self.checks for name in check.columns}
        self.flags = [
            field.name
            for field in table.fields
            if field.name in check_columns and field.kind == "boolean"
        ]
        if (
            table.unique_keys
            or table.key_size > 1
            or len(self.flags) < len(check_columns)
        ):
            raise ValueError(
                f"{table.name} has rules that tie a request to more than the flags of its own row"
            )

    def all_states(self) -> Column:
        return lit(
            [
                _ABSENT,
                *(
                    "+" + "".join(codes)
                    for codes in product("tfn", repeat=len(self.flags))
                ),
            ]
        )

    @staticmethod
    def _letter(flag: Column) -> Column:
        return when(flag, "t").when(~flag, "f").otherwise("n")

    def of_stored_row(self) -> Column:
        codes = (self._letter(col(stored_column_name(flag))) for flag in self.flags)
        return when(col("is_stored"), concat(lit("+"), *codes)).otherwise(_ABSENT)

    def of_request(self) -> Column:
        codes = (
            when(_sets_column(flag), self._letter(col(flag))).otherwise(".")
            for flag in self.flags
        )
        return struct("change_id", "op", concat(lit("+"), *codes).alias("letters"))

    def _letters_after(self, state: Column, request: Column) -> dict[str, Column]:
        next_codes = {}
        for position, flag in enumerate(self.flags, start=2):
            requested = substring(request["letters"], position, 1)
            next_codes[flag] = when(
                requested == ".", substring(state, position, 1)
            ).otherwise(requested)
        return next_codes

    def target_faults(self, state: Column, request: Column) -> dict[str, Column]:
        is_insert = request["op"] == "insert"
        is_absent = state == _ABSENT
        return {"pk": is_insert & ~is_absent, "unknown_key": ~is_insert & is_absent}

    def check_faults(self, state: Column, request: Column) -> dict[str, Column]:
        flags = {
            name: when(code != "n", code == "t")
            for name, code in self._letters_after(state, request).items()
        }
        return {
            check.rule: ~check.condition([flags[n] for n in check.columns], self.clock)
            for check in self.checks
        }

    def step(self, state: Column, request: Column) -> Column:
        is_rejected = any_of(
            (
                self.target_faults(state, request) | self.check_faults(state, request)
            ).values()
        )
        next_state = concat(lit("+"), *self._letters_after(state, request).values())
        return (
            when(is_rejected, state)
            .when(request["op"] == "delete", _ABSENT)
            .otherwise(next_state)
        )


def _parse_change_log(requests: DataFrame, table: Table) -> DataFrame:
    """Parse the values each request sets. Deletes ignore their cells, and defaults apply only to inserts."""
    return parse_requests(requests, table, with_defaults=True).withColumns(
        {name: when(col("op") != "delete", col(name)) for name in (STAGE, VIOLATIONS)}
        | {
            field.name: when(_sets_column(field.name), col(field.name))
            for field in table.value_fields
        }
    )


def _reject_invalid_requests(
    df: DataFrame, table: Table, parent_ids: Mapping[str, DataFrame], clock: datetime
) -> DataFrame:
    """Reject requests that are invalid regardless of the table's current state."""
    violations = null_violations(df, table) | length_violations(table)
    for field in table.value_fields:
        if field.required:
            violations[f"nn_{field.name}"] &= _sets_column(field.name)
    for check in table.checks:
        if check not in _multi_column_checks(table):
            violations[check.rule] = _sets_column(check.columns[0]) & ~check.outcome(
                clock
            )
    return reject_rows(
        "parent",
        *foreign_key_violations(reject_rows("row", df, violations), table, parent_ids),
    )


def validate_change_log(
    requests: DataFrame,
    stored: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    clock: datetime,
    after: int | None = None,
) -> DataFrame:
    """Parse the requests and reject those that fail when applied to ``stored`` in ``change_id`` order.

    The table must have no unique constraints or incoming foreign keys. A rejected request has no
    effect, and a deleted id can be reinserted. ``after`` is the high-water mark of changes already
    applied to ``stored``; requests at or below it are rejected as 'late'.
    """
    state_machine = _RowState(table, clock)
    df = reject_rows(
        "late",
        _parse_change_log(requests, table),
        {"late": col("change_id") <= lit(after)},
    )
    df = materialize(_reject_invalid_requests(df, table, parent_ids, clock))
    valid_requests = df.filter(is_valid())
    existing_rows = prepare_stored_for_join(
        holders(stored, valid_requests, table.primary_key), table, state_machine.flags
    )
    events = lookup(valid_requests, existing_rows, table.id_column).select(
        table.id_column,
        "change_id",
        state_machine.of_request().alias("event"),
        state_machine.of_stored_row().alias("start"),
    )
    prior_states = compute_prior_states(
        events,
        table.id_column,
        "change_id",
        state_machine.step,
        state_machine.all_states(),
    )
    validated = df.join(
        prior_states.select("event.change_id", "event", "state"), "change_id", "left"
    )
    validated = reject_rows(
        "target", validated, state_machine.target_faults(col("state"), col("event"))
    )
    return reject_rows(
        "row", validated, state_machine.check_faults(col("state"), col("event"))
    ).select(df.columns)


def apply_change_log(accepted: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Apply the requests accepted by :func:`validate_change_log` and return the updated table.

    With rejected requests removed, no sequential replay is needed: each column takes the last value set.
    """
    value_columns = [field.name for field in table.value_fields]
    merged = merge_latest_values(
        accepted, stored, table, {name: _sets_column(name) for name in value_columns}
    )
    is_deleted = max_by(col("op") == "delete", "change_id").alias("_deleted")
    final_states = materialize_for_join(
        accepted.groupBy(table.id_column).agg(is_deleted), stored
    )
    upserted = merged.join(
        final_states.filter(~col("_deleted")), table.id_column, "semi"
    )
    unchanged = lookup(
        stored, final_states.select(table.id_column), table.id_column, "anti"
    )
    return unchanged.select(table.columns).unionByName(upserted.select(table.columns))
