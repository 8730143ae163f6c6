"""Validation of rows against all the rules of their table.

An audit (:func:`validate_table`) evaluates every rule independently. Ingestion (:func:`admit`)
rejects a row at the first stage it fails, so a row with invalid values cannot cause a valid row
with the same key to be rejected as a duplicate.

``parent_ids`` maps each parent table to a single-column DataFrame of its distinct ids.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, when

from wardgate.functions.flags import any_of, is_true, names_where
from wardgate.model import Key, Table
from wardgate.operators.conform import type_violations
from wardgate.operators.enrich import LookupTable, enrich
from wardgate.operators.ids import repeated, unknown_id_lookup
from wardgate.operators.keys import (
    build_key_lookup,
    normalized_key_columns,
    select_key_values,
    get_existing_keys,
)
from wardgate.operators.row_rules import row_violations
from wardgate.operators.screen import BloomFilter
from wardgate.session import run_concurrently
from wardgate.sources.scratch import materialize, reads_much, release

STAGE = "stage"
VIOLATIONS = "violations"

ViolationConditions = dict[str, Column]
# Maps each cross-row rule to its lookup table and the violation condition to evaluate after the lookup.
Lookups = dict[str, tuple[LookupTable, Column]]


def _flag_column_name(rule: str) -> str:
    return f"_breaks_{rule}"


def _key_lookup(
    key_values: DataFrame, key: Key, flag_column: str
) -> tuple[LookupTable, Column]:
    return build_key_lookup(key_values, key, flag_column), col(flag_column)


def _parent_lookups(
    df: DataFrame, table: Table, parent_ids: Mapping[str, DataFrame]
) -> Lookups:
    foreign_keys = {fk.rule: fk for fk in table.foreign_keys}

    def build_lookup(rule: str) -> tuple[LookupTable, Column]:
        return unknown_id_lookup(
            df.select(foreign_keys[rule].column),
            parent_ids[foreign_keys[rule].parent],
            _flag_column_name(rule),
        )

    if len(foreign_keys) > 1 and not df.isStreaming and reads_much(df):
        return run_concurrently(df.sparkSession, build_lookup, foreign_keys)
    return {rule: build_lookup(rule) for rule in foreign_keys}


def _find_duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    return repeated(select_key_values(df, key), key.nulls_collide)


def _duplicate_key_lookups(df: DataFrame, table: Table) -> Lookups:
    return {
        key.rule: _key_lookup(
            _find_duplicate_keys(df, key), key, _flag_column_name(key.rule)
        )
        for key in table.keys
    }


def _apply_lookups(df: DataFrame, *stages: Lookups) -> DataFrame:
    return enrich(
        df,
        *(lookup_table for lookups in stages for lookup_table, _ in lookups.values()),
    )


def _violation_conditions(lookups: Lookups) -> ViolationConditions:
    return {rule: condition for rule, (_, condition) in lookups.items()}


def foreign_key_violations(
    df: DataFrame, table: Table, parent_ids: Mapping[str, DataFrame]
) -> tuple[DataFrame, ViolationConditions]:
    """Look up every foreign key and return the rows with helper columns, plus the ``fk_`` violation conditions."""
    fk_lookups = _parent_lookups(df, table, parent_ids)
    return _apply_lookups(df, fk_lookups), _violation_conditions(fk_lookups)


def existing_key_violations(
    df: DataFrame, table: Table, stored: DataFrame
) -> tuple[DataFrame, ViolationConditions]:
    """Like :func:`foreign_key_violations`, but for keys that already exist in ``stored``."""
    stored_lookups = {
        key.rule: _key_lookup(
            get_existing_keys(stored, df, key), key, _flag_column_name(key.rule)
        )
        for key in table.keys
    }
    return _apply_lookups(df, stored_lookups), _violation_conditions(stored_lookups)


def with_violations(df: DataFrame, conditions: ViolationConditions) -> DataFrame:
    """Add ``violations``, the sorted names of the violated rules, and drop the rules' helper columns."""
    return df.withColumn(VIOLATIONS, names_where(conditions)).drop(
        *map(_flag_column_name, conditions)
    )


def validate_rows(
    conformed: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    reference_time: datetime,
) -> DataFrame:
    """Add ``violations`` for type, row-level and foreign key rules. Key uniqueness is not checked."""
    df, fk_conditions = foreign_key_violations(conformed, table, parent_ids)
    return with_violations(
        df,
        type_violations(conformed, table)
        | row_violations(conformed, table, reference_time)
        | fk_conditions,
    )


def validate_table(
    conformed: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    reference_time: datetime,
) -> DataFrame:
    """Add ``violations``, listing every rule that the row violates. The row count is preserved."""
    lookups = _parent_lookups(conformed, table, parent_ids) | _duplicate_key_lookups(
        conformed, table
    )
    row_conditions = type_violations(conformed, table) | row_violations(
        conformed, table, reference_time
    )
    return with_violations(
        _apply_lookups(conformed, lookups),
        row_conditions | _violation_conditions(lookups),
    )


def is_valid() -> Column:
    """Return a condition that is true for rows not rejected at any stage."""
    return isnull(STAGE)


def _mark_rejected(
    stage: str, df: DataFrame, conditions: ViolationConditions
) -> DataFrame:
    has_stage_column = STAGE in df.columns

    def set_if_null(frame: DataFrame, column: str, value: Column) -> DataFrame:
        return frame.withColumn(
            column, coalesce(column, value) if has_stage_column else value
        )

    # Use two steps so that the rules are evaluated only once for valid rows.
    df = set_if_null(df, STAGE, when(any_of(conditions.values()), stage))
    return set_if_null(
        df, VIOLATIONS, when(col(STAGE) == stage, names_where(conditions))
    )


def reject_rows(
    stage: str, df: DataFrame, conditions: ViolationConditions
) -> DataFrame:
    """Set ``stage`` and ``violations`` on rows that match a violation condition and are not already rejected.

    Both columns stay null for valid rows. The rules' helper columns are dropped.
    """
    return _mark_rejected(stage, df, conditions).drop(
        *map(_flag_column_name, conditions)
    )


def reject_invalid_values(
    conformed: DataFrame, table: Table, reference_time: datetime
) -> DataFrame:
    """Run the row-level validation stages: 'type', then 'row'."""
    type_conditions = type_violations(conformed, table)
    df = (
        reject_rows("type", conformed, type_conditions)
        if type_conditions
        else conformed
    )
    return reject_rows("row", df, row_violations(conformed, table, reference_time))


def _find_duplicates_among_valid(
    df: DataFrame, table: Table, *stages: Lookups
) -> dict[Key, DataFrame]:
    """Find the duplicate values of each key among valid rows that also pass ``stages``.

    Only candidate duplicates are checked against the stages, after being projected to their key
    columns and aggregated to one row per distinct combination.
    """
    passes_stages = ~is_true(
        any_of(
            condition
            for lookups in stages
            for condition in _violation_conditions(lookups).values()
        )
    )
    flagged = df
    for key, values in run_concurrently(
        df.sparkSession, lambda key: _find_duplicate_keys(df, key), table.keys
    ).items():
        flagged = BloomFilter(values).mark(
            flagged, _flag_column_name(key.rule), *normalized_key_columns(key).values()
        )
    key_fields = {field for key in table.keys for field in key.fields}
    # Count valid rows instead of filtering: a filter would be pushed down to the scan and validate every row.
    candidates = materialize(
        flagged.filter(any_of(col(_flag_column_name(key.rule)) for key in table.keys))
        .groupBy(
            [
                field.name
                for field in table.fields
                if field.parent or field in key_fields
            ]
        )
        .agg(count_if(is_valid()).alias("_rows"))
        .filter("_rows > 0")
    )
    valid_candidates = materialize(
        _apply_lookups(candidates, *stages).filter(passes_stages)
    )

    def find_duplicates(key: Key) -> DataFrame:
        counts = (
            select_key_values(valid_candidates, key, "_rows")
            .groupBy(*normalized_key_columns(key))
            .agg(F.sum("_rows").alias("_rows"))
        )
        return materialize(counts.filter("_rows > 1").drop("_rows"))

    duplicates = run_concurrently(df.sparkSession, find_duplicates, table.keys)
    release(candidates, valid_candidates)
    return duplicates


def reject_conflicts(
    df: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run the cross-row validation stages: 'parent', then 'stored' if a stored table is given, then 'key'.

    A batch is unordered, so the last stage rejects every row that shares a key, including exact duplicates.
    """
    fk_lookups, stored_lookups = _parent_lookups(df, table, parent_ids), {}
    if stored is not None:
        stored_lookups = {
            key.rule: _key_lookup(
                get_existing_keys(stored, df, key), key, f"_taken_{key.rule}"
            )
            for key in table.keys
        }

    def run_parent_and_stored_stages(enriched: DataFrame) -> DataFrame:
        validated = _mark_rejected(
            "parent", enriched, _violation_conditions(fk_lookups)
        )
        return (
            _mark_rejected("stored", validated, _violation_conditions(stored_lookups))
            if stored_lookups
            else validated
        )

    if reads_much(df):
        duplicates = _find_duplicates_among_valid(df, table, fk_lookups, stored_lookups)
        duplicate_lookups = {
            key.rule: _key_lookup(values, key, _flag_column_name(key.rule))
            for key, values in duplicates.items()
        }
        validated = run_parent_and_stored_stages(
            _apply_lookups(df, fk_lookups, stored_lookups, duplicate_lookups)
        )
    else:
        validated = run_parent_and_stored_stages(
            _apply_lookups(df, fk_lookups, stored_lookups)
        )
        duplicate_lookups = _duplicate_key_lookups(validated.filter(is_valid()), table)
        validated = _apply_lookups(validated, duplicate_lookups)
    return _mark_rejected(
        "key", validated, _violation_conditions(duplicate_lookups)
    ).select(df.columns)


def admit(
    conformed: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    reference_time: datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate a batch of new rows so that the accepted rows can be added to ``stored`` without violating any rule."""
    return reject_conflicts(
        reject_invalid_values(conformed, table, reference_time),
        table,
        parent_ids,
        stored,
    )
