"""Atomic batch updates and column-level upserts of stored rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from wardgate.model import Key, Table
from wardgate.operators.keys import (
    holders,
    normalized_key_columns,
    select_key_values,
    flag_duplicate_keys,
)
from wardgate.operators.lookup import lookup, flag_matches
from wardgate.operators.requests import (
    NAMED_COLUMNS,
    prepare_stored_for_join,
    names_column,
    stored_column_name,
)
from wardgate.operators.row_rules import row_violations
from wardgate.operators.validate import (
    STAGE,
    VIOLATIONS,
    is_valid,
    foreign_key_violations,
    reject_rows,
)
from wardgate.sources.scratch import materialize


def _build_updated_rows(
    requests: DataFrame, stored: DataFrame, table: Table, batch: str
) -> DataFrame:
    """Build the row each request would produce. An unknown or duplicate key overrides any other rejection."""
    value_columns = [field.name for field in table.value_fields]
    existing_rows = prepare_stored_for_join(
        holders(stored, requests, table.primary_key), table, value_columns
    )
    df = flag_duplicate_keys(
        requests, requests, table.primary_key, "_twice", within=[batch]
    )
    df = lookup(df, existing_rows, table.id_column)
    key_violation = when(isnull("is_stored"), "unknown_key").when(
        col("_twice"), "repeated_key"
    )
    changed = {
        name: when(names_column(name), col(name)).otherwise(
            col(stored_column_name(name))
        )
        for name in value_columns
    }
    changed[STAGE] = when(key_violation.isNotNull(), "target").otherwise(col(STAGE))
    changed[VIOLATIONS] = when(
        key_violation.isNotNull(), array(key_violation)
    ).otherwise(col(VIOLATIONS))
    return df.withColumns(changed).select(requests.columns).drop(NAMED_COLUMNS)


def _find_unique_conflicts(
    changed: DataFrame, stored: DataFrame, table: Table, key: Key, batch: str
) -> DataFrame:
    """Find the unique key values that would be duplicated after applying each batch."""
    key_columns = list(normalized_key_columns(key))
    key_counts = (
        select_key_values(changed, key, batch)
        .groupBy(batch, *key_columns)
        .agg(count("*").alias("_claims"))
    )
    existing_keys = select_key_values(
        holders(stored, changed, key), key, col(table.id_column).alias("_holder")
    )
    key_counts = lookup(
        key_counts, existing_keys, key_columns, nulls_match=key.nulls_collide
    )
    # A stored row that is updated in the same batch is already counted if it keeps its key value.
    join_keys = {batch: col(batch), table.id_column: col("_holder")}
    key_counts = flag_matches(
        key_counts, changed.select(batch, table.id_column), join_keys, "_holder_changes"
    )
    conflicts_with_stored = isnotnull("_holder") & isnull("_holder_changes")
    return key_counts.filter((col("_claims") > 1) | conflicts_with_stored).select(
        batch, *key_columns
    )


def validate_updates(
    requests: DataFrame,
    stored: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    reference_time: datetime,
    batch: str = "batch_id",
) -> DataFrame:
    """Build the updated row for each typed request, rejecting the whole batch if any request is invalid.

    Valid requests in a rejected batch get the stage 'batch' and no violations.

    Each batch is validated independently against ``stored``, which must already be valid. Its changes
    apply atomically, so two rows may swap a unique value. The updated table is never built: only the
    changed rows and the stored rows with the same unique values can violate a rule, so all batches
    share the same joins.
    """
    updated_rows = materialize(_build_updated_rows(requests, stored, table, batch))
    changed = updated_rows.filter(is_valid())
    validated, conditions = foreign_key_violations(updated_rows, table, parent_ids)
    for key in table.unique_keys:
        conflicts = _find_unique_conflicts(changed, stored, table, key, batch)
        join_keys = {batch: col(batch)} | normalized_key_columns(key)
        validated = flag_matches(
            validated, conflicts, join_keys, f"_clash_{key.rule}", key.nulls_collide
        )
        conditions[key.rule] = col(f"_clash_{key.rule}")
    validated = materialize(
        reject_rows(
            "table",
            validated,
            row_violations(updated_rows, table, reference_time) | conditions,
        ).select(updated_rows.columns)
    )
    flagged = flag_matches(
        validated,
        validated.filter(~is_valid()).select(batch).distinct(),
        batch,
        "_spoiled",
    )
    return flagged.withColumn(
        STAGE, coalesce(STAGE, when(col("_spoiled"), "batch"))
    ).drop("_spoiled")


def replace_rows(stored: DataFrame, changed: DataFrame, table: Table) -> DataFrame:
    """Return ``stored`` with the ``changed`` rows upserted by id. ``changed`` must have one row per id."""
    unchanged = lookup(stored, changed.select(table.id_column), table.id_column, "anti")
    return unchanged.union(changed.select(stored.columns))


def merge_latest_values(
    requests: DataFrame,
    stored: DataFrame,
    table: Table,
    update_conditions: Mapping[str, Column],
) -> DataFrame:
    """Merge typed requests into one row per id, joined with ``is_stored`` and the stored values.

    Each column takes its value from the highest ``change_id`` for which its entry in
    ``update_conditions`` is true, falling back to the stored row. This is a plain aggregation, so
    any number of requests for one id can be combined before the shuffle.
    """
    change_ids = {
        name: when(condition, col("change_id"))
        for name, condition in update_conditions.items()
    }
    latest = requests.groupBy(table.id_column).agg(
        *(max_by(name, change_ids[name]).alias(name) for name in update_conditions),
        *(F.max(change_ids[name]).alias(f"_set_{name}") for name in update_conditions),
    )
    existing_rows = prepare_stored_for_join(
        holders(stored, requests, table.primary_key), table, list(update_conditions)
    )
    merged = {
        name: when(isnull(f"_set_{name}"), col(stored_column_name(name))).otherwise(
            col(name)
        )
        for name in update_conditions
    }
    return (
        lookup(latest, existing_rows, table.id_column)
        .withColumns(merged)
        .drop(*(f"_set_{name}" for name in update_conditions))
    )


def validate_upserts(
    requests: DataFrame,
    stored: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    reference_time: datetime,
) -> DataFrame:
    """Merge typed requests by id, keeping the latest value per column, and reject rows that violate a rule."""
    if table.unique_keys:
        raise ValueError(
            f"{table.name} has unique columns, so its rows cannot be judged one id at a time"
        )
    merged = merge_latest_values(
        requests,
        stored,
        table,
        {f.name: names_column(f.name) for f in table.value_fields},
    )
    validated = reject_rows(
        "row", merged, row_violations(merged, table, reference_time)
    )
    return reject_rows("parent", *foreign_key_violations(validated, table, parent_ids))


def apply_upserts(validated: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Apply the result of :func:`validate_upserts` to ``stored``, adding each row's ``outcome``.

    The outcome is 'inserted', 'updated', 'refused' (the stored row was kept) or 'untouched'.
    """
    outcome = (
        when(~is_valid(), "refused")
        .when(col("is_stored"), "updated")
        .otherwise("inserted")
    )
    value_columns = (
        when(is_valid(), col(field.name))
        .otherwise(col(stored_column_name(field.name)))
        .alias(field.name)
        for field in table.value_fields
    )
    affected_rows = validated.withColumn("outcome", outcome).filter(
        is_valid() | col("is_stored")
    )
    existing_rows = stored.withColumn("outcome", lit("untouched"))
    return replace_rows(
        existing_rows,
        affected_rows.select(table.id_column, *value_columns, "outcome"),
        table,
    )
