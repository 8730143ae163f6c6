"""Deletes and key updates with RESTRICT semantics: nothing cascades, and any referencing row blocks the write.

Requests specify a ``table_name`` and a ``row_key``. All are validated against the tables before any change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    when,
)

from wardgate.functions.flags import empty_string_array
from wardgate.model import Model, Table
from wardgate.operators.frames import (
    ITEM,
    TableProvider,
    label_items,
    stack_projections,
)
from wardgate.operators.ids import repeated
from wardgate.operators.keys import holders
from wardgate.operators.lookup import lookup, flag_matches
from wardgate.sources.scratch import materialize

ALLOWED = "allowed"

_TARGET_COLUMNS = ["table_name", "row_key"]


def _key_usage(
    keys: DataFrame, frames: TableProvider, model: Model, tables: Sequence[str]
) -> DataFrame:
    """Count matching and referencing rows, and list blocking tables, for each distinct (table_name, row_key) in use."""
    columns = [(name, name, model[name].id_column, True) for name in tables]
    columns += [
        (fk.parent, fk.table, fk.column, False) for fk in model.links_to(*tables)
    ]
    projections = [
        (source, {"table_name": lit(target), "row_key": col(column)})
        for target, source, column, _ in columns
    ]
    counts = (
        lookup(stack_projections(frames, projections), keys, _TARGET_COLUMNS, "inner")
        .groupBy(*_TARGET_COLUMNS, ITEM)
        .count()
    )
    is_primary_key = col("is_own")
    row_count = col("count")
    return (
        label_items(
            counts,
            "holder string, is_own boolean",
            [(source, is_pk) for _, source, _, is_pk in columns],
        )
        .groupBy(_TARGET_COLUMNS)
        .agg(
            F.sum(when(is_primary_key, row_count)).alias("own_rows"),
            F.sum(when(~is_primary_key, row_count)).alias("referencing_rows"),
            sort_array(collect_set(when(~is_primary_key, col("holder")))).alias(
                "blocking_tables"
            ),
        )
    )


def validate_deletes(
    requests: DataFrame, frames: TableProvider, model: Model, tables: Sequence[str]
) -> DataFrame:
    """Return one row per requested key, with its ``verdict``: 'not_found', 'blocked' or 'allowed'."""
    keys = materialize(requests.select(_TARGET_COLUMNS).dropna().distinct())
    is_referenced = col("referencing_rows") > 0
    verdict = (
        when(isnull("own_rows"), "not_found")
        .when(is_referenced, "blocked")
        .otherwise(ALLOWED)
    )
    return keys.join(
        _key_usage(keys, frames, model, tables), _TARGET_COLUMNS, "left"
    ).select(
        *_TARGET_COLUMNS,
        verdict.alias("verdict"),
        coalesce("referencing_rows", lit(0)).alias("referencing_rows"),
        coalesce("blocking_tables", empty_string_array()).alias("blocking_tables"),
        when(verdict == ALLOWED, col("own_rows")).otherwise(0).alias("rows_deleted"),
    )


def validate_key_changes(
    requests: DataFrame, frames: TableProvider, model: Model, tables: Sequence[str]
) -> DataFrame:
    """Add ``referencing_rows`` and a ``verdict`` to requests that change ``row_key`` to ``new_key``.

    The verdict is the first match among 'not_found', 'referenced', 'null_key', 'key_taken',
    'requested_twice' and 'allowed'.
    """
    requests = materialize(requests)
    old_keys, new_keys = (
        requests.select("table_name", key).toDF(*_TARGET_COLUMNS).dropna()
        for key in ("row_key", "new_key")
    )
    usage = materialize(
        _key_usage(
            materialize(old_keys.union(new_keys).distinct()), frames, model, tables
        )
    )
    on_new_key = {"table_name": col("table_name"), "row_key": col("new_key")}
    df = lookup(requests, usage, _TARGET_COLUMNS).fillna(0, "referencing_rows")
    df = flag_matches(
        df,
        usage.filter(col("own_rows") > 0).select(_TARGET_COLUMNS),
        on_new_key,
        "_taken",
    )
    df = flag_matches(df, repeated(old_keys), _TARGET_COLUMNS, "_old_twice")
    df = flag_matches(df, repeated(new_keys), on_new_key, "_new_twice")
    verdict = (
        when(isnull("own_rows"), "not_found")
        .when(col("referencing_rows") > 0, "referenced")
        .when(isnull("new_key"), "null_key")
        .when(col("_taken"), "key_taken")
        .when(col("_old_twice") | col("_new_twice"), "requested_twice")
        .otherwise(ALLOWED)
    )
    return df.select(*requests.columns, "referencing_rows", verdict.alias("verdict"))


def _filter_allowed(verdicts: DataFrame, table: Table) -> DataFrame:
    return verdicts.filter(
        (col("table_name") == table.name) & (col("verdict") == ALLOWED)
    )


def allowed_rows(rows: DataFrame, table: Table, verdicts: DataFrame) -> DataFrame:
    """Return the table rows targeted by an allowed request."""
    return holders(
        rows,
        _filter_allowed(verdicts, table).select(col("row_key").alias(table.id_column)),
        table.primary_key,
    )


def apply_deletes(rows: DataFrame, table: Table, verdicts: DataFrame) -> DataFrame:
    """Return the table with the allowed deletes applied."""
    return lookup(
        rows,
        _filter_allowed(verdicts, table).select("row_key"),
        {"row_key": col(table.id_column)},
        "anti",
    )


def apply_rekeys(rows: DataFrame, table: Table, verdicts: DataFrame) -> DataFrame:
    """Return the table with the allowed key changes applied."""
    joined = lookup(
        rows,
        _filter_allowed(verdicts, table).select("row_key", "new_key"),
        {"row_key": col(table.id_column)},
    )
    return joined.withColumn(
        table.id_column, coalesce("new_key", table.id_column)
    ).drop("new_key")
