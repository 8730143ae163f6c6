"""Commit update batches in order, validating each against the table state left by earlier commits.

Most validation is independent of batch order. The two exceptions are a multi-column check on a row that
another batch also updates, and a unique value that another batch acquires or releases. Everything else is
validated for all batches at once. Batches that conflict on such a row or value form chains (connected
components). Each chain is evaluated sequentially by one task, in a bounded chunk per pass.
"""

from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wardgate.functions.flags import any_of, names_where, empty_string_array
from wardgate.model import Key, Table
from wardgate.model.checks import MultiColumnCheck
from wardgate.operators.frames import union_all
from wardgate.operators.graph import find_component_roots
from wardgate.operators.keys import (
    normalize_key_value,
    holders,
    normalized_key_columns,
    select_key_values,
)
from wardgate.operators.lookup import lookup, flag_matches
from wardgate.operators.requests import (
    NAMED_COLUMNS,
    prepare_stored_for_join,
    names_column,
    stored_column_name,
)
from wardgate.operators.running import with_running_values
from wardgate.operators.updates import (
    validate_updates,
    merge_latest_values,
    replace_rows,
)
from wardgate.operators.validate import VIOLATIONS, is_valid
from wardgate.sources.scratch import materialize

BATCH = "batch_id"

# Limit on conflicting requests evaluated per chain in one pass. A batch is never split across passes.
CHAIN_STRETCH = 100_000


def _multi_column_checks(table: Table) -> list[MultiColumnCheck]:
    return [check for check in table.checks if isinstance(check, MultiColumnCheck)]


def _affected_constraints(
    requests: DataFrame, current: DataFrame, table: Table
) -> DataFrame:
    """Return one row for each ``rule`` and ``subject`` (a row id or unique value) that a request affects.

    Each row has the state needed for sequential evaluation: the request's ``new`` and ``old`` values, with
    unique values keyed by rule name, and ``held``, the rules whose new value already exists in ``current``.
    """
    check_columns = [
        name for check in _multi_column_checks(table) for name in check.columns
    ]
    unique_columns = [key.fields[0].name for key in table.unique_keys]
    stored_df = prepare_stored_for_join(
        current, table, list(dict.fromkeys(check_columns + unique_columns))
    )
    joined_df = lookup(requests.filter(is_valid()), stored_df, table.id_column, "inner")
    for key in table.unique_keys:
        joined_df = flag_matches(
            joined_df,
            select_key_values(current, key),
            normalized_key_columns(key),
            f"_held_{key.rule}",
            key.nulls_collide,
        )

    def serialize_key_value(key: Key, column: str) -> Column:
        value = normalize_key_value(key.fields[0], column)
        return when(value.isNotNull() | key.nulls_collide, to_json(array(value)))

    def build_conflict_key(is_updated: Column, rule: str, subject: Column) -> Column:
        return when(
            is_updated, struct(lit(rule).alias("rule"), subject.alias("subject"))
        )

    row_id = col(table.id_column).cast("string")
    conflict_keys = [
        build_conflict_key(any_of(map(names_column, check.columns)), check.rule, row_id)
        for check in _multi_column_checks(table)
    ]
    new_values = {name: col(name) for name in check_columns}
    old_values = {name: col(stored_column_name(name)) for name in check_columns}
    for key, name in zip(table.unique_keys, unique_columns, strict=True):
        new_values[key.rule], old_values[key.rule] = serialize_key_value(
            key, name
        ), serialize_key_value(key, stored_column_name(name))
        conflict_keys += [
            build_conflict_key(names_column(name), key.rule, values[key.rule])
            for values in (new_values, old_values)
        ]
    return joined_df.select(
        "change_id",
        BATCH,
        col(table.id_column).alias("row_id"),
        NAMED_COLUMNS,
        struct([value.alias(name) for name, value in new_values.items()]).alias("new"),
        struct([value.alias(name) for name, value in old_values.items()]).alias("old"),
        names_where(
            {key.rule: col(f"_held_{key.rule}") for key in table.unique_keys}
        ).alias("held"),
        inline(array(conflict_keys)),
    ).filter(isnotnull("subject"))


def _find_conflicting_requests(constraints_df: DataFrame, table: Table) -> DataFrame:
    """Return requests that conflict with another batch, with their ``chain`` and order-dependent ``open_rules``."""
    batch_ranges_df = constraints_df.groupBy("rule", "subject").agg(
        F.min(BATCH).alias("first"), F.max(BATCH).alias("last")
    )
    conflicts_df = materialize(
        lookup(
            constraints_df,
            batch_ranges_df.filter("first < last"),
            ["rule", "subject"],
            "inner",
        )
    )
    chains_df = find_component_roots(
        conflicts_df.select(BATCH, "first"), BATCH, "chain"
    )
    unique_rules = [key.rule for key in table.unique_keys]
    releases_value = any_of(
        (col("rule") == rule) & ~col("subject").eqNullSafe(col("new")[rule])
        for rule in unique_rules
    )
    requests = conflicts_df.groupBy(
        "change_id", BATCH, "row_id", NAMED_COLUMNS, "new", "old", "held"
    ).agg(collect_set(when(~releases_value, col("rule"))).alias("open_rules"))
    return materialize(
        lookup(requests, chains_df, BATCH).withColumn("chain", coalesce("chain", BATCH))
    )


def _evaluate_batch_chains(conflicts_df: DataFrame, table: Table) -> DataFrame:
    """Evaluate each chain's batches in order and return the ``open_rules`` that each batch violates."""
    checks = {
        check.rule: (check.columns, check.holds())
        for check in _multi_column_checks(table)
    }
    unique_columns = {key.rule: key.fields[0].name for key in table.unique_keys}

    def evaluate_chain(chain: pa.Table) -> pa.Table:
        committed_rows = {}
        committed_deltas = Counter()
        violations = []
        for batch_id, requests in groupby(
            sorted(chain.to_pylist(), key=itemgetter(BATCH)), itemgetter(BATCH)
        ):
            staged_rows = {}
            staged_deltas = Counter()
            requests = list(requests)
            for request in requests:
                old_row = committed_rows.get(request["row_id"], request["old"])
                updates = {
                    name: value
                    for name, value in request["new"].items()
                    if unique_columns.get(name, name) in request[NAMED_COLUMNS]
                }
                staged_rows[request["row_id"]] = old_row | updates
                staged_deltas.update(
                    (rule, updates[rule]) for rule in unique_columns if rule in updates
                )
                staged_deltas.subtract(
                    (rule, old_row[rule]) for rule in unique_columns if rule in updates
                )
            violated_rules = set()
            for request in requests:
                row = staged_rows[request["row_id"]]
                for rule in request["open_rules"]:
                    if rule in unique_columns:
                        is_satisfied = (rule in request["held"]) + committed_deltas[
                            rule, row[rule]
                        ] + staged_deltas[rule, row[rule]] <= 1
                    else:
                        values = [row[name] for name in checks[rule][0]]
                        is_satisfied = None in values or checks[rule][1](*values)
                    if not is_satisfied:
                        violated_rules.add(rule)
            violations += [{BATCH: batch_id, "rule": rule} for rule in violated_rules]
            if not violated_rules:
                committed_rows.update(staged_rows)
                committed_deltas.update(staged_deltas)
        return pa.Table.from_pylist(
            violations, pa.schema({BATCH: pa.int64(), "rule": pa.string()})
        )

    return conflicts_df.groupBy("chain").applyInArrow(
        evaluate_chain, f"{BATCH} bigint, rule string"
    )


def _get_deferred_batches(conflicts_df: DataFrame) -> DataFrame:
    """Return the batches deferred to a later pass."""
    batch_sizes_df = conflicts_df.groupBy("chain", BATCH).count()
    if conflicts_df.count() <= CHAIN_STRETCH:
        return batch_sizes_df.select(BATCH).limit(0)
    running_totals_df = with_running_values(
        batch_sizes_df, "chain", [BATCH], totals={"reached": col("count")}
    )
    return materialize(
        running_totals_df.filter(col("reached") - col("count") >= CHAIN_STRETCH).select(
            BATCH
        )
    )


def _one_pass(
    requests: DataFrame,
    current: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    clock: datetime,
) -> DataFrame:
    """Return the ``violations`` of each batch resolved in this pass, empty for committed batches."""
    validated_df = validate_updates(requests, current, table, parent_ids, clock, BATCH)
    violations_df = validated_df.select(
        "change_id", BATCH, explode(VIOLATIONS).alias("rule")
    )
    batches_df = requests.select(BATCH).distinct()
    if table.unique_keys or _multi_column_checks(table):
        conflicts_df = _find_conflicting_requests(
            _affected_constraints(requests, current, table), table
        )
        violations_df = lookup(
            violations_df, requests.select("change_id", NAMED_COLUMNS), "change_id"
        )
        violations_df = lookup(
            violations_df, conflicts_df.select("change_id", "open_rules"), "change_id"
        )
        # Attribute a unique violation to the request that sets the value, not to one whose row already has it.
        is_unchanged_key = any_of(
            (col("rule") == key.rule) & ~names_column(key.fields[0].name)
            for key in table.unique_keys
        )
        is_order_dependent = array_contains(
            coalesce("open_rules", empty_string_array()), col("rule")
        )
        confirmed_violations_df = materialize(
            violations_df.filter(~is_unchanged_key & ~is_order_dependent).select(
                BATCH, "rule"
            )
        )
        conflicts_df = materialize(
            conflicts_df.join(confirmed_violations_df, BATCH, "anti")
        )
        deferred_df = _get_deferred_batches(conflicts_df)
        violations_df = confirmed_violations_df.union(
            _evaluate_batch_chains(conflicts_df.join(deferred_df, BATCH, "anti"), table)
        )
        batches_df = batches_df.join(deferred_df, BATCH, "anti")
    batch_violations_df = violations_df.groupBy(BATCH).agg(
        sort_array(collect_set("rule")).alias(VIOLATIONS)
    )
    return materialize(
        batches_df.join(batch_violations_df, BATCH, "left").withColumn(
            VIOLATIONS, coalesce(VIOLATIONS, empty_string_array())
        )
    )


def resolve_update_batches(
    requests: DataFrame,
    stored_df: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    clock: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Process batches of typed update requests in batch id order, committing or rejecting each atomically.

    Returns every batch with its ``violations`` (empty if committed), and the final state of the rows
    updated by committed batches. Only rows that match a request on the primary key or a unique key
    are selected from ``stored_df``.
    """
    pending_df = requests = materialize(requests)
    matched_df = union_all(
        holders(stored_df, requests, key) for key in table.keys
    ).dropDuplicates([table.id_column])
    current = matched_df = materialize(matched_df)
    update_flags = {
        field.name: names_column(field.name) for field in table.value_fields
    }
    pass_results = []
    while True:
        pass_results.append(_one_pass(pending_df, current, table, parent_ids, clock))
        resolved_df = union_all(pass_results)
        committed_df = lookup(
            requests,
            resolved_df.filter(size(VIOLATIONS) == 0).select(BATCH),
            BATCH,
            "semi",
        )
        # A committed batch updates each row at most once, so the batch id is enough to order a row's changes.
        updated_df = materialize(
            merge_latest_values(
                committed_df.withColumn("change_id", col(BATCH)),
                matched_df,
                table,
                update_flags,
            )
        )
        pending_df = lookup(requests, resolved_df.select(BATCH), BATCH, "anti")
        if pending_df.isEmpty():
            return resolved_df, updated_df.select(table.columns)
        pending_df = materialize(pending_df)
        current = materialize(replace_rows(matched_df, updated_df, table))
