"""Data quality reports on constraint violations in a model's tables. Each rule is evaluated independently."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from wardgate.functions.flags import any_of, names_where, empty_string_array
from wardgate.functions.text import text_length
from wardgate.model import Key, Model, Table
from wardgate.operators.conform import conform_to_schema, type_violations
from wardgate.operators.frames import (
    ITEM,
    TableProvider,
    label_items,
    literal_table,
    stack_projections,
    union_all,
)
from wardgate.operators.keys import normalize_key_value, select_key_values, suspects
from wardgate.operators.lookup import lookup
from wardgate.operators.references import count_unmatched_keys
from wardgate.operators.row_rules import row_violations
from wardgate.session import run_concurrently
from wardgate.sources.scratch import materialize

_RULE_LABEL_SCHEMA = "table_name string, rule string"
_COLUMN_LABEL_SCHEMA = "table_name string, column_name string"
_ALL_ROWS_LABEL = "*"


def _row_rule_counts(
    conformed_dfs: dict[str, DataFrame], violations: dict[str, dict[str, Column]]
) -> DataFrame:
    """Count rows per violated rule, with totals under ``_ALL_ROWS_LABEL``. Only the few distinct rule combinations are exploded."""

    def get_violated_rules(rules: dict[str, Column]) -> Column:
        return when(any_of(rules.values()), names_where(rules))

    combinations_df = stack_projections(
        conformed_dfs,
        [
            (name, {"broken": get_violated_rules(rules)})
            for name, rules in violations.items()
        ],
    )
    rule = explode(
        array_append(coalesce("broken", empty_string_array()), _ALL_ROWS_LABEL)
    )
    counts_df = (
        combinations_df.groupBy(ITEM, "broken")
        .count()
        .select(ITEM, rule.alias("rule"), "count")
    )
    return label_items(counts_df, "table_name string", [[name] for name in violations])


def _candidate_primary_key_violations(
    dfs: TableProvider, model: Model
) -> dict[str, DataFrame]:
    spark = dfs[model.names[0]].sparkSession
    return run_concurrently(
        spark, lambda name: suspects(dfs[name], model[name].primary_key), model.names
    )


def _key_rule_counts(
    conformed_dfs: dict[str, DataFrame], model: Model
) -> Iterator[DataFrame]:
    """Count rows with duplicate keys. Keys with the same column types share one shuffle."""
    candidate_dfs = _candidate_primary_key_violations(conformed_dfs, model)
    keys_by_types: dict[tuple[str, ...], list[tuple[str, Key]]] = {}
    for table in model:
        for key in table.keys:
            keys_by_types.setdefault(
                tuple(field.sql_type for field in key.fields), []
            ).append((table.name, key))
    for types, keys in keys_by_types.items():
        columns = [ITEM, *(f"part_{i}" for i in range(len(types)))]
        key_values_df = union_all(
            select_key_values(
                (candidate_dfs if key.is_primary else conformed_dfs)[name],
                key,
                lit(index),
            ).toDF(*columns)
            for index, (name, key) in enumerate(keys)
        )
        duplicates_df = (
            key_values_df.groupBy(columns)
            .count()
            .filter(col("count") > 1)
            .select(ITEM, "count")
        )
        yield label_items(
            duplicates_df, _RULE_LABEL_SCHEMA, [(name, key.rule) for name, key in keys]
        )


def _foreign_key_counts(
    conformed_dfs: dict[str, DataFrame], model: Model
) -> Iterator[DataFrame]:
    if foreign_keys := model.foreign_keys:
        orphans_df = count_unmatched_keys(conformed_dfs, model, foreign_keys).filter(
            isnotnull("key")
        )
        counts_df = orphans_df.select(ITEM, col("row_count").alias("count"))
        yield label_items(
            counts_df, _RULE_LABEL_SCHEMA, [(fk.table, fk.rule) for fk in foreign_keys]
        )


def rule_summary(dfs: TableProvider, model: Model, clock: datetime) -> DataFrame:
    """Return ``rows_checked`` and ``rows_violating`` per table and rule, including rules with no violations.

    Only counts and key columns are shuffled, never full rows.
    """
    conformed_dfs = {
        table.name: conform_to_schema(dfs[table.name], table) for table in model
    }
    violations = {
        t.name: type_violations(conformed_dfs[t.name], t)
        | row_violations(conformed_dfs[t.name], t, clock)
        for t in model
    }
    row_rule_counts_df = _row_rule_counts(conformed_dfs, violations)
    declared_rules = [
        (table.name, rule, 0)
        for table in model
        for rule in [
            *violations[table.name],
            *(key.rule for key in table.keys + table.foreign_keys),
        ]
    ]
    zero_counts_df = literal_table(
        row_rule_counts_df.sparkSession,
        f"{_RULE_LABEL_SCHEMA}, count bigint",
        declared_rules,
    )
    counts_df = union_all(
        [
            zero_counts_df,
            row_rule_counts_df,
            *_key_rule_counts(conformed_dfs, model),
            *_foreign_key_counts(conformed_dfs, model),
        ]
    )
    is_total = col("rule") == _ALL_ROWS_LABEL
    rows_checked = F.max(when(is_total, col("rows_violating")).otherwise(0)).over(
        Window.partitionBy("table_name")
    )
    return (
        counts_df.groupBy("table_name", "rule")
        .agg(F.sum("count").alias("rows_violating"))
        .select(
            "table_name", "rule", rows_checked.alias("rows_checked"), "rows_violating"
        )
        .filter(~is_total)
    )


def check_outcome_counts(
    dfs: TableProvider, model: Model, clock: datetime
) -> DataFrame:
    """Count the rows for which each check evaluates to true, false and unknown."""
    checks = [(table.name, check) for table in model for check in table.checks]
    outcome = col("outcome")
    counts_df = (
        stack_projections(
            dfs, [(name, {"outcome": check.outcome(clock)}) for name, check in checks]
        )
        .groupBy(ITEM)
        .agg(
            count_if(outcome).alias("rows_true"),
            count_if(~outcome).alias("rows_false"),
            count_if(outcome.isNull()).alias("rows_unknown"),
        )
    )
    return label_items(
        counts_df,
        _RULE_LABEL_SCHEMA,
        [(name, check.rule) for name, check in checks],
        keep_all=True,
    ).fillna(0)


def width_report(dfs: TableProvider, model: Model) -> DataFrame:
    """Count the values at and over each column's declared width, and report the maximum length."""
    sized_fields = [
        (table.name, field) for table in model for field in table.fields if field.width
    ]
    projections = [
        (name, {"length": text_length(field.name), "width": lit(field.width)})
        for name, field in sized_fields
    ]
    excess = col("length") - col("width")
    metrics_df = (
        stack_projections(dfs, projections)
        .groupBy(ITEM)
        .agg(
            count("length").alias("values_checked"),
            count_if(excess == 0).alias("values_at_width"),
            count_if(excess > 0).alias("values_too_long"),
            F.max("length").alias("longest"),
            F.sum(when(excess > 0, excess)).alias("excess_characters"),
        )
    )
    labels = [(name, field.name, field.width) for name, field in sized_fields]
    report_df = label_items(
        metrics_df, f"{_COLUMN_LABEL_SCHEMA}, declared_width int", labels, keep_all=True
    )
    return report_df.fillna(
        0, ["values_checked", "values_at_width", "values_too_long", "excess_characters"]
    )


def _key_and_content(table: Table) -> dict[str, Column]:
    first, *rest = (normalize_key_value(field) for field in table.primary_key.fields)
    if len(rest) > 1:
        raise ValueError(
            f"the key of {table.name} has more columns than the report can show"
        )
    # Rows with the same normalized key can differ in their non-key columns and in their raw string key values.
    compared_fields = [
        *(field for field in table.primary_key.fields if field.is_text),
        *table.value_fields,
    ]
    return {
        "key_1": first,
        "key_2": (rest[0] if rest else lit(None)).cast("string"),
        "has_null": any_of(part.isNull() for part in (first, *rest)),
        "content": array(
            [col(field.name).cast("string") for field in compared_fields]
        ).cast("array<string>"),
    }


def find_primary_key_violations(dfs: TableProvider, model: Model) -> DataFrame:
    """Return primary keys that contain a null or are duplicated, with counts of rows and distinct ``versions``.

    A first pass over the key columns finds these keys, so only their rows are shuffled for comparison.
    """
    candidates_df = stack_projections(
        _candidate_primary_key_violations(dfs, model),
        [(table.name, _key_and_content(table)) for table in model],
    )
    key_columns = [ITEM, "key_1", "key_2", "has_null"]
    invalid_keys_df = (
        candidates_df.groupBy(key_columns)
        .count()
        .filter(col("has_null") | (col("count") > 1))
        .drop("count")
    )
    violations_df = (
        lookup(
            candidates_df,
            materialize(invalid_keys_df),
            key_columns,
            "inner",
            nulls_match=True,
        )
        .groupBy(key_columns)
        .agg(count("*").alias("row_count"), count_distinct("content").alias("versions"))
        .withColumn("has_null", when(col("has_null"), "null_key").otherwise("repeated"))
        .withColumnRenamed("has_null", "problem")
    )
    return label_items(
        violations_df, "table_name string", [[name] for name in model.names]
    )


def find_unique_violations(dfs: TableProvider, model: Model) -> DataFrame:
    """Return duplicate values in unique columns, with the count and range of the affected row ids."""
    unique_fields = [
        (table, key.fields[0], key.nulls_collide)
        for table in model
        for key in table.unique_keys
    ]
    projections = [
        (
            table.name,
            {
                "shared_value": normalize_key_value(field).cast("string"),
                "id": col(table.id_column),
                "can_collide": lit(nulls_collide) | isnotnull(field.name),
            },
        )
        for table, field, nulls_collide in unique_fields
    ]
    duplicates_df = (
        stack_projections(dfs, projections)
        .filter("can_collide")
        .groupBy(ITEM, "shared_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter(col("row_count") > 1)
    )
    return label_items(
        duplicates_df,
        _COLUMN_LABEL_SCHEMA,
        [(table.name, field.name) for table, field, _ in unique_fields],
    )
