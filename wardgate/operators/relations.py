"""Joins and nesting across a model's relationships. Text is never modified, and no join fans out rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from wardgate.model import Model, Table
from wardgate.operators.frames import TableProvider, union_all
from wardgate.operators.enrich import LookupTable
from wardgate.operators.ids import filter_unique_ids
from wardgate.operators.keys import normalize_key_value, distinct_ids
from wardgate.operators.lookup import lookup, materialize_for_join

PART = "part"

# When enabled, Spark aggregates pre-sorted input in a single pass and preserves its output ordering.
AGGREGATE_IN_ORDER = "spark.sql.execution.replaceHashWithSortAgg"


def add_parent(
    df: DataFrame,
    column: str,
    parents: DataFrame,
    parent_id: str,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Left join ``parent_columns`` from the parent that ``column`` references. ``parents`` must be uniquely keyed."""
    return lookup(
        df,
        materialize_for_join(parents.select(parent_id, *parent_columns), df),
        {parent_id: col(column)},
    )


def build_parent_lookup(
    df: DataFrame,
    column: str,
    parents: DataFrame,
    parent_id: str,
    parent_columns: Sequence[str],
) -> LookupTable:
    """Build the lookup equivalent of :func:`add_parent`, for input that is cheap to rescan and may be skewed or highly duplicated."""
    return LookupTable(
        materialize_for_join(parents.select(parent_id, *parent_columns), df),
        {parent_id: col(column)},
    )


def resolve_bridge(
    frames: TableProvider, model: Model, bridge: Table, label_columns: Mapping[str, str]
) -> DataFrame:
    """Return the distinct bridge table pairs whose ids each match exactly one parent row, with a label from each.

    ``label_columns`` maps each parent table to its label column.
    """
    pairs = (
        frames[bridge.name]
        .select(bridge.columns)
        .distinct()
        .toDF("left_id", "right_id")
    )
    for side, fk in zip(("left", "right"), bridge.foreign_keys, strict=True):
        parent_id = model[fk.parent].id_column
        parents = filter_unique_ids(frames[fk.parent], parent_id).select(
            parent_id, label_columns[fk.parent]
        )
        pairs = lookup(
            pairs, parents.toDF(f"{side}_id", f"{side}_text"), f"{side}_id", "inner"
        )
    return pairs


def add_extension(
    df: DataFrame, extension_df: DataFrame, extension: Table, count_column: str
) -> DataFrame:
    """Add a one-to-one extension's row count per key as ``count_column``, and its values where that count is 1."""
    is_unique = count("*") == 1
    aggregated = extension_df.groupBy(extension.id_column).agg(
        count("*").alias(count_column),
        *(when(is_unique, F.max(f.name)).alias(f.name) for f in extension.value_fields),
    )
    return lookup(df, aggregated, extension.id_column).fillna(0, count_column)


def deduplicate_values(df: DataFrame, value_table: Table) -> DataFrame:
    """Drop nulls and deduplicate an (owner, value) table by normalized key, keeping the spelling that sorts first."""
    owner, value = value_table.fields
    return (
        df.dropna(subset=value_table.columns)
        .groupBy(owner.name, normalize_key_value(value).alias("_comparable"))
        .agg(F.min(value.name).alias(value.name))
        .drop("_comparable")
    )


def nest(frames: TableProvider, model: Model, value_table: Table) -> DataFrame:
    """Collect an (owner, value) table into a sorted, possibly empty ``nested_values`` array per ``parent_id``.

    All values of a parent end up in one row. Use :func:`nest_in_parts` if that row could be too large.
    """
    owner, value = value_table.fields
    parent = model[owner.parent]
    parents = distinct_ids(frames[parent.name], parent.id_column).toDF("parent_id")
    values = deduplicate_values(
        frames[value_table.name], value_table
    ).withColumnRenamed(owner.name, "parent_id")
    nested = (
        lookup(values, parents, "parent_id", "inner")
        .groupBy("parent_id")
        .agg(sort_array(collect_list(value.name)).alias("nested_values"))
    )
    return parents.join(nested, "parent_id", "left").withColumn(
        "nested_values", coalesce("nested_values", array())
    )


def unnest(df: DataFrame, array_column: str, value_table: Table) -> DataFrame:
    """Explode ``array_column`` into (owner, value) rows that satisfy the primary key of ``value_table``."""
    owner, value = value_table.columns
    return deduplicate_values(
        df.select(owner, explode(array_column).alias(value)), value_table
    )


def nest_in_parts(
    parents: DataFrame, key: str, children: Mapping[str, DataFrame], part_size: int
) -> DataFrame:
    """Add one array column per child DataFrame, splitting large parents across multiple rows.

    A parent with n children in total gets ceil(n / part_size) rows, and at least one, numbered from 0
    in ``part``. Children are hash-partitioned across the parts, so distinct children are spread roughly
    evenly and no task has to collect all children of a hot key. All child DataFrames share one shuffle,
    and also one sort if the result is computed with :data:`AGGREGATE_IN_ORDER` enabled.
    """
    entries = {}
    for child_name, df in children.items():
        value_columns = [name for name in df.columns if name != key]
        entries[child_name] = df.select(
            key,
            (
                struct(value_columns)
                if len(value_columns) > 1
                else col(value_columns[0])
            ).alias(child_name),
        )
    types = {
        child_name: df.schema[child_name].dataType for child_name, df in entries.items()
    }
    stacked = union_all(
        df.withColumns(
            {
                other: lit(None).cast(types[other])
                for other in entries
                if other != child_name
            }
        )
        for child_name, df in entries.items()
    ).filter(isnotnull(key))
    part_counts = stacked.groupBy(key).agg(
        ceil(count("*") / part_size).cast("int").alias("_parts")
    )
    multipart_parents = materialize_for_join(part_counts.filter("_parts > 1"), stacked)
    num_parts = coalesce("_parts", lit(1))
    # Map-side aggregation would not shrink the shuffle, and would cost a sort and a buffer per child DataFrame.
    nested = (
        lookup(stacked, multipart_parents, key)
        .select(
            key,
            coalesce(pmod(F.hash(*entries), "_parts"), lit(0)).alias(PART),
            *entries,
        )
        .repartition(key, PART)
        .sortWithinPartitions(key, PART)
        .groupBy(key, PART)
        .agg(
            *(
                sort_array(collect_list(child_name)).alias(child_name)
                for child_name in entries
            )
        )
    )
    return (
        lookup(parents, multipart_parents, key)
        .withColumn(PART, explode(sequence(lit(0), num_parts - 1)))
        .join(nested.hint("merge"), [key, PART], "left")
        .withColumns(
            {child_name: coalesce(child_name, array()) for child_name in entries}
        )
        .drop("_parts")
    )
