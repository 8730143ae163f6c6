"""Traverse foreign keys to find dependent or referenced rows.

The foreign key graph is acyclic, so visiting each table once in dependency order is sufficient.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wardgate.functions.flags import all_of, any_of
from wardgate.model import Model, Table
from wardgate.operators.enrich import LookupTable, enrich
from wardgate.operators.frames import ITEM, TableProvider, stack_projections, union_all
from wardgate.operators.keys import distinct_ids, normalized_key_columns
from wardgate.operators.lookup import lookup, flag_matches, materialize_for_join
from wardgate.operators.validate import VIOLATIONS
from wardgate.sources.scratch import materialize

DEPENDENT = "is_dependent"


def mark_dependent(
    df: DataFrame, table: Table, root: str, ids_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``is_dependent``, true for root rows with one of the given ids and for rows that reference one."""
    ids_by_column = {
        fk.column: ids_by_table[fk.parent]
        for fk in table.foreign_keys
        if fk.parent in ids_by_table
    }
    if table.name == root:
        ids_by_column = {table.id_column: ids_by_table[root]}
    flag_columns = [f"_via_{column}" for column in ids_by_column]
    lookup_tables = (
        LookupTable(
            ids_df.toDF(column).withColumn(flag_column, lit(True)),
            {column: col(column)},
            sparse=True,
        )
        for (column, ids_df), flag_column in zip(
            ids_by_column.items(), flag_columns, strict=True
        )
    )
    return (
        enrich(df, *lookup_tables)
        .withColumn(DEPENDENT, any_of(map(isnotnull, flag_columns)))
        .drop(*flag_columns)
    )


def dependent_ids(
    dfs: TableProvider, model: Model, root: str, root_ids_df: DataFrame
) -> dict[str, DataFrame]:
    """Return ids by table: the distinct ids in ``root_ids_df`` and the dependent ids of each non-leaf descendant."""
    ids_by_table = {root: root_ids_df}
    for name in model.with_descendants(root)[1:]:
        if model.links_to(name):
            dependents_df = mark_dependent(
                dfs[name], model[name], root, ids_by_table
            ).filter(DEPENDENT)
            ids_by_table[name] = materialize_for_join(
                distinct_ids(dependents_df, model[name].id_column), dfs[name]
            )
    return ids_by_table


def mark_dependents(
    dfs: TableProvider, model: Model, root: str, root_ids_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the root table and its descendants, with ``is_dependent`` flagging rows that depend on ``root_ids_df``."""
    ids_by_table = dependent_ids(dfs, model, root, root_ids_df)
    return {
        name: mark_dependent(dfs[name], model[name], root, ids_by_table)
        for name in model.with_descendants(root)
    }


def referenced_ids(
    child_dfs: Mapping[str, DataFrame], model: Model, parent: str
) -> DataFrame | None:
    """Return the distinct ``parent`` ids referenced by ``child_dfs``, or None if none has a foreign key to it."""
    id_column = model[parent].id_column
    foreign_keys = [fk for fk in model.links_to(parent) if fk.table in child_dfs]
    if not foreign_keys:
        return None
    return distinct_ids(
        stack_projections(
            child_dfs, [(fk.table, {id_column: col(fk.column)}) for fk in foreign_keys]
        ),
        id_column,
    )


def remap_foreign_key(
    df: DataFrame, table: Table, column: str, id_mapping_df: DataFrame
) -> DataFrame:
    """Replace merged ids in a foreign key column with their survivor ids.

    ``id_mapping_df`` maps each ``merged_id``, including the survivors' own, to its ``survivor_id``. If
    the column is part of the primary key, each survivor's rows are deduplicated on the remapped key.
    """
    remapped_df = lookup(df, id_mapping_df, {"merged_id": col(column)}).withColumn(
        column, coalesce("survivor_id", column)
    )
    key_columns = normalized_key_columns(table.primary_key)
    if column not in key_columns:
        return remapped_df.select(df.columns)
    needs_dedup = isnotnull("survivor_id") & all_of(map(isnotnull, key_columns))
    deduplicated_df = (
        remapped_df.filter(needs_dedup)
        .groupBy(*key_columns.values())
        .agg(F.min(struct(df.columns)).alias("_row"))
    )
    return (
        remapped_df.filter(~needs_dedup)
        .select(df.columns)
        .unionByName(deduplicated_df.select("_row.*"))
    )


def _failing_references(orphans_df: DataFrame, table: Table) -> DataFrame:
    parent_refs = [
        when(
            array_contains(VIOLATIONS, fk.rule),
            struct(
                lit(fk.parent).alias("root_table"), col(fk.column).alias("root_key")
            ),
        )
        for fk in table.foreign_keys
    ]
    return orphans_df.select(
        lit(table.name).alias("table_name"),
        col(table.id_column).alias("id"),
        array_compact(array(parent_refs)).alias("failing"),
    )


def trace_orphans(
    orphan_dfs: Mapping[str, DataFrame], input_dfs: TableProvider, model: Model
) -> DataFrame:
    """Trace rows rejected for foreign key violations back to their root-cause keys.

    ``orphan_dfs`` holds those rows by table, with their ``violations``, and ``input_dfs`` holds the tables
    before validation. Returns one row per root key and affected table: ``cause`` is 'missing' if no
    input row has the root key and 'refused' otherwise, and ``rows_lost`` counts the rejected rows.

    Rows with the same failing references have the same roots, so they are aggregated first and traced once.
    """
    root_columns = ["root_table", "root_key"]
    references_df = union_all(
        _failing_references(df, model[name]) for name, df in orphan_dfs.items()
    )
    parents = [name for name in model.names if model.links_to(name)]
    edges_df = materialize(
        references_df.filter(col("table_name").isin(parents))
        .select("table_name", "id", inline("failing"))
        .toDF(*root_columns, "next_table", "next_key")
        .distinct()
    )
    traces_df = (
        references_df.groupBy("table_name", "failing")
        .count()
        .select("*", inline("failing"))
    )
    for _ in range(max(map(model.level, parents))):
        next_root = {
            "root_table": coalesce("next_table", "root_table"),
            "root_key": coalesce("next_key", "root_key"),
        }
        traces_df = (
            lookup(traces_df, edges_df, root_columns)
            .withColumns(next_root)
            .drop("next_table", "next_key")
        )
    rejected_counts_df = materialize(
        traces_df.distinct()
        .groupBy(*root_columns, "table_name")
        .agg(F.sum("count").alias("rows_lost"))
    )

    input_ids_df = stack_projections(
        input_dfs,
        [
            (n, {"root_table": lit(n), "root_key": col(model[n].id_column)})
            for n in parents
        ],
    )
    input_roots_df = lookup(
        input_ids_df.drop(ITEM),
        rejected_counts_df.select(root_columns).distinct(),
        root_columns,
        "inner",
    ).distinct()
    cause = when(col("_offered"), "refused").otherwise("missing").alias("cause")
    return flag_matches(
        rejected_counts_df, input_roots_df, root_columns, "_offered"
    ).select(*root_columns, "table_name", cause, "rows_lost")
