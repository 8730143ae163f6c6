"""DataFrame helpers for processing many tables and columns in a single query plan."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from wardgate.functions.flags import conditional_counts
from wardgate.session import shuffle_partitions

ITEM = "item"


class TableProvider(Protocol):
    """A source of DataFrames by table name, such as a dict, the extracts or a store."""

    def __contains__(self, table: str, /) -> bool: ...

    def __getitem__(self, table: str, /) -> DataFrame: ...


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, as a balanced tree to avoid repeatedly analysing a growing plan."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash partition across all shuffle partitions, ahead of work that is expensive for its input size.

    The explicit partition count stops adaptive query execution (AQE) from coalescing small partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *columns)


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a small DataFrame of model metadata as a literal in the plan, without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def stack_projections(
    tables: TableProvider, projections: Sequence[tuple[str, Mapping[str, Column]]]
) -> DataFrame:
    """Stack the rows of several projections, tagging each with its projection's index in ``item``.

    A projection is a table name and named expressions, with the same schema for all projections. Each
    table is scanned once, and a single aggregation can then cover every column, key or rule of the model
    instead of needing a shuffle for each.
    """
    by_table: dict[str, list[list[Column]]] = {}
    for index, (table, exprs) in enumerate(projections):
        columns = [
            lit(index).alias(ITEM),
            *(expr.alias(name) for name, expr in exprs.items()),
        ]
        by_table.setdefault(table, []).append(columns)
    return union_all(
        tables[table].select(
            selects[0]
            if len(selects) == 1
            else inline(array([struct(cols) for cols in selects]))
        )
        for table, selects in by_table.items()
    )


def label_items(
    results: DataFrame,
    schema: str,
    labels: Iterable[Sequence[Any]],
    keep_all: bool = False,
) -> DataFrame:
    """Replace the ``item`` index from :func:`stack_projections` with leading label columns.

    With ``keep_all``, intended for results of one row per item, an item without a result gets a row of nulls.
    """
    indexed_labels = ((index, *label) for index, label in enumerate(labels))
    labels_df = literal_table(
        results.sparkSession, f"{ITEM} int, {schema}", indexed_labels
    )
    labelled = (
        labels_df.join(results, ITEM, "left")
        if keep_all
        else broadcast(labels_df).join(results, ITEM)
    )
    return labelled.drop(ITEM)


def count_by_condition(
    dfs: Mapping[str, DataFrame],
    conditions: Mapping[str, Column],
    tables: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that meet each condition, returning one row per ``table_name``, including empty tables.

    The DataFrames must have the same columns. Any ``tables`` missing from ``dfs`` are reported as empty.
    """
    combined = union_all(
        df.withColumn(ITEM, lit(index)) for index, df in enumerate(dfs.values())
    )
    counts = combined.groupBy(ITEM).agg(*conditional_counts(conditions))
    table_names = dict.fromkeys([*dfs, *tables])
    return label_items(
        counts, "table_name string", ([name] for name in table_names), keep_all=True
    ).fillna(0)


def row_counts(dfs: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return one row per table with its ``table_name`` and row count."""
    return count_by_condition(
        {name: df.select() for name, df in dfs.items()}, {count_column: lit(True)}
    )
