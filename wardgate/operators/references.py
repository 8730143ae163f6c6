"""Referential integrity reports.

A parent row satisfies a foreign key whether or not it is valid itself.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from wardgate.model import ForeignKey, Model, Table
from wardgate.operators.enrich import enrich
from wardgate.operators.frames import (
    ITEM,
    TableProvider,
    label_items,
    literal_table,
    stack_projections,
)
from wardgate.operators.ids import flag_unknown_ids, repeated, unknown_id_lookup
from wardgate.operators.keys import distinct_ids, build_key_lookup
from wardgate.sources.scratch import reads_much


def _child_keys(
    frames: TableProvider, model: Model, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the ``parent`` table number and referenced ``key`` for each foreign key (``item``) and child row."""
    return stack_projections(
        frames,
        [
            (fk.table, {"parent": lit(model.number(fk.parent)), "key": col(fk.column)})
            for fk in foreign_keys
        ],
    )


def _count_child_keys(child_keys: DataFrame) -> DataFrame:
    return child_keys.groupBy(ITEM, "parent", "key").agg(count("*").alias("row_count"))


def _parent_keys(
    frames: TableProvider, model: Model, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    parents = dict.fromkeys(fk.parent for fk in foreign_keys)
    projections = [
        (name, {"parent": lit(model.number(name)), "key": col(model[name].id_column)})
        for name in parents
    ]
    return (
        stack_projections(frames, projections)
        .drop(ITEM)
        .filter(isnotnull("key"))
        .distinct()
    )


def count_unmatched_keys(
    frames: TableProvider, model: Model, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the ``row_count`` per foreign key (``item``) for each ``key`` that is null or has no parent row.

    If the parent ids are too large to broadcast, references are aggregated before the join to avoid skew.
    """
    children = _child_keys(frames, model, foreign_keys)
    parents = _parent_keys(frames, model, foreign_keys)
    if reads_much(parents):
        return _count_child_keys(children).join(parents, ["parent", "key"], "anti")
    return _count_child_keys(
        children.join(broadcast(parents), ["parent", "key"], "anti")
    )


def missing_parents(
    frames: TableProvider, model: Model, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Report each missing parent key with its child row count. Nulls count only if the column is required."""
    labelled = label_items(
        count_unmatched_keys(frames, model, foreign_keys),
        "table_name string, column_name string, parent_table string, is_required boolean",
        [(fk.table, fk.column, fk.parent, fk.required) for fk in foreign_keys],
    )
    return labelled.filter(isnotnull("key") | col("is_required")).select(
        "table_name",
        "column_name",
        col("key").alias("missing_key"),
        "parent_table",
        "is_required",
        "row_count",
    )


def find_orphan_rows(
    df: DataFrame, foreign_key: ForeignKey, parent_ids: DataFrame
) -> DataFrame:
    """Return rows whose foreign key matches no parent id. Nulls count only if the column is required."""
    flagged = flag_unknown_ids(
        df, df.select(foreign_key.column), parent_ids, "_unknown"
    )
    return flagged.filter(
        col("_unknown") | (isnull(foreign_key.column) & foreign_key.required)
    ).drop("_unknown")


def find_broken_links(frames: TableProvider, model: Model, bridge: Table) -> DataFrame:
    """Return the distinct bridge table pairs with a null or unmatched foreign key, and which side is missing."""
    pairs = frames[bridge.name].select(bridge.columns).toDF("left_id", "right_id")
    (left_lookup, left_unknown), (right_lookup, right_unknown) = (
        unknown_id_lookup(
            pairs.select(column),
            distinct_ids(frames[fk.parent], model[fk.parent].id_column),
            f"_{column}",
        )
        for column, fk in zip(pairs.columns, bridge.foreign_keys, strict=True)
    )
    flagged = enrich(pairs, left_lookup, right_lookup)
    left_missing = left_unknown | isnull("left_id")
    right_missing = right_unknown | isnull("right_id")
    missing_end = (
        when(left_missing & right_missing, "both")
        .when(left_missing, "left")
        .otherwise("right")
    )
    return (
        flagged.filter(left_missing | right_missing)
        .groupBy(
            lit(bridge.name).alias("table_name"),
            "left_id",
            "right_id",
            missing_end.alias("missing_end"),
        )
        .agg(count("*").alias("row_count"))
    )


def find_extension_conflicts(
    frames: TableProvider, model: Model, extension: Table, value_column: str
) -> DataFrame:
    """Find duplicate or orphaned keys in an extension table, which shares its parent's primary key.

    Returns the key, ``row_count``, ``distinct_values`` (of ``value_column``) and ``parent_exists``.
    """
    key = extension.id_column
    parent = model[extension.fields[0].parent]
    df = frames[extension.name]
    parent_lookup, is_unknown = unknown_id_lookup(
        df.select(key), distinct_ids(frames[parent.name], parent.id_column), "_parent"
    )
    parent_exists = isnotnull(key) & is_unknown.isNull()
    return (
        enrich(
            df,
            parent_lookup,
            build_key_lookup(
                repeated(df.select(key)), extension.primary_key, "_repeats"
            ),
        )
        .filter(col("_repeats") | ~parent_exists)
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            count_distinct(value_column).alias("distinct_values"),
            bool_and(parent_exists).alias("parent_exists"),
        )
    )


def profile_fanout(frames: TableProvider, model: Model) -> DataFrame:
    """Profile the distribution of child rows per parent for every foreign key.

    The exact median is computed from a histogram of child counts. It has fewer than
    sqrt(2n) + 1 entries for n child rows, since the distinct counts sum to at most n.
    """
    foreign_keys = model.foreign_keys
    parent_keys = _parent_keys(frames, model, foreign_keys)
    fk_parents = [
        (item, model.number(fk.parent)) for item, fk in enumerate(foreign_keys)
    ]
    histogram = (
        parent_keys.join(
            broadcast(
                literal_table(
                    parent_keys.sparkSession, f"{ITEM} int, parent int", fk_parents
                )
            ),
            "parent",
        )
        .join(
            _count_child_keys(_child_keys(frames, model, foreign_keys)),
            [ITEM, "parent", "key"],
            "left",
        )
        .groupBy(ITEM, coalesce("row_count", lit(0)).alias("children"))
        .agg(count("*").alias("holders"), F.min("key").alias("first_key"))
    )
    fk_window = Window.partitionBy(ITEM)
    reaches_median = 2 * F.sum("holders").over(fk_window.orderBy("children")) >= F.sum(
        "holders"
    ).over(fk_window)
    child_count = col("children")
    parent_count = col("holders")
    metrics = (
        histogram.withColumn("reaches_half", reaches_median)
        .groupBy(ITEM)
        .agg(
            F.sum(parent_count).alias("parents"),
            F.sum(when(child_count == 0, parent_count)).alias("childless_parents"),
            F.sum(child_count * parent_count).alias("child_rows"),
            F.min(when(col("reaches_half"), child_count)).alias("median_children"),
            F.max(child_count).alias("max_children"),
            max_by("first_key", child_count).alias("hottest_key"),
        )
    )
    labels = [(fk.table, fk.column, fk.parent) for fk in foreign_keys]
    report = label_items(
        metrics,
        "table_name string, column_name string, parent_table string",
        labels,
        keep_all=True,
    )
    return report.fillna(0, ["parents", "childless_parents", "child_rows"])
