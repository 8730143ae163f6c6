"""Running totals and exact quantiles within groups of any size."""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wardgate.operators.lookup import MAX_HOT_KEYS, lookup
from wardgate.sources.scratch import materialize

# Groups with up to this many rows are small enough for a single task.
LARGEST_PLAIN_GROUP = 20_000

_SLICE = "_slice"

Names = Collection[str]


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _running_single_window(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    totals: Names,
    previous: Names,
) -> DataFrame:
    group_window = Window.partitionBy(group_key).orderBy(*order_by)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: F.sum(name).over(cumulative_window) for name in totals}
    return df.withColumns(
        sums | {name: lag(name).over(group_window) for name in previous}
    )


def _running_by_slice(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    totals: Names,
    previous: Names,
) -> DataFrame:
    """Range-partition the rows into even slices by (group_key, order_by) and evaluate the window within each.

    Only the last group of a slice can continue into the next, so at most two rows per slice are carried over.
    """
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = materialize(
        df.repartitionByRange(group_key, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    boundary_groups = (
        sliced.groupBy(_SLICE).agg(F.max(group_key).alias(group_key)).select(group_key)
    )
    carry_window = Window.partitionBy(group_key).orderBy(_SLICE)
    preceding_slices = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        sliced.join(broadcast(boundary_groups), group_key, "semi")
        .groupBy(group_key, _SLICE)
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            *(max_by(name, struct(*order_by)).alias(name) for name in previous),
        )
        .select(
            group_key,
            _SLICE,
            *(
                F.sum(name).over(preceding_slices).alias(_carry_column_name(name))
                for name in totals
            ),
            *(
                lag(name).over(carry_window).alias(_carry_column_name(name))
                for name in previous
            ),
        )
    )
    slice_window = Window.partitionBy(group_key, _SLICE).orderBy(*order_by)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    results = {
        name: F.sum(name).over(cumulative_window)
        + coalesce(_carry_column_name(name), lit(0))
        for name in totals
    }
    for name in previous:
        is_first_row = row_number().over(slice_window) == 1
        results[name] = when(is_first_row, col(_carry_column_name(name))).otherwise(
            lag(name).over(slice_window)
        )
    joined = sliced.join(broadcast(carryover), [group_key, _SLICE], "left")
    return joined.withColumns(results).select(df.columns)


def with_running_values(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``totals``, including the current row, and lagged ``previous`` values within each group.

    The group key must not be null, and ``order_by`` must be unique within a group. Regular groups use a
    plain window. That would send all rows of a hot key to one task, so skewed groups are range-partitioned.
    """
    totals = dict(totals or {})
    previous = dict(previous or {})
    df = materialize(df.withColumns(totals | previous))
    large_groups = (
        df.groupBy(group_key).count().filter(col("count") > LARGEST_PLAIN_GROUP)
    )
    hot_keys = [
        value
        for value, _ in large_groups.orderBy(desc("count"), group_key)
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
    non_skewed = _running_single_window(
        df.filter(~col(group_key).isin(hot_keys)), group_key, order_by, totals, previous
    )
    if not hot_keys:
        return non_skewed
    return non_skewed.unionByName(
        _running_by_slice(
            df.filter(col(group_key).isin(hot_keys)),
            group_key,
            order_by,
            totals,
            previous,
        )
    )


def exact_quantiles(
    df: DataFrame, group_key: str, value_column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact quantiles per group. Quantile p of n ascending values is the value at position ceil(p * n)."""
    histogram = df.groupBy(group_key, value_column).agg(count("*").alias("_rows"))
    ranked = with_running_values(
        histogram, group_key, [value_column], totals={"_position": col("_rows")}
    )
    group_sizes = ranked.groupBy(group_key).agg(F.sum("_rows").alias("_size"))

    def compute_quantile(fraction: Fraction) -> Column:
        reaches_quantile = (
            col("_position") * fraction.denominator >= col("_size") * fraction.numerator
        )
        return F.min(when(reaches_quantile, col(value_column)))

    return (
        lookup(ranked, group_sizes, group_key)
        .groupBy(group_key)
        .agg(
            *(
                compute_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            )
        )
    )
