"""Column profiling and low-cost estimates of data quality issues ahead of a full audit."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from wardgate.functions.flags import conditional_counts
from wardgate.functions.text import normalise_text
from wardgate.model import Model, Table
from wardgate.operators.conform import conform_to_schema, type_violations
from wardgate.operators.frames import (
    ITEM,
    TableProvider,
    label_items,
    stack_projections,
)
from wardgate.operators.row_rules import row_violations
from wardgate.operators.validate import foreign_key_violations

# Counters per column in the frequent-items sketch. The estimation error is below 1/4,000 of the row count.
SKETCH_COUNTERS = 10_000
MIN_HOT_KEY_SHARE = 0.001


def _number_or_text(column: str, sql_type: str) -> dict[str, Column]:
    """Project a column of any type onto a common (number, text) schema, so all columns can share one shuffle."""
    number, text = lit(None), lit(None)
    if sql_type in ("bigint", "int", "boolean"):
        number = col(column)
    elif sql_type == "date":
        number = unix_date(column)
    else:
        text = normalise_text(column) if sql_type == "string" else col(column)
    return {"number": number.cast("bigint"), "text": text.cast("string")}


def column_profile(frames: TableProvider, model: Model) -> DataFrame:
    """Compute each column's null count, empty string count, exact distinct count and top value frequency."""
    dtypes = {table.name: dict(frames[table.name].dtypes) for table in model}
    columns = [(table.name, column) for table in model for column in table.columns]
    values = stack_projections(
        frames,
        [
            (name, _number_or_text(column, dtypes[name][column]))
            for name, column in columns
        ],
    )
    row_count = col("count")
    is_not_null = isnotnull("number") | isnotnull("text")
    profile = (
        values.groupBy(ITEM, "number", "text")
        .count()
        .groupBy(ITEM)
        .agg(
            F.sum(row_count).alias("table_rows"),
            F.sum(when(~is_not_null, row_count)).alias("null_rows"),
            F.sum(when(col("text") == "", row_count)).alias("empty_rows"),
            count_if(is_not_null).alias("distinct_values"),
            F.max(when(is_not_null, row_count)).alias("commonest_rows"),
        )
    )
    return label_items(
        profile, "table_name string, column_name string", columns, keep_all=True
    ).fillna(0)


def find_hot_keys(frames: TableProvider, model: Model, share: float) -> DataFrame:
    """Find values that make up at least ``share`` of a foreign key column, using a frequent-items sketch.

    Every such value is reported, and none with less than half that share. Each task emits one
    fixed-size sketch per column, so the shuffle does not grow with key cardinality.
    """
    if not MIN_HOT_KEY_SHARE <= share <= 1:
        raise ValueError(f"share must be from {MIN_HOT_KEY_SHARE} to 1")
    foreign_keys = model.foreign_keys
    threshold = 0.75 * share
    top_keys = call_function(
        "approx_top_k", col("key"), lit(int(2 / share) + 1), lit(SKETCH_COUNTERS)
    )
    hot_keys = (
        stack_projections(
            frames, [(fk.table, {"key": col(fk.column)}) for fk in foreign_keys]
        )
        .filter(isnotnull("key"))
        .groupBy(ITEM)
        .agg(top_keys.alias("commonest"), count("*").alias("filled_rows"))
        .select(
            ITEM, inline("commonest").alias("key_value", "rows_estimate"), "filled_rows"
        )
        .filter(col("rows_estimate") >= threshold * col("filled_rows"))
    )
    return label_items(
        hot_keys,
        "table_name string, column_name string",
        [(fk.table, fk.column) for fk in foreign_keys],
    )


def estimate_violation_rates(
    df: DataFrame,
    table: Table,
    parent_ids: Mapping[str, DataFrame],
    clock: datetime,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate each rule's violation rate from a Bernoulli sample, excluding primary and unique key rules."""
    sample = conform_to_schema(df.sample(fraction=fraction, seed=seed), table)
    flagged, fk_violations = foreign_key_violations(sample, table, parent_ids)
    violations = (
        type_violations(sample, table)
        | row_violations(sample, table, clock)
        | fk_violations
    )
    counts = flagged.agg(
        count("*").alias("rows_sampled"), *conditional_counts(violations)
    )
    return counts.unpivot("rows_sampled", list(violations), "rule", "violating").select(
        "rule",
        df.agg(count("*")).scalar().alias("table_rows"),
        "rows_sampled",
        try_divide("violating", "rows_sampled").alias("rate_estimate"),
    )
