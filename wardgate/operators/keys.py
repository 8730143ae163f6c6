"""Primary key and unique constraint checks.

Duplicates are found by counting on the key columns alone and joining the few duplicate values back.
The count is partially aggregated before the shuffle, so a value held by a third of the rows costs one
row per task, whereas a window partitioned by the key would send all those rows to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, lit, rtrim

from wardgate.functions.flags import any_of
from wardgate.functions.text import normalise_text
from wardgate.model import Field, Key
from wardgate.operators.enrich import LookupTable, enrich
from wardgate.operators.ids import repeated, should_use_bitmap
from wardgate.operators.lookup import lookup, materialize_for_join
from wardgate.operators.screen import BloomFilter
from wardgate.sources.scratch import materialize, reads_much


def normalize_key_value(field: Field, column: str | None = None) -> Column:
    """Normalize a field's value for key comparison, reading it from ``column`` if given."""
    value = col(column or field.name)
    if not field.is_text:
        return value
    return rtrim(value) if field.case_sensitive else normalise_text(value)


def normalized_key_columns(key: Key) -> dict[str, Column]:
    """Map each key column name to its normalized expression."""
    return {field.name: normalize_key_value(field) for field in key.fields}


def select_key_values(
    df: DataFrame, key: Key, *extra_columns: Column | str
) -> DataFrame:
    """Select ``extra_columns`` and the normalized key. Keys with a null are dropped unless ``key.nulls_collide``."""
    key_columns = normalized_key_columns(key)
    values = df.select(
        *extra_columns, *(expr.alias(name) for name, expr in key_columns.items())
    )
    return values if key.nulls_collide else values.dropna(subset=list(key_columns))


def find_key_conflicts(df: DataFrame, key: Key) -> DataFrame:
    """Return the normalized values that violate a key, with their ``row_count``. Any null violates a primary key."""
    key_columns = normalized_key_columns(key)
    counts = (
        suspects(df, key)
        .withColumns(key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
    )
    is_duplicate = col("row_count") > 1
    has_null = any_of(map(isnull, key_columns))
    if key.is_primary:
        return counts.filter(is_duplicate | has_null)
    return counts.filter(
        is_duplicate if key.nulls_collide else is_duplicate & ~has_null
    )


def distinct_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct non-null values of ``id_column``."""
    return df.select(id_column).filter(isnotnull(id_column)).distinct()


def build_key_lookup(
    values: DataFrame, key: Key, flag: str, within: Sequence[str] = ()
) -> LookupTable:
    """Build a lookup table that sets ``flag`` on rows matching a few distinct key ``values``, per ``within`` group."""
    on = {name: col(name) for name in within} | normalized_key_columns(key)
    # There are fewer values than rows in their source files, but Spark greatly overestimates their size after joins.
    values = values if reads_much(values) else broadcast(values)
    return LookupTable(
        values.withColumn(flag, lit(True)), on, key.nulls_collide, sparse=True
    )


def flag_duplicate_keys(
    df: DataFrame,
    reference_df: DataFrame,
    key: Key,
    flag: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Flag the rows whose key is duplicated in ``reference_df``, per ``within`` group if given."""
    return enrich(
        df,
        build_key_lookup(
            repeated(select_key_values(reference_df, key, *within), key.nulls_collide),
            key,
            flag,
            within,
        ),
    )


def suspects(df: DataFrame, key: Key) -> DataFrame:
    """Return a superset of the rows whose key is null or duplicated.

    For the ids of a large table, a Bloom filter leaves few false positives and is cheaper than grouping all rows.
    """
    if key.nulls_collide or not should_use_bitmap(select_key_values(df, key)):
        return df
    [id_column] = normalized_key_columns(key)
    flagged = BloomFilter(repeated(select_key_values(df, key))).mark(
        df, "_suspect", id_column
    )
    return flagged.filter(col("_suspect") | isnull(id_column)).drop("_suspect")


def holders(stored: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Return the stored rows whose key matches a row of the batch.

    A small batch is broadcast and a large one is applied as a Bloom filter, to avoid shuffling the whole stored table.
    """
    batch_keys = materialize_for_join(select_key_values(batch, key).distinct(), stored)
    if reads_much(stored) and reads_much(batch_keys):
        stored = BloomFilter(batch_keys).suspects(
            stored, *normalized_key_columns(key).values()
        )
    return lookup(
        stored, batch_keys, normalized_key_columns(key), "semi", key.nulls_collide
    )


def get_existing_keys(stored: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Return the stored keys that could conflict with the batch, or all stored keys if the table is small."""
    return (
        materialize(select_key_values(holders(stored, batch, key), key))
        if reads_much(stored)
        else select_key_values(stored, key)
    )
