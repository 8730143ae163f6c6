"""Enrich a large table from several lookup tables while shuffling as few of its rows as possible.

Small lookup tables are broadcast joined. For the others, the input's most frequent keys are counted and
resolved by a separate broadcast join, so no hot key or heavily duplicated row reaches a shuffle. For
sparse lookups, a Bloom filter rules out nearly all remaining rows. Only the unresolved rows are shuffled
and joined exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)

from wardgate.functions.flags import any_of
from wardgate.operators.lookup import MAX_HOT_KEYS, lookup
from wardgate.operators.screen import BloomFilter
from wardgate.session import run_concurrently
from wardgate.sources.scratch import materialize, reads_much


@dataclass(frozen=True, eq=False)
class LookupTable:
    """A lookup table with at most one narrow row per key, read directly from files unless it is small.

    ``on`` maps each join key column to an expression of the same type over the rows to be enriched.
    ``sparse`` indicates that few of those rows are expected to match.
    """

    frame: DataFrame
    on: Mapping[str, Column]
    nulls_match: bool = False
    sparse: bool = False

    @property
    def values(self) -> list[str]:
        return [name for name in self.frame.columns if name not in self.on]


def _lookup_hot_keys(
    df: DataFrame, table: LookupTable, bloom_filter: BloomFilter | None
) -> DataFrame:
    """Return the most frequent keys that would otherwise be shuffled, with their lookup values or nulls."""
    keys = df.select([expr.alias(name) for name, expr in table.on.items()])
    counts = (
        (bloom_filter.suspects(keys, *table.on) if bloom_filter else keys)
        .groupBy(*table.on)
        .count()
    )
    hot_keys = (
        counts.orderBy(desc("count"), *table.on).limit(MAX_HOT_KEYS).drop("count")
    )
    matched = lookup(
        table.frame, broadcast(hot_keys), list(table.on), "semi", table.nulls_match
    )
    return materialize(
        lookup(
            hot_keys, broadcast(matched), list(table.on), nulls_match=table.nulls_match
        )
    )


def _join_large(df: DataFrame, tables: Sequence[LookupTable]) -> DataFrame:
    bloom_filters = {
        table: BloomFilter(table.frame.select(*table.on))
        for table in tables
        if table.sparse
    }
    hot_keys = run_concurrently(
        df.sparkSession,
        lambda table: _lookup_hot_keys(df, table, bloom_filters.get(table)),
        tables,
    )
    unresolved_flags = {table: f"_open_{index}" for index, table in enumerate(tables)}
    for table, flag in unresolved_flags.items():
        key_exprs = table.on.values()
        df = (
            bloom_filters[table].mark(df, flag, *key_exprs)
            if table.sparse
            else df.withColumn(flag, lit(True))
        )
        hot_lookup = broadcast(hot_keys[table].withColumn("_answered", lit(True)))
        df = lookup(df, hot_lookup, table.on, nulls_match=True)
        df = df.withColumn(flag, col(flag) & isnull("_answered")).drop("_answered")

    any_unresolved = any_of(map(col, unresolved_flags.values()))
    pending = df.filter(any_unresolved)
    # To avoid skew in joins a row does not need, salt it with a hash of all its keys, one of which is rare.
    salt = xxhash64(
        *(expr for table in tables for expr in table.on.values())
    ).bitwiseOR(1)
    for table, flag in unresolved_flags.items():
        aliases = {name: f"_late_{name}" for name in table.values}
        on = {**table.on, "_lane": when(col(flag), 0).otherwise(salt)}
        # A plain literal salt would be optimised out of the join key.
        lookup_df = table.frame.withColumnsRenamed(aliases).withColumn(
            "_lane", explode(array(lit(0).cast("long")))
        )
        pending = lookup(pending, lookup_df, on, nulls_match=table.nulls_match)
        pending = pending.withColumns(
            {name: coalesce(name, aliases[name]) for name in aliases}
        ).drop(*aliases.values())
    return (
        df.filter(~any_unresolved).unionByName(pending).drop(*unresolved_flags.values())
    )


def enrich(df: DataFrame, *tables: LookupTable) -> DataFrame:
    """Left join the value columns of every lookup table to ``df``. A large ``df`` is scanned several times."""
    may_shuffle = not df.isStreaming and reads_much(df)
    large_tables = [
        table for table in tables if may_shuffle and reads_much(table.frame)
    ]
    columns = (
        [*df.columns, *(name for table in tables for name in table.values)]
        if large_tables
        else None
    )
    if large_tables:
        df = _join_large(df, large_tables)
    for table in tables:
        if table not in large_tables:
            df = lookup(df, table.frame, table.on, nulls_match=table.nulls_match)
    return df.select(columns) if large_tables else df
