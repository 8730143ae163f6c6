"""Skew-aware lookup joins, for inputs in which one join key may hold a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit

from wardgate.operators.screen import BloomFilter
from wardgate.session import set_conf_default
from wardgate.sources.scratch import materialize, reads_much

JoinKey = str | Sequence[str] | Mapping[str, Column]

# Number of most frequent keys to broadcast join. No remaining key can hold a thousandth of the rows.
MAX_HOT_KEYS = 1000

_KEEP_ALL_PARTITIONS = 2**31 - 1


def _join_key_columns(on: JoinKey) -> Mapping[str, Column]:
    if isinstance(on, Mapping):
        return on
    return {name: col(name) for name in ([on] if isinstance(on, str) else on)}


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Left, inner, semi or anti join ``df`` to ``lookup_df``, dropping the lookup side's key columns.

    ``on`` names columns of both sides, or maps each key column of ``lookup_df`` to an expression over
    ``df``.

    The lookup side is usually aggregated by the join key. Spark would run that aggregation and the join in
    one stage, where adaptive query execution (AQE) can neither see the aggregated size nor split a hot key.
    Forcing a separate exchange lets AQE broadcast the lookup side if its measured size allows, and
    otherwise split the skewed partition of a hot or null key across many tasks.
    """
    # Skew join optimisation may add a downstream shuffle, which Spark only accepts when forced.
    set_conf_default(
        df.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    on = _join_key_columns(on)
    aliases = {name: f"_fact_{name}" for name in on}
    # Coalescing to more partitions than exist moves no data, but hides the partitioning from the planner.
    lookup_df = lookup_df.withColumnsRenamed(aliases).coalesce(_KEEP_ALL_PARTITIONS)
    conditions = [
        (
            expr.eqNullSafe(col(aliases[name]))
            if nulls_match
            else expr == col(aliases[name])
        )
        for name, expr in on.items()
    ]
    return df.join(lookup_df, conditions, how).drop(*aliases.values())


def lookup_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    count_column: str,
    how: str = "left",
) -> DataFrame:
    """Run a left or inner :func:`lookup`, broadcasting the hot keys so that their rows are not shuffled.

    ``lookup_df`` must have one narrow row per key, with that key's row count in ``count_column``.
    Both sides are scanned twice, so they should be read directly from files.
    """
    hot_keys = broadcast(
        lookup_df.orderBy(desc(count_column), *_join_key_columns(on)).limit(
            MAX_HOT_KEYS
        )
    )
    return lookup(df, hot_keys, on, "inner").unionByName(
        lookup(lookup(df, hot_keys, on, "anti"), lookup_df, on, how)
    )


def lookup_sparse(
    df: DataFrame, lookup_df: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup` in which few rows match, using a Bloom filter to shuffle only the possible matches.

    The join keys must have the same types on both sides. Both sides are scanned twice, so they should be
    read directly from files.
    """
    on = _join_key_columns(on)
    bloom_filter = BloomFilter(lookup_df.select(*on))
    joined = lookup(bloom_filter.suspects(df, *on.values()), lookup_df, on, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        bloom_filter.cleared(df, *on.values()), allowMissingColumns=True
    )


def materialize_for_join(lookup_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``lookup_df``, which is expected to be small, if the ``df`` it will be joined to is large.

    AQE learns the size of the lookup side only after it has started shuffling ``df``. Materializing makes
    the size known at planning time, so if it is small enough to broadcast, ``df`` is not shuffled at all.
    """
    return materialize(lookup_df) if reads_much(df) else lookup_df


def flag_matches(
    df: DataFrame, keys: DataFrame, on: JoinKey, flag: str, nulls_match: bool = False
) -> DataFrame:
    """Add the column ``flag``: true where the row's key is among the distinct ``keys``, else null."""
    return lookup(df, keys.withColumn(flag, lit(True)), on, nulls_match=nulls_match)
