"""Distributed implementations of operations that have sequential, row-by-row semantics."""

from collections.abc import Callable, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from wardgate.functions.flags import all_of
from wardgate.model import Key
from wardgate.operators.frames import union_all
from wardgate.operators.graph import connected_components
from wardgate.operators.ids import repeated
from wardgate.operators.keys import normalized_key_columns
from wardgate.operators.lookup import lookup
from wardgate.operators.running import with_running_values
from wardgate.sources.scratch import materialize, release

Transition = Callable[[Column, Column], Column]

# Maximum number of events per key that are collected and folded as one array.
BLOCK_SIZE = 256

# Nearly all conflicts are resolved after this many passes; only long conflict chains remain.
PASSES_BEFORE_CHAINS = 3

# Maximum number of rows per conflict chain that a task resolves sequentially in one pass.
CHAIN_STRETCH = 100_000


def _fold_blocks(
    events: DataFrame, key: str, transition: Transition, states: Column, max_events: int
) -> DataFrame:
    """Compute the ``state`` before each ``_position`` of a key from its ``event`` rows and ``start`` state."""
    blocks = events.groupBy(
        key, "start", floor(col("_position") / BLOCK_SIZE).alias("_block")
    ).agg(sort_array(collect_list(struct("_position", "event"))).alias("_events"))
    if max_events > BLOCK_SIZE:
        # Summarize each block by its end state for every possible start state, then recurse
        # with the summaries as events to find the actual start state of each block.
        end_states = transform(
            states, lambda state: aggregate("_events.event", state, transition)
        )
        multi_block_keys = events.where(col("_position") == BLOCK_SIZE).select(key)
        summaries = lookup(blocks, multi_block_keys, key, "semi").select(
            key, "start", col("_block").alias("_position"), end_states.alias("event")
        )

        def apply_summary(state: Column, summary: Column) -> Column:
            return element_at(summary, array_position(states, state).cast("int"))

        start_states = _fold_blocks(
            materialize(summaries),
            key,
            apply_summary,
            states,
            -(-max_events // BLOCK_SIZE),
        )
        start_states = start_states.select(
            key, col("_position").alias("_block"), "state"
        )
        blocks = lookup(blocks, start_states, [key, "_block"]).withColumn(
            "start", coalesce("state", "start")
        )

    state_history = aggregate(
        "_events.event",
        array("start"),
        lambda acc, event: array_append(acc, transition(element_at(acc, -1), event)),
    )
    return (
        blocks.select(key, "_events", state_history.alias("_trail"))
        .select(key, "_trail", posexplode("_events"))
        .select(key, "col._position", "col.event", get("_trail", "pos").alias("state"))
    )


def compute_prior_states(
    events: DataFrame,
    key: str,
    order_column: str,
    transition: Transition,
    states: Column,
) -> DataFrame:
    """Run a finite state machine over the events of each key, in order.

    ``events`` must contain the key, a unique ``order_column``, an ``event`` and the key's ``start``
    state. ``transition`` returns the state after an event, and ``states`` is an array of all possible
    states. The result contains the key, each ``event`` and the ``state`` before that event.

    Transitions compose, so a key's events are folded in blocks and the blocks are then chained. This
    bounds array sizes by the block size, regardless of the number of events per key.
    """
    numbered = with_running_values(
        events, key, [order_column], totals={"_number": lit(1)}
    )
    max_events = numbered.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    positioned = numbered.select(
        key, "start", "event", (col("_number") - 1).alias("_position")
    )
    return _fold_blocks(positioned, key, transition, states, max_events).drop(
        "_position"
    )


def _claims(df: DataFrame, keys: Sequence[Key], order_column: str) -> DataFrame:
    """Return one row per input row and key, with the insert order (``turn``) and serialized key value (``claim``)."""

    def serialize_key(key: Key) -> Column:
        key_columns = normalized_key_columns(key)
        serialized = concat(
            lit(key.rule),
            to_json(
                struct(*(value.alias(name) for name, value in key_columns.items()))
            ),
        )
        return (
            serialized
            if key.nulls_collide
            else when(
                all_of(column.isNotNull() for column in key_columns.values()),
                serialized,
            )
        )

    key_values = explode(array([serialize_key(key) for key in keys]))
    return df.select(
        col(order_column).alias("turn"), key_values.alias("claim")
    ).dropna()


def _earliest_on_all_keys(key_values: DataFrame) -> DataFrame:
    earliest_per_value = key_values.groupBy("claim").agg(F.min("turn").alias("first"))
    earliest_per_row = (
        lookup(key_values, earliest_per_value, "claim", "inner")
        .groupBy("turn")
        .agg(F.min("first").alias("first"))
    )
    return earliest_per_row.where(col("first") == col("turn")).select("turn")


def _resolve_conflict_chain_heads(key_values: DataFrame) -> DataFrame:
    """Resolve the earliest rows of each conflict chain sequentially; later rows cannot affect them."""

    def resolve_chain(chain: pd.DataFrame) -> pd.DataFrame:
        used_keys, accepted = set(), []
        for position, row_keys in sorted(
            zip(chain["turn"], chain["claims"], strict=True), key=lambda row: row[0]
        ):
            if used_keys.isdisjoint(row_keys):
                used_keys.update(row_keys)
                accepted.append(position)
        return pd.DataFrame({"turn": accepted})

    earliest_per_value = key_values.groupBy("claim").agg(F.min("turn").alias("first"))
    edges = lookup(key_values, earliest_per_value, "claim", "inner").select(
        "turn", "first"
    )
    vertices = key_values.groupBy("turn").agg(collect_list("claim").alias("claims"))
    chains = connected_components(vertices, edges, "turn", "chain")
    heads = with_running_values(
        chains, "chain", ["turn"], totals={"place": lit(1)}
    ).where(col("place") <= CHAIN_STRETCH)
    return heads.groupBy("chain").applyInPandas(resolve_chain, "turn bigint")


def find_sequential_insert_conflicts(
    df: DataFrame, keys: Sequence[Key], order_column: str
) -> DataFrame:
    """Find the rows that would violate any of ``keys`` if inserted one at a time, ordered by ``order_column``.

    Returns each rejected row's ``order_column`` and ``lost_to``, the order value of the earliest
    accepted row it conflicts with. A rejected row does not block later rows, so the outcome can
    depend on an arbitrarily long conflict chain.

    Each pass accepts the rows that come first on all their keys, then removes them and every row that
    conflicts with them. One pass resolves a key value however many rows share it. Chains that remain
    after a few passes are also resolved sequentially, with a bounded number of rows per chain per pass.
    """
    key_values = _claims(df, keys, order_column)
    duplicates = unresolved = materialize(
        lookup(key_values, repeated(key_values.select("claim")), "claim", "semi")
    )
    accepted_keys = [duplicates.limit(0)]
    for pass_index in count():
        if unresolved.isEmpty():
            break
        accepted_rows = _earliest_on_all_keys(unresolved)
        if pass_index >= PASSES_BEFORE_CHAINS:
            accepted_rows = accepted_rows.union(
                _resolve_conflict_chain_heads(unresolved)
            )
        accepted_keys.append(
            materialize(unresolved.join(accepted_rows, "turn", "semi"))
        )
        resolved = lookup(
            unresolved, accepted_keys[-1].select("claim"), "claim", "semi"
        )
        previous = unresolved
        unresolved = materialize(
            unresolved.join(resolved.select("turn"), "turn", "anti")
        )
        if previous is not duplicates:
            release(previous)
    key_owners = union_all(accepted_keys).withColumnRenamed("turn", "owner")
    return (
        lookup(duplicates, key_owners, "claim", "inner")
        .where(col("owner") < col("turn"))
        .groupBy(col("turn").alias(order_column))
        .agg(F.min("owner").alias("lost_to"))
    )
