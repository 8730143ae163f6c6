"""Unsupervised probabilistic record linkage, following Fellegi and Sunter (1969) and Winkler (1993).

The model needs only the number of record pairs for each comparison vector (one agreement level per field).
For equal and different fields, those counts follow exactly from the sizes of the groups that agree on each
subset of the fields, so the model is fitted to all pairs without generating them. The few pairs with any
other level, such as a fuzzy name match, are enumerated and reassigned to their own comparison vectors.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from wardgate.functions.flags import all_of
from wardgate.operators.lookup import lookup

EM_ITERATIONS = 500

# Weight of the priors as a pseudo-count of pairs, which keeps a small table from overriding them.
PRIOR_PAIRS = 2.0

DIFFERENT, NEAR, EQUAL = LEVELS = range(3)

# Agreement pattern: the fields on which two records are equal.
Pattern = tuple[str, ...]
# Comparison vector: one agreement level per field.
Comparison = tuple[int, ...]


def _agreement_patterns(fields: Sequence[str]) -> list[Pattern]:
    return [
        tuple(name for bit, name in enumerate(fields) if mask >> bit & 1)
        for mask in range(2 ** len(fields))
    ]


def _explode_by_pattern(
    records: DataFrame,
    patterns: Sequence[Pattern],
    keys: Sequence[Column],
    *extra_columns: str
) -> DataFrame:
    """Return one row per record and pattern whose fields are all non-null, with the ``pattern`` index and ``key``."""
    valid_keys = [
        when(all_of(map(isnotnull, pattern)), key)
        for pattern, key in zip(patterns, keys, strict=True)
    ]
    return records.select(
        *extra_columns, posexplode(array(valid_keys)).alias("pattern", "key")
    ).filter(isnotnull("key"))


def count_agreements(records: DataFrame, fields: Sequence[str]) -> dict[Pattern, int]:
    """For each subset of the fields, count the record pairs that agree on exactly that subset. Nulls never agree."""
    patterns = _agreement_patterns(fields)
    group_size = col("count").cast("decimal(19,0)")
    totals = (
        _explode_by_pattern(
            records, patterns, [xxhash64(lit(0), *pattern) for pattern in patterns]
        )
        .groupBy("pattern", "key")
        .count()
        .groupBy("pattern")
        .agg(F.sum(group_size * (col("count") - 1)))
    )
    inclusive_counts = {
        patterns[index]: int(ordered_pairs) // 2
        for index, ordered_pairs in totals.collect()
    }

    def count_exact(pattern: Pattern) -> int:
        """Count the pairs with exactly this pattern, by inclusion-exclusion over its supersets."""
        supersets = (
            superset for superset in inclusive_counts if set(pattern) <= set(superset)
        )
        return sum(
            (-1) ** (len(superset) - len(pattern)) * inclusive_counts[superset]
            for superset in supersets
        )

    return {pattern: count_exact(pattern) for pattern in patterns}


def as_comparison(pattern: Pattern, fields: Sequence[str]) -> Comparison:
    """Return the comparison vector of a pair that is equal on the pattern's fields and different on all others."""
    return tuple(EQUAL if name in pattern else DIFFERENT for name in fields)


def count_comparisons(
    agreements: Mapping[Pattern, int], compared_pairs: DataFrame, fields: Sequence[str]
) -> Counter:
    """Refine :func:`count_agreements` using ``compared_pairs``, a subset of its pairs with a level for each field."""
    counted_fields = max(agreements, key=len)
    counts = Counter(
        {
            as_comparison(pattern, fields): pair_count
            for pattern, pair_count in agreements.items()
        }
    )
    for *levels, pair_count in compared_pairs.groupBy(*fields).count().collect():
        pattern = tuple(
            name for name in counted_fields if levels[fields.index(name)] == EQUAL
        )
        counts[as_comparison(pattern, fields)] -= pair_count
        counts[tuple(levels)] += pair_count
    return counts


def match_probabilities(
    counts: Mapping[Comparison, int], priors: Sequence[Sequence[tuple[float, float]]]
) -> dict[Comparison, float]:
    """Estimate, for each comparison vector, the probability that a pair belongs to the first class.

    ``priors`` holds the initial (near, equal) probabilities for each class of pairs and each field, with
    true matches first and unrelated records last. Expectation maximisation fits them to the counts.
    """
    comparisons = list(product(LEVELS, repeat=len(priors[0])))
    pair_counts = np.array(
        [max(counts.get(comparison, 0), 0) for comparison in comparisons], dtype=float
    )
    one_hot = np.eye(len(LEVELS))[np.array(comparisons)]
    prior_probs = np.array(
        [[(1 - near - equal, near, equal) for near, equal in prior] for prior in priors]
    )
    # Related pairs grow linearly with the number of records, and unrelated pairs quadratically.
    class_sizes = (
        np.array(
            [np.sqrt(pair_counts.sum()) / 10] * (len(priors) - 1) + [pair_counts.sum()]
        )
        + 1
    )
    level_probs = prior_probs.copy()
    for _ in range(EM_ITERATIONS):
        # Near matches are only detected in candidate pairs. By chance they are at least as common as exact ones.
        level_probs[:, :, NEAR] = np.maximum(
            level_probs[:, :, NEAR], level_probs[-1, :, EQUAL]
        )
        likelihood = class_sizes * np.exp(
            np.einsum("pfl,cfl->pc", one_hot, np.log(level_probs))
        )
        posterior = likelihood / likelihood.sum(axis=1, keepdims=True)
        expected = posterior * pair_counts[:, None]
        class_sizes = expected.sum(axis=0) + PRIOR_PAIRS
        level_probs = (
            np.einsum("pc,pfl->cfl", expected, one_hot) + PRIOR_PAIRS * prior_probs
        ) / class_sizes[:, None, None]
    fitted = dict(zip(comparisons, posterior[:, 0].tolist(), strict=True))
    # A near match is never stronger evidence than an exact match.
    exact_levels = {
        levels: tuple(EQUAL if level == NEAR else level for level in levels)
        for levels in fitted
    }
    return {
        levels: min(prob, fitted[exact_levels[levels]])
        for levels, prob in fitted.items()
    }


def find_likely_matches(
    records: DataFrame,
    id_column: str,
    probabilities: Mapping[Pattern, float],
    threshold: float,
) -> DataFrame:
    """Link each record to the smallest id it agrees with, for every pattern whose probability meets ``threshold``.

    Returns the id, ``first_id`` and the pattern's ``probability``. The smallest id is linked to itself.
    """
    match_patterns = {
        pattern: prob
        for pattern, prob in probabilities.items()
        if pattern and prob >= threshold
    }
    if not match_patterns:
        return records.select(
            id_column, col(id_column).alias("first_id"), lit(0.0).alias("probability")
        ).limit(0)
    keys = [
        array([col(name).cast("string") for name in pattern])
        for pattern in match_patterns
    ]
    exploded = _explode_by_pattern(records, list(match_patterns), keys, id_column)
    groups = (
        exploded.groupBy("pattern", "key")
        .agg(F.min(id_column).alias("first_id"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    probability = get(lit(list(match_patterns.values())), "pattern").alias(
        "probability"
    )
    return lookup(exploded, groups, ["pattern", "key"], "inner").select(
        id_column, "first_id", probability
    )
