"""Helpers for combining nullable boolean flags and named conditions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR; return false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND; return true if there are none."""
    return reduce(and_, conditions, lit(True))


def is_true(flag: Column | str) -> Column:
    """Return the flag with null coalesced to false."""
    return coalesce(flag, lit(False))


def flag_sum(flags: Iterable[Column]) -> Column:
    """Sum the flags as 0 or 1; return null if any flag is null."""
    return reduce(add, (flag.cast("int") for flag in flags))


def count_true(flags: Iterable[Column | str]) -> Column:
    """Count the flags that are true. The result is never null."""
    return flag_sum(is_true(flag) for flag in flags)


def flag_label(flags: Sequence[str]) -> Column:
    """Return 'multiple' if several flags are true, else 'unknown' if any is null, else the true flag's name or 'none'."""
    label = when(count_true(flags) > 1, "multiple").when(
        any_of(isnull(flag) for flag in flags), "unknown"
    )
    for flag in flags:
        label = label.when(col(flag), flag)
    return label.otherwise("none")


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one ``count_if`` aggregate per condition, aliased to the condition's name."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return array().cast("array<string>")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    if not conditions:
        return empty_string_array()
    # array_compact would be shorter, but it disables whole-stage code generation for the projection.
    elements = [
        when(conditions[name], name).otherwise("") for name in sorted(conditions)
    ]
    return array_remove(array(*elements), "")
