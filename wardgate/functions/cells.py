"""Helpers for the cells of a write request: an array of (col, raw) structs holding a column name and its raw value.

Names are matched case-insensitively. A column without a cell is omitted, which differs from a cell whose value
is null. A null array is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    get,
    lit,
    lower,
    size,
    transform,
)

from wardgate.functions.flags import empty_string_array


def cell_names(cells: Column) -> Column:
    """Return the lowercased column name of each cell, in order, with null for unnamed cells."""
    return coalesce(
        transform(cells, lambda cell: lower(cell["col"])), empty_string_array()
    )


def has_cell(names: Column, column: str) -> Column:
    """Return whether ``names``, the output of :func:`cell_names`, contains the column."""
    return array_position(names, column) > 0


def cell_text(cells: Column, names: Column, column: str) -> Column:
    """Return the raw value of the first cell for the column, or null if there is none."""
    return get(cells, (array_position(names, column) - 1).cast("int"))["raw"]


def is_malformed(names: Column, allowed_columns: Sequence[str]) -> Column:
    """Return true if any cell name is null, duplicated or not in ``allowed_columns``."""
    return size(array_intersect(names, lit(list(allowed_columns)))) != size(names)
