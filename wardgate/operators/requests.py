"""Parse write requests, whose values are strings in a list of cells, into typed rows of the target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wardgate.functions.cells import cell_names, cell_text, has_cell, is_malformed
from wardgate.model import Field, Table
from wardgate.operators.conform import conform_to_schema, raw_name, type_violations
from wardgate.operators.validate import reject_rows

NAMED_COLUMNS = "named_columns"


def names_column(column: str) -> Column:
    """Return whether a request parsed by :func:`parse_requests` has a cell for the column."""
    return has_cell(col(NAMED_COLUMNS), column)


def _cell_text(field: Field, with_defaults: bool) -> Column:
    text = cell_text(col("cells"), col(NAMED_COLUMNS), field.name)
    if with_defaults and field.default is not None:
        return when(names_column(field.name), text).otherwise(str(field.default))
    return text


def parse_requests(
    requests: DataFrame, table: Table, with_defaults: bool = False
) -> DataFrame:
    """Add the table's typed columns to requests that have a ``row_key`` and ``cells``.

    The first cell with a given name is used. Values that fail to cast are null, as are omitted values
    unless ``with_defaults`` supplies a default. A request is rejected at the 'cells' stage if its
    cells are malformed, or otherwise at the 'type' stage if a cast fails.
    """
    raw_values = {
        field.name: _cell_text(field, with_defaults)
        for field in table.fields
        if field.name != table.id_column
    }
    value_columns = list(raw_values)
    with_cell_names = requests.withColumn(NAMED_COLUMNS, cell_names(col("cells")))
    df = conform_to_schema(
        with_cell_names.withColumns({table.id_column: col("row_key"), **raw_values}),
        table,
    )
    df = reject_rows(
        "cells", df, {"cells": is_malformed(col(NAMED_COLUMNS), value_columns)}
    )
    return reject_rows("type", df, type_violations(df, table)).drop(
        *map(raw_name, value_columns)
    )


def stored_column_name(column: str) -> str:
    """Return the alias that distinguishes a stored column from the request column of the same name."""
    return f"stored_{column}"


def prepare_stored_for_join(
    stored: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Select a stored table's id, an ``is_stored`` flag and the aliased ``columns`` for joining to requests."""
    renamed = (col(name).alias(stored_column_name(name)) for name in columns)
    return stored.select(table.id_column, lit(True).alias("is_stored"), *renamed)
