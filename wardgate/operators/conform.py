"""Conform raw DataFrames to their declared table schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardgate.functions.convert import convert, fails_to_convert
from wardgate.model import Table


def raw_name(column: str) -> str:
    """Return the name of the column where :func:`conform_to_schema` keeps the original value as a string."""
    return f"raw_{column}"


def add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add each missing column with its default value, or null if it has none. Existing nulls are preserved."""
    existing_columns = set(df.columns)
    missing_columns = {
        f.name: lit(f.default).cast(f.sql_type)
        for f in table.fields
        if f.name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns and convert each column to its declared type.

    A column with a different type is parsed from its string form, which is kept in ``raw_<column>``. Values
    that fail to convert become null. Columns not in the model pass through unchanged.
    """
    df = add_missing_columns(df, table)
    input_types = dict(df.dtypes)
    converted_columns = {}
    for field in table.fields:
        if input_types[field.name] != field.sql_type:
            raw_value = col(field.name).cast("string")
            converted_columns[raw_name(field.name)] = raw_value
            converted_columns[field.name] = convert(raw_value, field.kind)
    return df.withColumns(converted_columns) if converted_columns else df


def type_violations(conformed_df: DataFrame, table: Table) -> dict[str, Column]:
    """Map the ``type_`` rule of each column converted by :func:`conform_to_schema` to its violation condition."""
    existing_columns = set(conformed_df.columns)
    return {
        f"type_{field.name}": fails_to_convert(col(raw_name(field.name)), field.kind)
        for field in table.fields
        if raw_name(field.name) in existing_columns
    }
