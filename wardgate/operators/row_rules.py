"""Row-level validation rules. *Violations* map rule names to conditions that are true when the rule fails."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from wardgate.functions.flags import any_of, names_where
from wardgate.functions.text import text_length
from wardgate.model import Check, Table
from wardgate.operators.conform import raw_name


def null_violations(conformed: DataFrame, table: Table) -> dict[str, Column]:
    """Build NOT NULL violation conditions. Empty strings and values that failed to cast do not count as null."""
    columns = set(conformed.columns)
    return {
        f"nn_{field.name}": isnull(
            raw_name(field.name) if raw_name(field.name) in columns else field.name
        )
        for field in table.fields
        if field.required
    }


def length_violations(table: Table) -> dict[str, Column]:
    """Build violation conditions for strings that exceed their declared width, ignoring trailing spaces."""
    return {
        f"len_{field.name}": text_length(field.name) > field.width
        for field in table.fields
        if field.width
    }


def check_faults(table: Table, clock: datetime) -> dict[str, Column]:
    """Build a violation condition for each CHECK constraint."""
    return {check.rule: ~check.outcome(clock) for check in table.checks}


def row_violations(
    conformed: DataFrame, table: Table, clock: datetime
) -> dict[str, Column]:
    """Combine the NOT NULL, length and CHECK violation conditions."""
    return (
        null_violations(conformed, table)
        | length_violations(table)
        | check_faults(table, clock)
    )


def failing_rows(df: DataFrame, check: Check, clock: datetime) -> DataFrame:
    """Return the rows for which ``check`` evaluates to false."""
    return df.filter(~check.outcome(clock))


def rows_with_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in a sorted ``null_columns`` array."""
    null_conditions = {
        field.name: isnull(field.name) for field in table.fields if field.required
    }
    return df.filter(any_of(null_conditions.values())).withColumn(
        "null_columns", names_where(null_conditions)
    )
