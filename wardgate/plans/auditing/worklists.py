"""Worklists of constraint violations, one per constraint type, for whoever corrects the data.

Worklists for row-level constraints contain each invalid row's key and the offending values as
strings. Their predicates are plain filters, so most are pushed down to the file scan.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from wardgate.functions.text import text_length
from wardgate.model import Check, ForeignKey, Key, Table, checks
from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.frames import union_all
from wardgate.operators.keys import find_key_conflicts
from wardgate.operators.lookup import lookup, materialize_for_join
from wardgate.operators.references import find_extension_conflicts, find_orphan_rows
from wardgate.operators.row_rules import failing_rows, rows_with_nulls
from wardgate.sources.extracts import Extracts


def _to_string_array(columns: Iterable[str]) -> Column:
    return array([col(name).cast("string") for name in columns])


def _worklist_entries(
    df: DataFrame, table: Table, *detail_columns: Column | str
) -> DataFrame:
    row_key = _to_string_array(table.columns[: table.key_size])
    return df.select(
        lit(table.name).alias("table_name"), row_key.alias("row_key"), *detail_columns
    )


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """List rows with nulls in required columns, along with the names of those columns."""
    extracts = Extracts(spark, input_dir)
    return union_all(
        _worklist_entries(rows_with_nulls(extracts[t.name], t), t, "null_columns")
        for t in CLINIC
    )


def _list_check_failures(
    spark: SparkSession,
    input_dir: str,
    check_type: type[Check],
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    extracts = Extracts(spark, input_dir)
    return union_all(
        _worklist_entries(
            failing_rows(extracts[table.name], check, clock),
            table,
            lit(check.rule).alias("rule"),
            _to_string_array(check.columns).alias("checked_values"),
        )
        for table in CLINIC
        for check in table.checks
        if isinstance(check, check_type)
    )


def check_exactly_one(spark: SparkSession, input_dir: str) -> DataFrame:
    """List staff with no role or multiple roles."""
    return _list_check_failures(spark, input_dir, checks.ExactlyOne)


def check_at_most_one(spark: SparkSession, input_dir: str) -> DataFrame:
    """List appointments with multiple statuses."""
    return _list_check_failures(spark, input_dir, checks.AtMostOne)


def check_like(spark: SparkSession, input_dir: str) -> DataFrame:
    """List doctors and insurers whose email has no '@'."""
    return _list_check_failures(spark, input_dir, checks.Like)


def check_in_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """List patients and nurses whose gender is not one of the allowed values."""
    return _list_check_failures(spark, input_dir, checks.InSet)


def check_before_now(
    spark: SparkSession, input_dir: str, clock: datetime = REFERENCE_TIME
) -> DataFrame:
    """List patients and nurses whose birth date is not before ``clock``."""
    return _list_check_failures(spark, input_dir, checks.BeforeNow, clock)


def check_column_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """List prescriptions that expire on or before their issue date."""
    return _list_check_failures(spark, input_dir, checks.ColumnOrder)


def check_positive(spark: SparkSession, input_dir: str) -> DataFrame:
    """List payments whose amount is zero or negative."""
    return _list_check_failures(spark, input_dir, checks.Positive)


def check_length_or_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """List payments whose card number has the wrong length, reporting the length instead of the number."""
    invalid_df = _list_check_failures(spark, input_dir, checks.LengthOrNull)
    return invalid_df.withColumn("length", text_length(col("checked_values")[0])).drop(
        "checked_values"
    )


def check_between(spark: SparkSession, input_dir: str) -> DataFrame:
    """List reviews whose rating is out of range."""
    return _list_check_failures(spark, input_dir, checks.Between)


def _list_key_conflicts(
    spark: SparkSession, input_dir: str, keys: Iterable[tuple[Table, Key]]
) -> DataFrame:
    extracts = Extracts(spark, input_dir)
    return union_all(
        find_key_conflicts(extracts[table.name], key).select(
            lit(table.name).alias("table_name"),
            lit(key.rule).alias("rule"),
            _to_string_array(field.name for field in key.fields).alias("key_values"),
            "row_count",
        )
        for table, key in keys
    )


def pk_single(spark: SparkSession, input_dir: str) -> DataFrame:
    """List null or duplicate single-column primary keys, reading only the key columns."""
    return _list_key_conflicts(
        spark, input_dir, ((t, t.primary_key) for t in CLINIC if t.key_size == 1)
    )


def pk_composite(spark: SparkSession, input_dir: str) -> DataFrame:
    """List composite primary keys that contain a null or are duplicated after text normalization."""
    return _list_key_conflicts(
        spark, input_dir, ((t, t.primary_key) for t in CLINIC if t.key_size > 1)
    )


def unique_required(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate emails and phone numbers among doctors, nurses or insurers."""
    return _list_key_conflicts(
        spark,
        input_dir,
        ((t, key) for t in CLINIC for key in t.unique_keys if not key.nulls_collide),
    )


def unique_nullable(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate staff phone numbers, treating nulls as equal."""
    return _list_key_conflicts(
        spark,
        input_dir,
        ((t, key) for t in CLINIC for key in t.unique_keys if key.nulls_collide),
    )


def _list_orphans(
    spark: SparkSession, input_dir: str, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    extracts = Extracts(spark, input_dir)
    return union_all(
        _worklist_entries(
            find_orphan_rows(extracts[fk.table], fk, extracts.ids(fk.parent)),
            CLINIC[fk.table],
            lit(fk.rule).alias("rule"),
            col(fk.column).alias("missing_key"),
        )
        for fk in foreign_keys
    )


def fk_required(spark: SparkSession, input_dir: str) -> DataFrame:
    """List rows whose required foreign key is null or has no matching parent."""
    return _list_orphans(
        spark,
        input_dir,
        (fk for t in CLINIC for fk in t.many_to_one_keys if fk.required),
    )


def fk_optional(spark: SparkSession, input_dir: str) -> DataFrame:
    """List rows whose optional foreign key is non-null and has no matching parent."""
    return _list_orphans(
        spark,
        input_dir,
        (fk for t in CLINIC for fk in t.many_to_one_keys if not fk.required),
    )


def fk_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """List bridge table rows, once per foreign key that is null or has no matching parent."""
    return _list_orphans(
        spark, input_dir, (fk for t in CLINIC if t.is_bridge for fk in t.foreign_keys)
    )


def fk_shared_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """List payer rows that match no payment or reference the same payment as another payer row."""
    extracts = Extracts(spark, input_dir)
    table = CLINIC["patient_payment"]
    conflicts = find_extension_conflicts(extracts, CLINIC, table, "patient_id").drop(
        "distinct_values"
    )
    payers = extracts[table.name]
    return lookup(
        payers,
        materialize_for_join(conflicts, payers),
        table.id_column,
        "inner",
        nulls_match=True,
    )
