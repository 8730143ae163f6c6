"""Uniqueness and referential integrity checks on the raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.model.clinic import CLINIC
from wardgate.operators.audit import find_primary_key_violations, find_unique_violations
from wardgate.operators.frames import union_all
from wardgate.operators.references import (
    find_broken_links,
    find_extension_conflicts,
    missing_parents,
)
from wardgate.sources.extracts import Extracts


def primary_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List null and duplicate primary keys in all tables, distinguishing exact duplicates from conflicting rows.

    ``versions`` is 1 when all rows with the same key are identical.
    """
    return find_primary_key_violations(Extracts(spark, input_dir), CLINIC)


def unique_value_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the emails and phone numbers that violate a unique constraint, with the ids that share them."""
    return find_unique_violations(Extracts(spark, input_dir), CLINIC)


def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the missing parent keys in one-to-many relationships, with the number of orphaned rows for each."""
    foreign_keys = [fk for table in CLINIC for fk in table.many_to_one_keys]
    return missing_parents(Extracts(spark, input_dir), CLINIC, foreign_keys)


def broken_bridge_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the bridge table rows that reference a missing parent, and report which side is missing."""
    extracts = Extracts(spark, input_dir)
    return union_all(
        find_broken_links(extracts, CLINIC, table)
        for table in CLINIC
        if table.is_bridge
    )


def payer_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the payment ids that have multiple payer rows, or a payer row but no payment."""
    conflicts = find_extension_conflicts(
        Extracts(spark, input_dir), CLINIC, CLINIC["patient_payment"], "patient_id"
    )
    return conflicts.toDF(
        "payment_id", "payer_rows", "distinct_payers", "payment_exists"
    )
