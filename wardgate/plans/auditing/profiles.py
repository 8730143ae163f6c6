"""Pre-load profiling of the extracts: exact statistics and cheaper screening checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.profile import (
    column_profile,
    find_hot_keys,
    estimate_violation_rates,
)
from wardgate.operators.references import profile_fanout, missing_parents
from wardgate.sources.extracts import Extracts


def profile_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every model column: missing values, distinct values and the frequency of the most common value."""
    return column_profile(Extracts(spark, input_dir), CLINIC)


def relationship_fanout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each relationship: childless parents, median and maximum fan-out, and the parent with the most children."""
    return profile_fanout(Extracts(spark, input_dir), CLINIC)


def approx_hot_keys(
    spark: SparkSession, input_dir: str, min_frequency: float = 0.01
) -> DataFrame:
    """Find the values that skew each foreign key, such as catch-all doctors and placeholder patients."""
    return find_hot_keys(Extracts(spark, input_dir), CLINIC, min_frequency)


def approx_orphan_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check all foreign keys to patients for unknown ids, at a lower cost than a full audit.

    Reads one column per table and compares large ones as bitmaps. Unlike a Bloom filter, bitmaps never miss an orphan.
    """
    missing = missing_parents(
        Extracts(spark, input_dir), CLINIC, CLINIC.links_to("patients")
    )
    return missing.select(
        "table_name", missing["missing_key"].alias("patient_id"), "row_count"
    ).dropna()


def sampled_audit(
    spark: SparkSession,
    input_dir: str,
    table: str = "appointments",
    fraction: float = 0.1,
    seed: int = 0,
    reference_time: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Estimate each rule's violation rate from a random sample, as a quick pre-load check.

    Key uniqueness is not checked, since a sample cannot reliably estimate duplicates.
    """
    extracts = Extracts(spark, input_dir)
    return estimate_violation_rates(
        extracts[table],
        CLINIC[table],
        extracts.parent_ids(table),
        reference_time,
        fraction,
        seed,
    )
