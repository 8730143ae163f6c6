"""Audits of the raw extracts against the declared rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size, unix_date

from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators import validate
from wardgate.operators.audit import check_outcome_counts, rule_summary, width_report
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.frames import union_all
from wardgate.operators.periods import with_trailing_sums
from wardgate.operators.validate import VIOLATIONS
from wardgate.session import run_concurrently
from wardgate.sources.extracts import Extracts
from wardgate.sources.store import Files, Store

# A day is a spike if it has at least this many invalid rows and exceeds this multiple of the baseline violation rate.
SPIKE_MIN_ROWS = 10
SPIKE_FACTOR = 3
BASELINE_DAYS = 28


def _validate_extract(
    extracts: Extracts, table: str, reference_time: datetime
) -> DataFrame:
    conformed = conform_to_schema(extracts[table], CLINIC[table])
    return validate.validate_table(
        conformed, CLINIC[table], extracts.parent_ids(table), reference_time
    )


def audit_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reference_time: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Count the checked and violating rows for every table and rule.

    Writes the table ``audit_summary``.
    """
    return Store(spark, output_dir).save(
        "audit_summary",
        rule_summary(Extracts(spark, input_dir), CLINIC, reference_time),
    )


def audit_violations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reference_time: datetime = REFERENCE_TIME,
) -> DataFrame:
    """List every invalid row with all the rules it violates, as a worklist for correction.

    Writes the full rows to ``violations/<table>`` and returns their keys.
    """
    extracts = Extracts(spark, input_dir)
    store = Store(spark, output_dir)

    def write_invalid_rows(name: str) -> Files:
        return store.write(
            f"violations/{name}",
            _validate_extract(extracts, name, reference_time).filter(
                size(VIOLATIONS) > 0
            ),
        )

    def read_violation_keys(name: str) -> DataFrame:
        first_key, *remaining_keys = (
            col(field.name) for field in CLINIC[name].primary_key.fields
        )
        second_key = remaining_keys[0] if remaining_keys else lit(None)
        return store[f"violations/{name}"].select(
            lit(name).alias("table_name"),
            first_key.alias("key_1"),
            second_key.cast("string").alias("key_2"),
            VIOLATIONS,
        )

    files_by_table = run_concurrently(spark, write_invalid_rows, CLINIC.names)
    store.publish(
        replace={f"violations/{name}": files for name, files in files_by_table.items()}
    )
    return union_all(map(read_violation_keys, CLINIC.names))


def validate_table(
    spark: SparkSession,
    input_dir: str,
    table: str = "patients",
    reference_time: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Tag every row of one table with the rules it violates, preserving the row count."""
    return _validate_extract(Extracts(spark, input_dir), table, reference_time).select(
        *CLINIC[table].columns, VIOLATIONS
    )


def validate_appointments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag every appointment with the rules it violates. Times are returned as microseconds since midnight."""
    return validate_table(spark, input_dir, "appointments").withColumnRenamed(
        "appointment_time", "time_micros"
    )


def check_outcomes(
    spark: SparkSession, input_dir: str, reference_time: datetime = REFERENCE_TIME
) -> DataFrame:
    """Count the true, false and unknown outcomes of each check, to show what passes only because of a null."""
    return check_outcome_counts(Extracts(spark, input_dir), CLINIC, reference_time)


def check_max_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many values exceed each declared maximum string length, and by how much."""
    return width_report(Extracts(spark, input_dir), CLINIC)


def daily_violation_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count invalid appointments by booking date and flag spikes against the trailing four-week violation rate."""
    daily_counts = (
        _validate_extract(Extracts(spark, input_dir), "appointments", REFERENCE_TIME)
        .groupBy(col("booked_at").cast("date").alias("booked_date"))
        .agg(
            count("*").alias("rows_checked"),
            count_if(size(VIOLATIONS) > 0).alias("rows_violating"),
        )
    )
    baselines = {
        "baseline_checked": "rows_checked",
        "baseline_violating": "rows_violating",
    }
    daily_counts = with_trailing_sums(
        daily_counts, unix_date("booked_date"), range(1, BASELINE_DAYS + 1), baselines
    )

    # Compare rates by cross-multiplying. Cast to decimal so that counts in the billions do not overflow.
    scaled_daily_rate = col("rows_violating").cast("decimal(19,0)") * col(
        "baseline_checked"
    )
    scaled_baseline_rate = col("baseline_violating").cast("decimal(19,0)") * col(
        "rows_checked"
    )
    return daily_counts.withColumn(
        "is_spike",
        (col("rows_violating") >= SPIKE_MIN_ROWS)
        & (scaled_daily_rate > SPIKE_FACTOR * scaled_baseline_rate),
    )
