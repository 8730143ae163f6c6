"""Prescription reports. All reports use keyed rows and compare normalized medication names.

A prescription is active from its prescribed date (inclusive) to its expiry date (exclusive).
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from wardgate.functions.flags import is_true
from wardgate.functions.text import normalise_text, has_text
from wardgate.model.clinic import TODAY
from wardgate.operators.lookup import lookup
from wardgate.operators.periods import (
    END,
    START,
    daily_totals,
    join_as_of,
    merge_periods,
    find_overlaps,
)
from wardgate.plans.reports.visits import normalized_visits
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize

# Date range covered by the extracts.
FIRST_REPORTED_DAY = date(2023, 1, 1)
LAST_REPORTED_DAY = date(2024, 12, 31)


def _normalized_prescriptions(extracts: Extracts) -> DataFrame:
    prescriptions = extracts.keyed("prescriptions").filter(has_text("medication_name"))
    return prescriptions.withColumn("medication", normalise_text("medication_name"))


def _active_periods(extracts: Extracts) -> DataFrame:
    return (
        _normalized_prescriptions(extracts)
        .select(
            "patient_id",
            "medication",
            col("date_prescribed").alias(START),
            col("expiry_date").alias(END),
        )
        .filter(col(START) < col(END))
    )


def _coverage_periods(periods: DataFrame) -> DataFrame:
    return merge_periods(
        periods.filter(isnotnull("patient_id")), ["patient_id", "medication"]
    )


def prescription_last_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each prescription to its likely originating visit: the patient's latest on or before that date."""
    extracts = Extracts(spark, input_dir)
    prescriptions = extracts.keyed("prescriptions").select(
        "prescription_id", "patient_id", "date_prescribed"
    )
    visits = extracts.keyed("medical_records").select(
        "patient_id", "visit_date", "medical_record_id", "diagnosis"
    )
    return join_as_of(
        prescriptions, visits, "patient_id", "date_prescribed", "visit_date"
    ).select(
        *prescriptions.columns,
        "medical_record_id",
        "visit_date",
        "diagnosis",
        datediff("date_prescribed", "visit_date").alias("days_since_visit"),
    )


def medication_coverage_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge prescriptions into continuous periods per patient and medication, and report the gaps between them."""
    return _coverage_periods(
        _active_periods(Extracts(spark, input_dir))
    ).withColumnRenamed("merged", "prescriptions")


def concurrent_medication_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the patients with overlapping coverage periods for each pair of distinct medications."""
    coverage = materialize(
        _coverage_periods(_active_periods(Extracts(spark, input_dir))).drop(
            "merged", "gap_days"
        )
    )
    return (
        find_overlaps(coverage, "patient_id", "medication")
        .groupBy(
            least("medication", "running").alias("medication_a"),
            greatest("medication", "running").alias("medication_b"),
        )
        .agg(
            count_distinct("patient_id").alias("patients"),
            F.min(START).alias("first_overlap"),
        )
    )


def active_prescriptions_daily(
    spark: SparkSession,
    input_dir: str,
    first_day: date = FIRST_REPORTED_DAY,
    last_day: date = LAST_REPORTED_DAY,
) -> DataFrame:
    """Count active prescriptions and treated patients per medication and day.

    A patient's merged periods never overlap, so summing them gives an exact distinct patient count.
    """
    clipped = {
        START: greatest(START, lit(first_day)),
        END: least(END, lit(last_day + timedelta(days=1))),
    }
    periods = (
        _active_periods(Extracts(spark, input_dir))
        .withColumns(clipped)
        .filter(col(START) < col(END))
    )
    prescriptions = periods.select("medication", START, END, lit(1), lit(0))
    patients = _coverage_periods(periods).select(
        "medication", START, END, lit(0), lit(1)
    )
    weight_cols = ["active_prescriptions", "patients"]
    weighted_periods = prescriptions.union(patients).toDF(
        "medication", START, END, *weight_cols
    )
    return daily_totals(weighted_periods, "medication", weight_cols, "active_date")


def prescriptions_due_for_renewal(
    spark: SparkSession, input_dir: str, today: date = TODAY, within_days: int = 30
) -> DataFrame:
    """List patients whose last prescription of a medication expires soon, with a phone number and next appointment."""
    extracts = Extracts(spark, input_dir)
    expiring = (
        _normalized_prescriptions(extracts)
        .filter(isnotnull("patient_id") & (col("expiry_date") >= today))
        .groupBy("patient_id", "medication")
        .agg(F.max(struct("expiry_date", "prescription_id", "doctor_id")).alias("last"))
        .select(
            "patient_id",
            "medication",
            "last.prescription_id",
            "last.doctor_id",
            "last.expiry_date",
        )
        .filter(col("expiry_date") < today + timedelta(days=within_days))
    )
    next_appointments = (
        extracts.keyed("appointments")
        .filter((col("appointment_date") >= today) & ~is_true("canceled"))
        .groupBy("patient_id")
        .agg(F.min("appointment_date").alias("next_appointment"))
    )
    phones = (
        extracts["patient_phone"]
        .filter(has_text("phone_number"))
        .groupBy("patient_id")
        .agg(F.min("phone_number").alias("phone_number"))
    )
    return lookup(
        lookup(expiring, next_appointments, "patient_id"), phones, "patient_id"
    )


def diagnosis_medication_rules(
    spark: SparkSession, input_dir: str, min_cases: int = 5
) -> DataFrame:
    """Mine diagnosis-to-medication association rules, with their support, confidence and lift.

    A case is a (patient, visit date) pair with a diagnosis. Diagnoses and medications below the minimum
    support cannot be in a frequent pair, so they are pruned before pairs are generated.
    """
    extracts = Extracts(spark, input_dir)
    case_key = ["patient_id", "visit_date"]
    diagnoses = materialize(
        normalized_visits(extracts).select(*case_key, "diagnosis").dropna().distinct()
    )
    cases = diagnoses.select(case_key).distinct()
    prescriptions = _normalized_prescriptions(extracts).withColumnRenamed(
        "date_prescribed", "visit_date"
    )
    medications = materialize(
        lookup(
            prescriptions.select(*case_key, "medication"), cases, case_key, "semi"
        ).distinct()
    )

    def filter_frequent(df: DataFrame, item_col: str) -> DataFrame:
        support = df.groupBy(item_col).agg(count("*").alias(f"{item_col}_cases"))
        return lookup(
            df, support.filter(col(f"{item_col}_cases") >= min_cases), item_col, "inner"
        )

    confidence = col("cases") / col("diagnosis_cases")
    lift = confidence * cases.agg(count("*")).scalar() / col("medication_cases")
    return (
        lookup(
            filter_frequent(diagnoses, "diagnosis"),
            filter_frequent(medications, "medication"),
            case_key,
            "inner",
        )
        .groupBy("diagnosis", "medication", "diagnosis_cases", "medication_cases")
        .agg(count("*").alias("cases"))
        .filter(col("cases") >= min_cases)
        .select(
            "diagnosis",
            "medication",
            "cases",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )
