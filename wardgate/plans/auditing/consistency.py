"""Consistency checks for data that passes the declared rules but is still incorrect."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    rtrim,
    size,
    sort_array,
    when,
)

from wardgate.functions.convert import to_time_micros
from wardgate.functions.flags import (
    any_of,
    count_true,
    flag_label,
    is_true,
    names_where,
)
from wardgate.model.clinic import (
    APPOINTMENT_STATUSES,
    CARD_LENGTH,
    CLINIC,
    REFERENCE_TIME,
    EMAIL_HAS_AT,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    STAFF_ROLES,
)
from wardgate.operators.frames import union_all
from wardgate.operators.lookup import lookup, flag_matches
from wardgate.operators.running import exact_quantiles
from wardgate.sources.extracts import Extracts

# An outlier is more than this many interquartile ranges above the upper quartile.
OUTLIER_IQR_MULTIPLIER = 3


def _conflict_masked_by_null(flags: tuple[str, ...]) -> Column:
    return (count_true(flags) > 1) & any_of(map(isnull, flags))


def lenient_rule_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report rows that pass the declared rules but violate their intent."""
    booking_columns = (
        "appointment_time",
        "appointment_date",
        "patient_id",
        "doctor_id",
    )
    checks_by_table = {
        "nurse": {"email_without_at": ~EMAIL_HAS_AT.outcome(REFERENCE_TIME)},
        "staff": {"clash_hidden_by_null": _conflict_masked_by_null(STAFF_ROLES)},
        "appointments": {
            "clash_hidden_by_null": _conflict_masked_by_null(APPOINTMENT_STATUSES),
            "incomplete_booking": any_of(map(isnull, booking_columns)),
        },
        "payment_methods": {
            "card_not_digits": CARD_LENGTH.outcome(REFERENCE_TIME)
            & rtrim("credit_card").rlike("[^0-9]"),
            "several_statuses": count_true(PAYMENT_STATUSES) > 1,
            "several_methods": count_true([*PAYMENT_METHODS, isnotnull("credit_card")])
            > 1,
        },
    }
    extracts = Extracts(spark, input_dir)
    return union_all(
        extracts[name]
        .filter(any_of(conditions.values()))
        .select(
            lit(name).alias("table_name"),
            col(CLINIC[name].id_column).alias("row_key"),
            explode(names_where(conditions)).alias("finding"),
        )
        for name, conditions in checks_by_table.items()
    )


def double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find doctors with more than one keyed, uncanceled appointment at the same date and time."""
    slot_columns = ["doctor_id", "appointment_date", "time_micros"]
    return (
        Extracts(spark, input_dir)
        .keyed("appointments")
        .filter(~is_true("canceled"))
        .withColumn("time_micros", to_time_micros(col("appointment_time")))
        .dropna(subset=slot_columns)
        .groupBy(slot_columns)
        .agg(
            count("*").alias("bookings"),
            count_distinct("patient_id").alias("patients"),
            F.min("appointment_id").alias("first_appointment_id"),
        )
        .filter(col("bookings") > 1)
    )


def prescription_patient_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find keyed prescriptions whose patient does not match the redundant mapping in the bridge table."""
    extracts = Extracts(spark, input_dir)
    # Drop links to unknown prescriptions before aggregating, to avoid collecting a list for a placeholder id.
    links = (
        lookup(
            extracts.links("prescriptions_patient"),
            extracts.keyed_ids("prescriptions"),
            "prescription_id",
            "inner",
        )
        .groupBy("prescription_id")
        .agg(sort_array(collect_list("patient_id")).alias("linked"))
    )
    mismatch_type = (
        when(isnull("linked"), when(isnotnull("patient_id"), "no_link"))
        .when(isnull("patient_id"), "link_only")
        .when(~array_contains("linked", col("patient_id")), "other_patient")
        .when(size("linked") > 1, "extra_patient")
    )
    linked_patients = coalesce("linked", array()).alias("linked_patients")
    return (
        extracts.keyed("prescriptions")
        .join(links, "prescription_id", "left")
        .select(
            "prescription_id",
            "patient_id",
            linked_patients,
            mismatch_type.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def appointment_visit_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile completed appointments with medical records by patient and date, since no foreign key links them."""
    extracts = Extracts(spark, input_dir)
    completed = (
        extracts.keyed("appointments")
        .filter("completed")
        .select("patient_id", "appointment_date", lit(False))
    )
    recorded = extracts.keyed("medical_records").select(
        "patient_id", "visit_date", lit(True)
    )
    appointment_count = col("completed_appointments")
    visit_count = col("visits")
    mismatch_type = (
        when(visit_count == 0, "no_record")
        .when(appointment_count == 0, "no_appointment")
        .otherwise("count_differs")
    )
    return (
        completed.union(recorded)
        .toDF("patient_id", "care_date", "is_visit")
        .dropna()
        .groupBy("patient_id", "care_date")
        .agg(
            count_if(~col("is_visit")).alias("completed_appointments"),
            count_if("is_visit").alias("visits"),
        )
        .filter(appointment_count != visit_count)
        .withColumn("problem", mismatch_type)
    )


def visits_outside_care_team(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find doctors who treated a patient without being on that patient's recorded care team."""
    extracts = Extracts(spark, input_dir)
    visits = extracts.keyed("medical_records").filter(isnotnull("patient_id"))
    care_teams = extracts.links("patients_doctors")
    unmatched_pairs = (
        extracts.attendances(visits)
        .groupBy("patient_id", "doctor_id")
        .agg(
            count("*").alias("visits"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
        .join(care_teams, ["patient_id", "doctor_id"], "anti")
    )
    patients_with_team = care_teams.select("patient_id").distinct()
    return flag_matches(
        unmatched_pairs, patients_with_team, "patient_id", "has_care_team"
    ).fillna(False, "has_care_team")


def payment_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find keyed payments that are high outliers for their payment method, e.g. from a misplaced decimal point."""
    payments = (
        Extracts(spark, input_dir)
        .keyed("payment_methods")
        .filter(col("amount") > 0)
        .select("payment_id", flag_label(PAYMENT_METHODS).alias("method"), "amount")
    )
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    # Safe to broadcast: one row for each of the five possible method labels.
    quartiles = broadcast(exact_quantiles(payments, "method", "amount", probabilities))
    upper_bound = col("upper_quartile") + OUTLIER_IQR_MULTIPLIER * (
        col("upper_quartile") - col("lower_quartile")
    )
    return (
        payments.join(quartiles, "method")
        .filter(col("amount") > upper_bound)
        .select(*payments.columns, *probabilities)
    )
