"""Staffing, workload and collaboration reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    trunc,
    try_divide,
)

from wardgate.functions.flags import conditional_counts, flag_label
from wardgate.model.clinic import STAFF_ROLES
from wardgate.operators.graph import page_rank
from wardgate.operators.lookup import lookup, flag_matches
from wardgate.operators.pairs import find_cooccurring_pairs
from wardgate.operators.running import with_running_values
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def department_staffing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each department's headcount of doctors, nurses and office staff by role, with nurse caseloads."""
    extracts = Extracts(spark, input_dir)
    doctor_counts = (
        lookup(
            extracts.links("department_doctor"),
            extracts.keyed_ids("doctors"),
            "doctor_id",
            "semi",
        )
        .groupBy("dept_id")
        .agg(count("*").alias("doctors"))
    )
    caseloads = (
        extracts.keyed("patients").groupBy("nurse_id").agg(count("*").alias("caseload"))
    )
    nurse_stats = (
        lookup(extracts.keyed("nurse"), caseloads, {"nurse_id": col("id_nurse")})
        .fillna(0, "caseload")
        .groupBy(col("department_id").alias("dept_id"))
        .agg(
            count("*").alias("nurses"),
            F.sum("caseload").alias("patients"),
            F.max("caseload").alias("max_caseload"),
        )
    )
    role = flag_label(STAFF_ROLES)
    role_conditions = {f"{name}s": role == name for name in STAFF_ROLES} | {
        "unclear_roles": ~role.isin(*STAFF_ROLES)
    }
    staff_counts = (
        extracts.keyed("staff")
        .groupBy("dept_id")
        .agg(*conditional_counts(role_conditions))
    )
    report = extracts.keyed("departments")
    for counts in (doctor_counts, nurse_stats, staff_counts):
        report = report.join(counts, "dept_id", "left")
    return report.select(
        "dept_id",
        "department_name",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("doctors", "nurses", *role_conditions, "patients")
        ),
        (col("patients") / col("nurses")).alias("patients_per_nurse"),
        "max_caseload",
    )


def doctor_monthly_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each keyed doctor's appointments, outcomes, patients, visits and prescriptions by month."""
    extracts = Extracts(spark, input_dir)
    key_cols = ["doctor_id", "month_start"]

    def agg_by_month(df: DataFrame, date_col: str, **measures: Column) -> DataFrame:
        with_month = df.withColumn("month_start", trunc(date_col, "month")).dropna(
            subset=key_cols
        )
        return with_month.groupBy(key_cols).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    appointments = agg_by_month(
        extracts.keyed("appointments"),
        "appointment_date",
        appointments=count("*"),
        completed=count_if("completed"),
        canceled=count_if("canceled"),
        patients=count_distinct("patient_id"),
    )
    visits = agg_by_month(
        extracts.attendances(extracts.keyed("medical_records")),
        "visit_date",
        visits=count("*"),
    )
    prescriptions = agg_by_month(
        extracts.keyed("prescriptions"), "date_prescribed", prescriptions=count("*")
    )
    workload = (
        appointments.join(visits, key_cols, "full")
        .join(prescriptions, key_cols, "full")
        .fillna(0)
    )
    return lookup(
        workload, extracts.keyed_ids("doctors"), "doctor_id", "semi"
    ).withColumn("cancellation_rate", try_divide("canceled", "appointments"))


def doctor_collaboration_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of doctors who attended at least two visits together, and flag those who share a department.

    ``overlap`` is the Jaccard similarity: shared visits divided by visits attended by either doctor.
    """
    extracts = Extracts(spark, input_dir)
    visit_doctors = extracts.links("medic_doctors")
    dept_doctors = extracts.links("department_doctor")
    pairs = materialize(
        find_cooccurring_pairs(visit_doctors, "medic_record_id", "doctor_id")
    )
    departments_of_a = lookup(pairs, dept_doctors, {"doctor_id": col("a")}, "inner")
    same_dept = lookup(
        departments_of_a,
        dept_doctors,
        {"dept_id": col("dept_id"), "doctor_id": col("b")},
        "semi",
    )
    pairs = flag_matches(
        pairs, same_dept.select("a", "b").distinct(), ["a", "b"], "colleagues"
    )
    visit_counts = visit_doctors.groupBy("doctor_id").count()
    for side in "ab":
        pairs = lookup(pairs, visit_counts.toDF(side, f"visits_{side}"), side, "inner")
    return pairs.select(
        col("a").alias("doctor_id_a"),
        col("b").alias("doctor_id_b"),
        col("shared").alias("shared_visits"),
        (col("shared") / (col("visits_a") + col("visits_b") - col("shared"))).alias(
            "overlap"
        ),
        isnotnull("colleagues").alias("same_department"),
    )


def doctor_referral_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score doctors by PageRank on the graph of patient transitions between consecutive completed appointments."""
    completed = (
        Extracts(spark, input_dir)
        .keyed("appointments")
        .filter("completed")
        .select(
            "patient_id",
            "appointment_date",
            "appointment_id",
            col("doctor_id").alias("target"),
        )
        .dropna()
    )
    order_cols = ["appointment_date", "appointment_id"]
    edges = (
        with_running_values(
            completed, "patient_id", order_cols, previous={"source": col("target")}
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, RANK_ITERATIONS, RANK_DAMPING).toDF(
        "doctor_id", "moves_in", "moves_out", "score"
    )
