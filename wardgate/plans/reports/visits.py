"""Visit and diagnosis reports. All reports use keyed visits and compare normalized diagnoses."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    lead,
    row_number,
    trunc,
    when,
)

from wardgate.functions.dates import age_in_years, month_index
from wardgate.functions.text import normalise_text, normalise_or_null
from wardgate.model.clinic import REFERENCE_TIME, VALID_GENDER
from wardgate.operators.lookup import lookup
from wardgate.operators.periods import sessionize
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize

# Maps each age band to its inclusive lower bound.
AGE_BANDS = {"0-17": 0, "18-44": 18, "45-64": 45, "65+": 65}

# Latest index visit date with a full follow-up period in the extracts.
LAST_INDEX_DAY = date(2024, 12, 1)


def normalized_visits(extracts: Extracts) -> DataFrame:
    """Return keyed visits with normalized diagnoses. Blank diagnoses become null."""
    return extracts.keyed("medical_records").select(
        "medical_record_id",
        "patient_id",
        "visit_date",
        normalise_or_null("diagnosis").alias("diagnosis"),
    )


def _dated_visits(extracts: Extracts) -> DataFrame:
    return normalized_visits(extracts).dropna(subset=["patient_id", "visit_date"])


def top_diagnoses_by_department(
    spark: SparkSession, input_dir: str, top_n: int = 5
) -> DataFrame:
    """Rank each department's most frequent diagnoses. A visit counts once per department with an attending doctor."""
    extracts = Extracts(spark, input_dir)
    dept_doctors = lookup(
        extracts.links("department_doctor"),
        extracts.keyed_ids("departments"),
        "dept_id",
        "semi",
    )
    visit_doctors = extracts.attendances(
        normalized_visits(extracts).filter(isnotnull("diagnosis"))
    )
    counts = materialize(
        lookup(visit_doctors, dept_doctors, "doctor_id", "inner")
        .groupBy("dept_id", "diagnosis")
        .agg(count_distinct("medic_record_id").alias("visits"))
    )
    # Filtering on the rank lets Spark apply the top-N limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("dept_id").orderBy(desc("visits"), "diagnosis")
    )
    top_diagnoses = counts.withColumn("diagnosis_rank", rank).filter(
        col("diagnosis_rank") <= top_n
    )
    totals = counts.groupBy("dept_id").agg(F.sum("visits").alias("all_visits"))
    return lookup(top_diagnoses, totals, "dept_id").select(
        "dept_id",
        "diagnosis_rank",
        "diagnosis",
        "visits",
        (col("visits") / col("all_visits")).alias("visit_share"),
    )


def diagnosis_prevalence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count visits and distinct patients per diagnosis by age band and gender, with subtotals labeled 'all'."""
    extracts = Extracts(spark, input_dir)
    gender = when(
        VALID_GENDER.outcome(REFERENCE_TIME), normalise_text("gender")
    ).otherwise("other")
    patients = extracts.keyed("patients").select(
        "patient_id", "dob", gender.alias("gender")
    )
    age = age_in_years("dob", "visit_date")
    age_band = coalesce(
        *(when(age >= min_age, name) for name, min_age in reversed(AGE_BANDS.items()))
    )
    groupings = [
        ["diagnosis", "age_band", "gender"],
        ["diagnosis", "age_band"],
        ["diagnosis", "gender"],
        ["diagnosis"],
    ]
    return (
        lookup(normalized_visits(extracts).dropna(), patients, "patient_id", "inner")
        .filter(col("visit_date") >= col("dob"))
        .withColumn("age_band", age_band)
        .groupingSets(groupings, *groupings[0])
        .agg(count("*").alias("visits"), count_distinct("patient_id").alias("patients"))
        .fillna("all", ["age_band", "gender"])
    )


def return_visit_rates(
    spark: SparkSession,
    input_dir: str,
    within_days: int = 30,
    last_index_day: date = LAST_INDEX_DAY,
) -> DataFrame:
    """Compute each diagnosis's return visit rate within ``within_days``, and count returns with the same diagnosis."""

    def has_return_visit(*partition_cols: str) -> Column:
        next_visit_date = lead("visit_date").over(
            Window.partitionBy(*partition_cols).orderBy("visit_date")
        )
        return datediff(next_visit_date, "visit_date") <= within_days

    # Both windows run over distinct dates, so the date range bounds partition size even for a skewed patient key.
    visits = (
        _dated_visits(Extracts(spark, input_dir))
        .groupBy("patient_id", "visit_date", "diagnosis")
        .count()
    )
    days = (
        visits.select("patient_id", "visit_date")
        .distinct()
        .withColumn("came_back", has_return_visit("patient_id"))
    )
    index_visits = (
        visits.filter(isnotnull("diagnosis"))
        .withColumn("came_back_with_it", has_return_visit("patient_id", "diagnosis"))
        .filter(col("visit_date") <= last_index_day)
    )
    return (
        lookup(index_visits, days, ["patient_id", "visit_date"])
        .groupBy("diagnosis")
        .agg(
            F.sum("count").alias("index_visits"),
            F.sum(when(col("came_back"), col("count")).otherwise(0)).alias("returned"),
            F.sum(when(col("came_back_with_it"), col("count")).otherwise(0)).alias(
                "returned_same_diagnosis"
            ),
        )
        .withColumn("return_rate", col("returned") / col("index_visits"))
    )


def care_episodes(
    spark: SparkSession, input_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's visits into care episodes, splitting on gaps longer than ``max_gap_days``."""
    extracts = Extracts(spark, input_dir)
    episode_key = ["patient_id", "episode_number"]
    sessionized = sessionize(
        _dated_visits(extracts),
        "patient_id",
        "visit_date",
        max_gap_days,
        "episode_number",
    )
    visits = materialize(sessionized)
    doctors = (
        extracts.attendances(visits)
        .groupBy(episode_key)
        .agg(count_distinct("doctor_id").alias("doctors"))
    )
    return (
        visits.groupBy(episode_key)
        .agg(
            F.min("visit_date").alias("start_date"),
            F.max("visit_date").alias("end_date"),
            count("*").alias("visits"),
            count_distinct("diagnosis").alias("diagnoses"),
        )
        .join(doctors, episode_key, "left")
        .fillna(0, "doctors")
        .select(
            *episode_key, "start_date", "end_date", "visits", "doctors", "diagnoses"
        )
    )


def patient_retention_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by the month of first visit."""
    months_since = month_index("month") - month_index("cohort_month")
    return (
        _dated_visits(Extracts(spark, input_dir))
        .select("patient_id", trunc("visit_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_patients"))
        .withColumn(
            "cohort_patients",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_patients") / col("cohort_patients"))
    )
