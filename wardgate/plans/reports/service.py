"""Patient volume and satisfaction reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    trunc,
)

from wardgate.functions.dates import month_index
from wardgate.functions.flags import conditional_counts
from wardgate.functions.text import has_text
from wardgate.model.clinic import REFERENCE_TIME, RATING_RANGE
from wardgate.operators.lookup import flag_matches
from wardgate.operators.periods import with_trailing_sums
from wardgate.sources.extracts import Extracts

MOVING_WINDOW_MONTHS = 3

# HyperLogLog sketches with 2**14 registers have a standard error below 1% and are nearly exact at low cardinality.
SKETCH_PRECISION = 14


def rating_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the monthly distribution of valid ratings, the share with comments and a three-month moving average."""
    extracts = Extracts(spark, input_dir)
    commented_ids = (
        extracts["reviews_comment"]
        .filter(has_text("comment_text"))
        .select("review_id")
        .distinct()
    )
    reviews = extracts.keyed("reviews").filter(
        isnotnull("date_submitted") & RATING_RANGE.outcome(REFERENCE_TIME)
    )
    rating_buckets = {
        f"stars_{n}": col("rating") == n
        for n in range(RATING_RANGE.low, RATING_RANGE.high + 1)
    }
    monthly_stats = (
        flag_matches(reviews, commented_ids, "review_id", "commented")
        .groupBy(trunc("date_submitted", "month").alias("month_start"))
        .agg(
            count("*").alias("reviews"),
            *conditional_counts(rating_buckets),
            count("commented").alias("commented"),
            F.sum("rating").alias("points"),
        )
    )
    sum_cols = {"moving_points": "points", "moving_reviews": "reviews"}
    return with_trailing_sums(
        monthly_stats, month_index("month_start"), range(MOVING_WINDOW_MONTHS), sum_cols
    ).select(
        "month_start",
        "reviews",
        *rating_buckets,
        (col("commented") / col("reviews")).alias("commented_share"),
        (col("points") / col("reviews")).alias("mean_rating"),
        (col("moving_points") / col("moving_reviews")).alias("moving_mean"),
    )


def approx_distinct_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct patients booked per doctor and month, with totals across months and doctors.

    Totals are computed by merging the doctor-month HLL sketches, so appointments are scanned only once.
    """
    booking_month = date_format("appointment_date", "yyyy-MM")
    return (
        Extracts(spark, input_dir)["appointments"]
        .dropna(subset=["doctor_id", "patient_id", "appointment_date"])
        .groupBy(
            "doctor_id", trunc("appointment_date", "month").alias("appointment_date")
        )
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("patients"),
        )
        .withColumn("booking_month", booking_month)
        .cube("doctor_id", "booking_month")
        .agg(
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patients_estimate"),
        )
        .fillna("all", "booking_month")
    )
