"""Predict appointment cancellations and forecast demand."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

from wardgate.functions.convert import to_time_micros
from wardgate.functions.text import normalise_or_null
from wardgate.operators.lookup import lookup
from wardgate.plans.learning.models import TRAINED_BEFORE, save_and_load
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Store

# Pseudo-count for smoothing each patient's or doctor's cancellation rate towards the overall rate.
PRIOR_BOOKINGS = 10

FIRST_FORECAST_DAY = date(2024, 12, 2)
WEEKS_PER_YEAR = 52

# Prior strengths: the number of appointments at which the data and the prior have equal weight. A specialization's
# level and weekday shares shrink towards the clinic's, and last year's seasonal factor shrinks towards 1.
LEVEL_PRIOR = 400
WEEKDAY_PRIOR = 1000
SEASON_PRIOR = 1000

_MICROS_PER_HOUR = 3_600_000_000


def _with_cancellation_log_odds(
    df: DataFrame, id_column: str, overall_rate: float
) -> DataFrame:
    """Add the smoothed, leave-one-out cancellation log odds of each patient's or doctor's training bookings."""
    history = (
        df.filter(isnotnull("label"))
        .groupBy(id_column)
        .agg(F.count("*").alias("_bookings"), F.sum("label").alias("_canceled"))
    )
    total = coalesce(col("_bookings") - isnotnull("label").cast("int"), lit(0))
    canceled = coalesce(col("_canceled") - coalesce("label", lit(0)), lit(0))
    odds = (canceled + PRIOR_BOOKINGS * overall_rate) / (
        total - canceled + PRIOR_BOOKINGS * (1 - overall_rate)
    )
    return (
        lookup(df, history, id_column)
        .withColumn(f"{id_column}_odds", log(odds))
        .drop("_bookings", "_canceled")
    )


def _with_booking_features(df: DataFrame, overall_rate: float) -> DataFrame:
    """Add the ``traits`` feature struct, binned so that its cardinality stays bounded for any number of bookings."""

    def bucketize(value: Column) -> Column:
        return floor(value * 5) / 5

    df = _with_cancellation_log_odds(
        _with_cancellation_log_odds(df, "patient_id", overall_rate),
        "doctor_id",
        overall_rate,
    )
    log_lead_days = log1p(greatest("lead_days", lit(0)))
    numeric_features = array(
        *map(bucketize, (log_lead_days, col("patient_id_odds"), col("doctor_id_odds")))
    )
    return df.withColumn(
        "traits", struct(numeric_features.alias("numbers"), "weekday", "hour")
    )


def _feature_vector() -> Column:
    def one_hot(name: str, size: int) -> Column:
        return array(
            [col(name).eqNullSafe(value).cast("double") for value in range(size)]
        )

    return array_to_vector(
        concat(
            "traits.numbers", one_hot("traits.weekday", 7), one_hot("traits.hour", 24)
        )
    )


def predict_cancellation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trained_before: date = TRAINED_BEFORE,
) -> DataFrame:
    """Train on keyed appointments before ``trained_before`` and predict the cancellation probability of later ones.

    Uses logistic regression on lead time, weekday, hour, and the patient's and doctor's cancellation history.
    The ``canceled`` flag of scored rows never leaks into the model. Predicts 0.5 if there is no training data.
    """
    is_before_cutoff = col("appointment_date") < trained_before
    appointments = materialize(
        Extracts(spark, input_dir)
        .keyed("appointments")
        .filter(isnotnull("appointment_date"))
        .select(
            "appointment_id",
            "patient_id",
            "doctor_id",
            "canceled",
            (~is_before_cutoff).alias("is_scored"),
            when(is_before_cutoff, col("canceled").cast("int")).alias("label"),
            datediff("appointment_date", col("booked_at").cast("date")).alias(
                "lead_days"
            ),
            F.weekday("appointment_date").alias("weekday"),
            floor(to_time_micros(col("appointment_time")) / _MICROS_PER_HOUR).alias(
                "hour"
            ),
        )
    )
    labelled_count, canceled_count = appointments.agg(
        F.count("label"), count_if(col("label") == 1)
    ).first()
    overall_rate = (canceled_count + 1) / (labelled_count + 2)
    probability = lit(overall_rate)
    scored = appointments.filter("is_scored")
    if 0 < canceled_count < labelled_count:
        appointments = _with_booking_features(appointments, overall_rate)
        weighted_samples = materialize(
            appointments.filter(isnotnull("label")).groupBy("traits", "label").count()
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-5
        )
        model = estimator.fit(
            weighted_samples.withColumn("features", _feature_vector())
        )
        model = save_and_load(Store(spark, output_dir), "cancellation", model)
        scored = model.transform(
            appointments.filter("is_scored").withColumn("features", _feature_vector())
        )
        probability = vector_to_array(col("probability"))[1]
    return scored.select(
        "appointment_id", probability.alias("cancel_probability"), "canceled"
    )


def _daily_demand(extracts: Extracts) -> DataFrame:
    doctors = extracts.keyed("doctors").select(
        "doctor_id", normalise_or_null("specialization").alias("specialization")
    )
    return (
        lookup(extracts.keyed("appointments"), doctors, "doctor_id", "inner")
        .groupBy("specialization", "appointment_date")
        .agg(F.count("*").alias("actual"))
        .dropna()
    )


def forecast_appointments(
    spark: SparkSession,
    input_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    weeks: int = 4,
) -> DataFrame:
    """Forecast daily appointments per specialization for ``weeks`` weeks, alongside the actual counts.

    The forecast is the product of the recent weekly level, the weekday's share over the past year, and
    last year's seasonal factor. For low-volume specializations, the level and weekday shares shrink towards
    the clinic-wide pattern. Only appointments dated before ``first_day`` are used for fitting.
    """
    demand = materialize(_daily_demand(Extracts(spark, input_dir)))
    horizon_days = 7 * weeks
    year_days = 7 * WEEKS_PER_YEAR
    days_ago = datediff(lit(first_day), "appointment_date")

    def sum_demand(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("actual"))), lit(0))

    aggregations = [
        sum_demand(days_ago <= horizon_days).alias("recent"),
        sum_demand(days_ago <= year_days).alias("past_year"),
        array(
            [
                sum_demand(
                    (days_ago <= year_days) & (F.weekday("appointment_date") == day)
                )
                for day in range(7)
            ]
        ).alias("weekdays"),
        sum_demand(days_ago.between(year_days + 1, year_days + horizon_days)).alias(
            "season_before"
        ),
        sum_demand(days_ago.between(year_days - horizon_days + 1, year_days)).alias(
            "season"
        ),
        F.max(days_ago).alias("days_known"),
    ]
    history = demand.filter(days_ago > 0)
    clinic_stats = history.agg(*aggregations).first()
    annual_total = max(clinic_stats.past_year, 1)
    has_seasonal_history = (
        clinic_stats.days_known or 0
    ) >= year_days + horizon_days and clinic_stats.season_before > 0
    seasonal_factor = (
        (clinic_stats.season + SEASON_PRIOR)
        / (clinic_stats.season_before + SEASON_PRIOR)
        if has_seasonal_history
        else 1.0
    )

    baseline = col("past_year") * (clinic_stats.recent / annual_total)
    weekly_level = (
        baseline * (col("recent") + LEVEL_PRIOR) / (baseline + LEVEL_PRIOR) / weeks
    )
    weekday = F.weekday("appointment_date")
    clinic_share = get(
        lit([count / annual_total for count in clinic_stats.weekdays]), weekday
    )
    share = (get("weekdays", weekday) + WEEKDAY_PRIOR * clinic_share) / (
        col("past_year") + WEEKDAY_PRIOR
    )
    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(days=horizon_days - 1))
    )
    return (
        history.groupBy("specialization")
        .agg(*aggregations)
        .withColumn("appointment_date", explode(forecast_dates))
        .select(
            "specialization",
            "appointment_date",
            (weekly_level * share * seasonal_factor).alias("forecast"),
        )
        .join(
            demand.filter(days_ago <= 0), ["specialization", "appointment_date"], "left"
        )
        .fillna(0, "actual")
    )
