"""Payment and insurance reports. Unless noted otherwise, they use keyed payments with a positive amount.

Payment method and status are decoded from flag columns, so card payments have the method 'none'.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from wardgate.functions.flags import flag_label
from wardgate.functions.money import as_total, total
from wardgate.model.clinic import PAYMENT_METHODS, PAYMENT_STATUSES, TODAY
from wardgate.operators.frames import literal_table
from wardgate.operators.lookup import lookup
from wardgate.operators.running import with_running_values
from wardgate.sources.extracts import Extracts

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum payments by month, method and status, with subtotals and a grand total labeled 'all'."""
    dimensions = {
        "payment_month": coalesce(
            date_format("transaction_date", "yyyy-MM"), lit("undated")
        ),
        "method": flag_label(PAYMENT_METHODS),
        "status": flag_label(PAYMENT_STATUSES),
    }
    agg_exprs = [
        F.sum("payments").alias("payments"),
        total("total_amount").alias("total_amount"),
    ]
    rolled_up = (
        Extracts(spark, input_dir)
        .keyed("payment_methods")
        .filter(col("amount") > 0)
        .groupBy([expr.alias(name) for name, expr in dimensions.items()])
        .agg(count("*").alias("payments"), F.sum("amount").alias("total_amount"))
        .rollup(*dimensions)
        .agg(*agg_exprs)
    )
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = literal_table(spark, "payments bigint", [[0]])
    return (
        rolled_up.unionByName(zero_row, allowMissingColumns=True)
        .fillna("all")
        .groupBy(*dimensions)
        .agg(*agg_exprs)
    )


def patient_payment_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each patient's dated payments, numbered chronologically, with running paid and pending totals."""

    def amount_for_status(status: str) -> Column:
        return as_total(when(col("status") == status, col("amount")))

    payments = (
        Extracts(spark, input_dir)
        .payments_with_payer()
        .filter(
            (col("amount") > 0)
            & isnotnull("patient_id")
            & isnotnull("transaction_date")
        )
        .select(
            "payment_id",
            "patient_id",
            "transaction_date",
            "amount",
            flag_label(PAYMENT_STATUSES).alias("status"),
        )
    )
    amount_exprs = {
        "paid_to_date": amount_for_status("completed"),
        "pending_to_date": amount_for_status("pending"),
    }
    totals = {"entry_number": lit(1)} | amount_exprs
    return with_running_values(
        payments, "patient_id", ["transaction_date", "payment_id"], totals
    ).select(
        "payment_id",
        "patient_id",
        "entry_number",
        "transaction_date",
        "amount",
        "status",
        *(as_total(name).alias(name) for name in amount_exprs),
    )


def pending_payment_aging(
    spark: SparkSession, input_dir: str, today: date = TODAY
) -> DataFrame:
    """Sum each payer's pending amounts by aging bucket. Payments with a missing or ambiguous payer share one row."""
    age_days = datediff(lit(today), "transaction_date")
    aging_buckets = {
        "up_to_30": age_days <= 30,
        "days_31_60": age_days.between(31, 60),
        "days_61_90": age_days.between(61, 90),
        "over_90": age_days > 90,
        "undated": age_days.isNull(),
    }
    return (
        Extracts(spark, input_dir)
        .payments_with_payer()
        .filter(
            (col("amount") > 0) & col("pending") & ~col("failed") & ~col("completed")
        )
        .groupBy("patient_id")
        .agg(
            count("*").alias("payments"),
            *(
                total(when(condition, col("amount"))).alias(name)
                for name, condition in aging_buckets.items()
            ),
            F.min("transaction_date").alias("oldest_date"),
        )
    )


def approx_payment_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts of all dated, positive payments by month and method."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    # Convert to cents because percentile_approx uses doubles, which represent whole cents exactly.
    cents = percentile_approx(
        (col("amount") * 100).cast("bigint"),
        list(quantiles.values()),
        QUANTILE_ACCURACY,
    )
    amounts = {
        name: (col("cents")[index] / 100).cast("decimal(10,2)")
        for index, name in enumerate(quantiles)
    }
    return (
        Extracts(spark, input_dir)["payment_methods"]
        .filter((col("amount") > 0) & isnotnull("transaction_date"))
        .groupBy(
            trunc("transaction_date", "month").alias("month_start"),
            flag_label(PAYMENT_METHODS).alias("method"),
        )
        .agg(
            count("*").alias("payments"),
            cents.cast("array<decimal(10,0)>").alias("cents"),
        )
        .withColumns(amounts)
        .drop("cents")
    )


def insurer_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count patients, exclusively covered patients and visits per insurer. A null ``provider_id`` means uninsured."""
    extracts = Extracts(spark, input_dir)
    insurers = extracts.keyed("insurance_providers").select(
        "provider_id", "provider_name"
    )
    patients = extracts.keyed_ids("patients")
    coverage = lookup(
        extracts.links("insurance_providers_patient"),
        extracts.keyed_ids("insurance_providers"),
        "provider_id",
        "semi",
    )
    insurer_counts = coverage.groupBy("patient_id").agg(count("*").alias("covers"))
    visit_counts = (
        extracts.keyed("medical_records")
        .groupBy("patient_id")
        .agg(count("*").alias("visits"))
    )
    totals = (
        patients.join(insurer_counts, "patient_id", "left")
        .join(visit_counts, "patient_id", "left")
        .join(coverage, "patient_id", "left")
        .groupBy("provider_id")
        .agg(
            count("*").alias("patients"),
            count_if(col("covers") == 1).alias("sole_cover_patients"),
            F.sum("visits").alias("visits"),
        )
    )
    uninsured = literal_table(
        spark, "provider_id bigint, provider_name string", [(None, None)]
    )
    return (
        lookup(insurers.union(uninsured), totals, "provider_id", nulls_match=True)
        .fillna(0, ["patients", "sole_cover_patients", "visits"])
        .withColumn(
            "patient_share", try_divide("patients", patients.agg(count("*")).scalar())
        )
    )
