"""Streaming jobs for payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, isnotnull, lit, when

from wardgate.functions.flags import flag_label
from wardgate.functions.money import total
from wardgate.model.clinic import CLINIC, PAYMENT_METHODS
from wardgate.sources.extracts import Extracts
from wardgate.sources.store import Store
from wardgate.streaming.copies import first_deliveries
from wardgate.streaming.sinks import BATCH_BYTES, upsert_rows

LATE_AFTER_DAYS = 7


def stream_key_collisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Detect duplicate payment ids, however far apart they arrive, and upsert them into ``key_collisions``.

    ``versions`` is 1 for exact duplicates. It is counted from a second, deduplicated view of the stream,
    so the state per id is four values rather than an unbounded set.
    """
    payments_df = (
        Extracts(spark, input_dir)
        .stream("payment_methods", batch_bytes)
        .filter(isnotnull("payment_id"))
    )
    deliveries_df = payments_df.select(
        "payment_id", "received_at", lit(False).alias("is_version")
    )
    versions_df = first_deliveries(
        payments_df.select(CLINIC["payment_methods"].columns)
    )
    collisions_df = (
        deliveries_df.union(versions_df.select("payment_id", lit(None), lit(True)))
        .groupBy("payment_id")
        .agg(
            count_if(~col("is_version")).alias("deliveries"),
            count_if("is_version").alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("deliveries") > 1)
    )
    return upsert_rows(
        Store(spark, output_dir), "key_collisions", collisions_df, ["payment_id"]
    )


def stream_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert totals of deduplicated, completed payments per day and method into ``daily_revenue``.

    A payment is late if none of its deliveries was received within a week. Deliveries can arrive out of
    order, so the stream counts all distinct payments and on-time distinct payments separately. The late
    count is the difference, which avoids the need for retractions.
    """
    is_on_time = (
        datediff(col("received_at").cast("date"), "transaction_date") <= LATE_AFTER_DAYS
    )
    count_tags = when(is_on_time, lit(["at_all", "on_time"])).otherwise(lit(["at_all"]))
    is_total_row = col("sighting") == "at_all"
    key_columns = ["transaction_date", "method"]
    revenue_df = (
        Extracts(spark, input_dir)
        .stream("payment_methods", batch_bytes)
        .dropna(subset=["payment_id", "transaction_date"])
        .filter(
            (col("amount") > 0) & col("completed") & ~col("pending") & ~col("failed")
        )
        .withColumn("method", flag_label(PAYMENT_METHODS))
        .select(
            "payment_id", *key_columns, "amount", explode(count_tags).alias("sighting")
        )
        .transform(first_deliveries)
        .groupBy(key_columns)
        .agg(
            count_if(is_total_row).alias("payments"),
            total(when(is_total_row, col("amount"))).alias("total_amount"),
            (count_if(is_total_row) - count_if(~is_total_row)).alias("late_payments"),
        )
    )
    return upsert_rows(
        Store(spark, output_dir), "daily_revenue", revenue_df, key_columns
    )
