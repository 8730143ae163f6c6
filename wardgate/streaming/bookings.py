"""Streaming jobs for appointment bookings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    size,
    unix_date,
    when,
)

from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.screen import BloomFilter
from wardgate.operators.validate import VIOLATIONS, validate_rows
from wardgate.session import run_concurrently
from wardgate.sources.extracts import CHANGE_REQUESTS, Extracts
from wardgate.sources.store import Store
from wardgate.streaming.copies import first_deliveries, deduplicate_within_batches
from wardgate.streaming.sinks import BATCH_BYTES, append_rows, append_and_stream_rows

# Maps daily report columns to the rules whose violations they count.
VIOLATION_RULES = {
    "null_id": "nn_appointment_id",
    "bad_time": "type_appointment_time",
    "bad_status": "chk_status",
    "unknown_patient": "fk_patient_id",
    "unknown_doctor": "fk_doctor_id",
}

AMENDMENT_DAYS = 7

# Bookings with the same id and week are salted across this many join keys. Amendments are replicated to each.
SALT_BUCKETS = 16

_ATTEMPTS_METADATA_KEY = "booking_amendments/starts"


def stream_admit_appointments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate incoming bookings against row-level rules and foreign keys, and report counts by booking date.

    Rows are appended to ``streams/appointments``: typed rows under ``outcome=accepted``, and invalid rows,
    with their raw text and violations, under ``outcome=quarantined``. Duplicate ids are not checked here.
    """
    extracts = Extracts(spark, input_dir)
    table = CLINIC["appointments"]
    bookings_df = conform_to_schema(extracts.stream(table.name, batch_bytes), table)
    validated_df = validate_rows(
        bookings_df, table, extracts.parent_ids(table.name), REFERENCE_TIME
    )
    output_df = validated_df.withColumn(
        "outcome", when(size(VIOLATIONS) == 0, "accepted").otherwise("quarantined")
    )
    return (
        append_rows(
            Store(spark, output_dir), table.name, output_df, partition_by=["outcome"]
        )
        .groupBy(col("booked_at").cast("date").alias("booked_date"))
        .agg(
            count_if(col("outcome") == "accepted").alias("rows_accepted"),
            count_if(col("outcome") == "quarantined").alias("rows_quarantined"),
            *(
                count_if(array_contains(VIOLATIONS, rule)).alias(name)
                for name, rule in VIOLATION_RULES.items()
            ),
        )
    )


def _time_bucket(timestamp_col: str) -> Column:
    return floor(unix_date(col(timestamp_col).cast("date")) / AMENDMENT_DAYS)


def _join_amendments(
    bookings_df: DataFrame, amendments_df: DataFrame, amended_id_filter: BloomFilter
) -> DataFrame:
    """Join bookings to their amendments. The result may contain duplicates.

    The join key is the id, the booking week and a salt. For a frequently recurring id, the week avoids
    comparing against its entire history, and the salt spreads the skewed key across tasks.
    """
    bookings_df = deduplicate_within_batches(
        amended_id_filter.suspects(bookings_df, "appointment_id")
    )
    bookings_df = bookings_df.withColumns(
        {
            "period": _time_bucket("booked_at"),
            "salt": pmod(F.hash("booked_at"), lit(SALT_BUCKETS)),
        }
    )
    amendments_df = amendments_df.withColumn(
        "period",
        explode(array(_time_bucket("changed_at") - 1, _time_bucket("changed_at"))),
    )
    amendments_df = amendments_df.withColumn(
        "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    deadline = col("booked_at") + make_dt_interval(days=lit(AMENDMENT_DAYS))
    is_within_window = col("changed_at").between(col("booked_at"), deadline)
    return bookings_df.join(amendments_df, ["appointment_id", "period", "salt"]).filter(
        is_within_window
    )


def stream_booking_amendments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Match bookings to updates and deletes requested within the following week, regardless of arrival order.

    Each match is appended once to ``streams/booking_amendments``. Bookings never expire but few are amended,
    so they are not kept in the state store. Both streams are logged as Parquet in ``streams/seen_bookings``
    and ``streams/seen_amendments``, and each log's new rows are stream-static joined to the other log.
    """
    extracts = Extracts(spark, input_dir)
    store = Store(spark, output_dir)
    attempt = store.notes.get(_ATTEMPTS_METADATA_KEY, 0) + 1
    store.publish(notes={_ATTEMPTS_METADATA_KEY: attempt})
    input_streams = {
        "seen_bookings": (
            extracts.stream("appointments", batch_bytes)
            .select("appointment_id", "booked_at")
            .dropna()
            .withColumn("booking_start", lit(attempt))
        ),
        "seen_amendments": (
            extracts.stream(CHANGE_REQUESTS, batch_bytes)
            .filter(
                (col("table_name") == "appointments")
                & col("op").isin("update", "delete")
            )
            .filter(isnotnull("row_key"))
            .select(
                "change_id", col("row_key").alias("appointment_id"), "op", "changed_at"
            )
            .transform(first_deliveries, ["change_id"])
            .withColumn("amendment_start", lit(attempt))
        ),
    }
    logs = run_concurrently(
        spark,
        lambda name: append_and_stream_rows(
            store, name, input_streams[name], batch_bytes
        ),
        input_streams,
    )
    (bookings_df, bookings_stream), (amendments_df, amendments_stream) = (
        logs["seen_bookings"],
        logs["seen_amendments"],
    )

    # Each match is emitted by the side logged in the later attempt, so a replayed batch yields the same matches.
    amended_id_filter = BloomFilter(amendments_df.select("appointment_id"))
    booking_logged_first = expr("booking_start < amendment_start")
    earlier_bookings_df = bookings_df.filter(col("booking_start") < attempt)
    matches_df = (
        _join_amendments(bookings_stream, amendments_df, amended_id_filter)
        .filter(~booking_logged_first)
        .unionByName(
            _join_amendments(
                earlier_bookings_df, amendments_stream, amended_id_filter
            ).filter(booking_logged_first)
        )
        .select("change_id", "booked_at", "appointment_id", "op", "changed_at")
        .transform(first_deliveries, ["change_id", "booked_at"])
    )
    return append_rows(store, "booking_amendments", matches_df)
