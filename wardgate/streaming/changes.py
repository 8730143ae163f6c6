"""Streaming jobs for change requests, which may be duplicated or arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from wardgate.functions.dates import truncate_to_hour
from wardgate.model.clinic import APPOINTMENT_STATUSES, CLINIC
from wardgate.operators.requests import names_column, parse_requests
from wardgate.sources.extracts import CHANGE_REQUESTS, Extracts
from wardgate.sources.store import Store
from wardgate.streaming.copies import first_deliveries
from wardgate.streaming.sinks import BATCH_BYTES, upsert_rows


def stream_change_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert distinct request counts per hour, table and operation into ``change_volume``."""
    key_columns = ["hour_start", "table_name", "op"]
    volume_df = (
        Extracts(spark, input_dir)
        .stream(CHANGE_REQUESTS, batch_bytes)
        .withColumn("hour_start", truncate_to_hour("changed_at"))
        .select(
            "change_id",
            *key_columns,
            "row_key",
            coalesce(array_size("cells"), lit(0)).alias("cell_count"),
        )
        .transform(first_deliveries, ["change_id"])
        .groupBy(key_columns)
        .agg(
            count("*").alias("requests"),
            count_if(isnull("row_key")).alias("null_keys"),
            F.sum("cell_count").alias("cells_sent"),
        )
    )
    return upsert_rows(
        Store(spark, output_dir), "change_volume", volume_df, key_columns
    )


def stream_appointment_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert each appointment's latest requested flags since its last delete into ``appointment_status``.

    The state per id is a few maximum change ids, so it is unaffected by arrival order or redelivery. A deleted
    id remains as a tombstone with a null ``last_change_id``, so an older update cannot restore it.
    """
    table = CLINIC["appointments"]
    requests_df = (
        Extracts(spark, input_dir)
        .stream(CHANGE_REQUESTS, batch_bytes)
        .filter(
            (col("table_name") == table.name)
            & col("op").isin("insert", "update", "delete")
        )
        .filter(isnotnull("row_key"))
    )
    is_delete = col("op") == "delete"
    change_id = col("change_id")
    last_delete_id = F.max(when(is_delete, change_id))

    def get_latest_since_delete(value: Column, is_provided: Column) -> Column:
        write_id = when(~is_delete & is_provided, change_id)
        return when(
            last_delete_id.isNull() | (F.max(write_id) > last_delete_id),
            max_by(value, write_id),
        )

    statuses_df = (
        parse_requests(requests_df, table)
        .groupBy(table.id_column)
        .agg(
            *(
                get_latest_since_delete(col(flag), names_column(flag)).alias(flag)
                for flag in APPOINTMENT_STATUSES
            ),
            get_latest_since_delete(change_id, lit(True)).alias("last_change_id"),
        )
    )
    current_df = upsert_rows(
        Store(spark, output_dir), "appointment_status", statuses_df, [table.id_column]
    )
    return current_df.filter(isnotnull("last_change_id"))
