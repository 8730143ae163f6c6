"""Ingest raw data into typed tables, before any validation rules are applied."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from wardgate.functions.convert import to_integer
from wardgate.functions.flags import empty_string_array
from wardgate.model.clinic import CLINIC
from wardgate.operators.validate import STAGE, VIOLATIONS, is_valid
from wardgate.sources.catalog import create_tables, describe_tables
from wardgate.sources.deliveries import (
    Delivery,
    read_columnar,
    read_delivery,
    read_json_lines,
)
from wardgate.sources.extracts import INTAKE_COLUMNS, Extracts
from wardgate.sources.store import Store

logger = logging.getLogger(__name__)


def create_model_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "clinic",
) -> DataFrame:
    """Create a namespace with the 20 typed tables, populate them from the extracts and return a summary."""
    store = Store(spark, output_dir)
    create_tables(store, CLINIC, namespace, Extracts(spark, input_dir))
    return describe_tables(store, CLINIC, namespace)


def read_typed(
    spark: SparkSession, input_dir: str, table: str = "appointments"
) -> DataFrame:
    """Read the extract of a table that has a file of its own in its declared types, refusing unknown columns.

    ``problems`` names the values that did not convert and became null.
    """
    path = f"{input_dir}/{table}.parquet"
    intake_columns = list(INTAKE_COLUMNS.get(table, ()))
    df = read_columnar(
        spark, path, "parquet", CLINIC[table], ignored=intake_columns
    ).rows
    return df.select(
        *CLINIC[table].columns,
        coalesce(VIOLATIONS, empty_string_array()).alias("problems"),
    )


def _publish_delivery(
    store: Store, table: str, delivery: Delivery, columns: list[str]
) -> None:
    for file in delivery.refused_files:
        logger.warning("refused %s: its header does not fit %s", file, table)
    valid_files, malformed_files = store.write_judged(
        f"delivered/{table}", delivery.rows, is_valid()
    )
    store.publish(
        replace={
            f"delivered/{table}": valid_files.select(columns),
            f"unreadable/{table}": malformed_files,
        },
        notes={f"refused_files/{table}": list(delivery.refused_files)},
    )


def ingest_files(
    spark: SparkSession,
    input_dir: str,
    table: str,
    file_format: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a directory of CSV, JSON Lines, Parquet or ORC files using a table's declared schema.

    Writes and returns ``delivered/<table>``. Malformed rows go to ``unreadable/<table>`` with their raw
    text, and the metadata entry ``refused_files/<table>`` lists CSV files with a mismatched header.
    """
    store = Store(spark, output_dir)
    _publish_delivery(
        store,
        table,
        read_delivery(spark, input_dir, file_format, CLINIC[table]),
        CLINIC[table].columns,
    )
    return store[f"delivered/{table}"]


def ingest_csv_visits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of visit CSV files using the declared schema, without losing or altering any values."""
    return ingest_files(spark, input_dir, "medical_records", "csv", output_dir)


def ingest_json_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of JSON Lines records, each a ``change_id`` and a raw payment, and report errors per record.

    Writes the same outputs as :func:`ingest_files`. A record with unknown or duplicate keys keeps only its two ids.
    """
    store = Store(spark, output_dir)
    table = CLINIC["payment_methods"]
    has_valid_structure = ~col(STAGE).eqNullSafe("cells")
    payments = read_json_lines(
        spark, input_dir, table, envelope=["change_id"]
    ).rows.withColumns(
        {"change_id": to_integer(col("change_id"))}
        | {
            field.name: when(has_valid_structure, col(field.name))
            for field in table.value_fields
        }
    )
    columns = ["change_id", *table.columns]
    _publish_delivery(store, table.name, Delivery(payments), columns)
    valid_payments = store[f"delivered/{table.name}"].withColumn(
        "problems", empty_string_array()
    )
    return valid_payments.union(
        store[f"unreadable/{table.name}"].select(*columns, VIOLATIONS)
    )
