"""Read the clinic's raw Parquet extracts using their declared schemas.

Ten tables each have their own file. The ten two-column tables are unioned into ``pair_rows``,
and ``change_requests`` is a log of changes that have not been applied yet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardgate.model.clinic import CLINIC
from wardgate.operators.ids import filter_unique_ids
from wardgate.operators.keys import distinct_ids
from wardgate.operators.lookup import lookup
from wardgate.sources.folders import Folder

PAIR_ROWS = "pair_rows"
CHANGE_REQUESTS = "change_requests"

# Columns added at ingestion that are not part of the data model.
INTAKE_COLUMNS = {
    "patients": {"form_phones": "array<string>"},
    "appointments": {"booked_at": "timestamp_ntz"},
    "payment_methods": {"received_at": "timestamp_ntz"},
}

CHANGE_COLUMNS = {
    "change_id": "bigint",
    "batch_id": "bigint",
    "changed_at": "timestamp_ntz",
    "table_name": "string",
    "op": "string",
    "row_key": "bigint",
    "new_key": "bigint",
    "cells": "array<struct<col:string,raw:string>>",
}

PAIR_TABLES = tuple(table.name for table in CLINIC if len(table.fields) == 2)


def file_schema(file: str) -> str:
    """Return an extract file's schema as a DDL string. Time-of-day columns are read as strings."""
    if file == CHANGE_REQUESTS:
        columns = CHANGE_COLUMNS
    elif file == PAIR_ROWS:
        columns = {"table_name": "string"} | {
            f.name: f.kind for name in PAIR_TABLES for f in CLINIC[name].fields
        }
    else:
        columns = {
            f.name: "string" if f.kind == "time" else f.kind
            for f in CLINIC[file].fields
        }
        columns |= INTAKE_COLUMNS.get(file, {})
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


class Extracts:
    """Reader for a folder of extracts. ``extracts[name]`` returns a model table's raw, unvalidated rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files: dict[str, DataFrame] = {}

    def _file(self, file: str) -> DataFrame:
        if file not in self._files:
            self._files[file] = self.spark.read.schema(file_schema(file)).parquet(
                f"{self.folder}/{file}.parquet"
            )
        return self._files[file]

    def __contains__(self, table: str) -> bool:
        return Folder(self.spark, self.folder).has(
            f"{PAIR_ROWS if table in PAIR_TABLES else table}.parquet"
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table in PAIR_TABLES:
            return (
                self._file(PAIR_ROWS)
                .filter(col("table_name") == table)
                .select(CLINIC[table].columns)
            )
        return self._file(table)

    def keyed(self, table: str) -> DataFrame:
        """Return the rows whose id is non-null and unique."""
        return filter_unique_ids(self[table], CLINIC[table].id_column)

    def keyed_ids(self, table: str) -> DataFrame:
        """Return the ids of the :meth:`keyed` rows, computed without a join."""
        return (
            self[table]
            .groupBy(CLINIC[table].id_column)
            .count()
            .dropna()
            .filter(col("count") == 1)
            .drop("count")
        )

    def ids(self, table: str) -> DataFrame:
        """Return a table's distinct non-null ids, including those of invalid rows."""
        return distinct_ids(self[table], CLINIC[table].id_column)

    def parent_ids(self, table: str) -> dict[str, DataFrame]:
        """Return the :meth:`ids` of each parent table that this table references."""
        return {parent: self.ids(parent) for parent in CLINIC[table].parents}

    def links(self, table: str) -> DataFrame:
        """Return the distinct rows of a two-column table, excluding rows with nulls."""
        return self[table].dropna().distinct()

    def attendances(self, visits_df: DataFrame) -> DataFrame:
        """Join visits with unique ids to their distinct doctors, with the visit id as ``medic_record_id``."""
        return lookup(
            self.links("medic_doctors"),
            visits_df,
            {"medical_record_id": col("medic_record_id")},
            "inner",
        )

    def payments_with_payer(self) -> DataFrame:
        """Return the :meth:`keyed` payments, with ``patient_id`` set where exactly one payer row matches."""
        return self.keyed("payment_methods").join(
            self.keyed("patient_payment"), "payment_id", "left"
        )

    def requests(self, tables: Sequence[str], ops: Sequence[str]) -> DataFrame:
        """Return the deduplicated change requests for the given tables and operations."""
        predicate = col("table_name").isin(*tables) & col("op").isin(*ops)
        # change_id alone identifies a request. Including the other two columns allows predicate pushdown on them.
        return (
            self._file(CHANGE_REQUESTS)
            .filter(predicate)
            .dropDuplicates(["change_id", "table_name", "op"])
        )

    def stream(self, file: str, batch_bytes: int) -> DataFrame:
        """Read an extract as a stream, from either a single file or a same-named folder of incoming files."""
        reader = self.spark.readStream.schema(file_schema(file)).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{file}.parquet}}")
