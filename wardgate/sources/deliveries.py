"""Read delivered files and conform them to a table's declared schema.

Columns are matched by name, regardless of case and order, and missing columns get their defaults. A
malformed value or line never fails the read: the row is returned with ``stage`` and ``violations`` set.
Only column types are validated; no other rules are applied.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    lower,
    map_entries,
    min_by,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from wardgate.functions.cells import cell_names, cell_text
from wardgate.model import Table
from wardgate.operators.conform import (
    conform_to_schema,
    add_missing_columns,
    type_violations,
)
from wardgate.operators.frames import union_all
from wardgate.operators.requests import NAMED_COLUMNS, parse_requests
from wardgate.operators.validate import reject_rows

RAW_LINE = "raw_line"


class UnknownColumnError(ValueError):
    """Raised when input data has a column that is not in the table's schema."""


@dataclass(frozen=True)
class Delivery:
    """The rows read from a delivery, and the paths of any files that were rejected entirely."""

    rows: DataFrame
    refused_files: tuple[str, ...] = ()


def _cast_and_validate(df: DataFrame, table: Table) -> DataFrame:
    conformed_df = conform_to_schema(df, table)
    return reject_rows("type", conformed_df, type_violations(conformed_df, table))


def _with_defaults(schema: StructType, table: Table) -> StructType:
    """Add ``EXISTS_DEFAULT`` metadata to the schema so Spark fills in defaults for columns missing from a file."""
    defaults = {
        field.name: field.default for field in table.fields if field.default is not None
    }

    def add_default_metadata(column: StructField) -> StructField:
        if (default := defaults.get(column.name.lower())) is None:
            return column
        default_sql = f"CAST({default!r} AS {column.dataType.simpleString()})"
        return StructField(
            column.name, column.dataType, metadata={"EXISTS_DEFAULT": default_sql}
        )

    return StructType([add_default_metadata(column) for column in schema])


def read_columnar(
    spark: SparkSession,
    path: str,
    file_format: str,
    table: Table,
    ignored: Sequence[str] = (),
) -> Delivery:
    """Read Parquet or ORC files. Raises UnknownColumnError for undeclared columns not listed in ``ignored``."""
    merged_schema = (
        spark.read.format(file_format).option("mergeSchema", True).load(path).schema
    )
    df = (
        spark.read.format(file_format)
        .schema(_with_defaults(merged_schema, table))
        .load(path)
    )
    df = df.toDF(*(name.lower() for name in df.columns)).drop(*ignored)
    if unknown_columns := sorted(set(df.columns) - set(table.columns)):
        raise UnknownColumnError(
            f"{path} has columns that {table.name} does not: {unknown_columns}"
        )
    return Delivery(_cast_and_validate(df, table))


def _csv_headers(
    spark: SparkSession, path: str, table: Table
) -> list[tuple[str, str | None]]:
    """Return each file's path and its unquoted, lowercased header (None unless it lists only known columns).

    Headers are extracted on the executors. The driver collects one row per file, and it needs the file
    list to plan a scan anyway.
    """
    column_pattern = '"?(?:' + "|".join(map(re.escape, table.columns)) + ')"?'
    is_header_candidate = col("value").rlike(
        rf"(?i)\A{column_pattern}(?:,{column_pattern})*\r?\z"
    )
    headers_df = (
        spark.read.text(path, lineSep="\n")
        .filter(col("_metadata.file_block_start") == 0)
        .select(
            col("_metadata.file_path").alias("file"),
            when(is_header_candidate, lower(replace("value", lit('"')))).alias(
                "header"
            ),
            monotonically_increasing_id().alias("line"),
        )
        .groupBy("file", "header")
        .agg(F.min("line").alias("line"))
        .groupBy("file")
        .agg(min_by("header", "line"))
    )
    return sorted((unquote(file), header) for file, header in headers_df.collect())


def _read_csv_text(spark: SparkSession, files: Sequence[str], header: str) -> DataFrame:
    return spark.read.csv(
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files],
        schema=", ".join(
            f"{name} string" for name in [*header.strip().split(","), RAW_LINE]
        ),
        header=True,
        multiLine=True,
        escape='"',
        # Set explicitly: with auto-detection, the parser also normalizes line endings inside values.
        lineSep="\r\n" if header.endswith("\r") else "\n",
        # Spark reads both empty fields and nullValue as null. Use a sentinel that never occurs in the
        # data so that quoted empty strings are preserved.
        nullValue=uuid4().hex,
        columnNameOfCorruptRecord=RAW_LINE,
    )


def read_csv(spark: SparkSession, path: str, table: Table) -> Delivery:
    """Read RFC 4180 CSV files with a header. Empty fields are null; quoted empty fields are empty strings.

    Column order and line endings may vary between files. Files with unknown or duplicate column names
    are rejected, as are lines with the wrong number of fields. Values may contain line breaks, so files
    are not splittable and each is read by one task: prefer many smaller files to a single large one.
    """
    files_by_header: dict[str, list[str]] = {}
    rejected_files = []
    for file, header in _csv_headers(spark, path, table):
        if header and len(set(header.strip().split(","))) == header.count(",") + 1:
            files_by_header.setdefault(header, []).append(file)
        else:
            rejected_files.append(file)
    empty_df = spark.range(0).select(lit(None).cast("string").alias(RAW_LINE))
    raw_df = union_all(
        add_missing_columns(df, table).select(
            [col(name).cast("string") for name in [*table.columns, RAW_LINE]]
        )
        for df in [
            empty_df,
            *(
                _read_csv_text(spark, files, header)
                for header, files in files_by_header.items()
            ),
        ]
    )
    return Delivery(
        _cast_and_validate(
            reject_rows("cells", raw_df, {"cells": isnotnull(RAW_LINE)}), table
        ),
        tuple(rejected_files),
    )


def read_json_lines(
    spark: SparkSession, path: str, table: Table, envelope: Sequence[str] = ()
) -> Delivery:
    """Read JSON Lines files. Fields listed in ``envelope`` are passed through as strings.

    Lines that are not JSON objects, or have unknown or duplicate keys, are rejected at the 'cells' stage.
    Spark's JSON source would silently drop such keys, so each line is parsed into key-value entries.
    """
    entries = map_entries(from_json(RAW_LINE, "map<string,string>")).cast(
        "array<struct<col:string,raw:string>>"
    )
    lines_df = (
        spark.read.text(path)
        .toDF(RAW_LINE)
        .filter(col(RAW_LINE).rlike(r"\S"))
        .withColumn("members", coalesce(entries, array(lit(None))))
        .withColumn("names", cell_names(col("members")))
    )
    extracted_fields = {"row_key": table.id_column} | {name: name for name in envelope}
    first_positions = [
        array_position("names", name) for name in extracted_fields.values()
    ]
    requests_df = lines_df.select(
        *(
            cell_text(col("members"), col("names"), name).alias(column)
            for column, name in extracted_fields.items()
        ),
        F.filter("members", lambda _, index: ~(index + 1).isin(first_positions)).alias(
            "cells"
        ),
        RAW_LINE,
    )
    return Delivery(
        parse_requests(requests_df, table, with_defaults=True).drop(
            "row_key", "cells", NAMED_COLUMNS
        )
    )


def read_delivery(
    spark: SparkSession, path: str, file_format: str, table: Table
) -> Delivery:
    """Read files in 'csv', 'json', 'parquet' or 'orc' format."""
    if file_format == "csv":
        return read_csv(spark, path, table)
    if file_format == "json":
        return read_json_lines(spark, path, table)
    return read_columnar(spark, path, file_format, table)
