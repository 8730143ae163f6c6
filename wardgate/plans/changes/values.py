"""Type conversion and defaults for the raw string values in write requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    when,
)

from wardgate.functions.convert import convert
from wardgate.functions.flags import all_of, names_where
from wardgate.model.clinic import (
    CLINIC,
    REFERENCE_TIME,
    FEED_TABLES,
    ONE_ROLE,
    STAFF_ROLES,
)
from wardgate.operators.frames import literal_table
from wardgate.operators.requests import names_column, parse_requests
from wardgate.sources.extracts import Extracts

# Maps each output column to the declared data types it holds.
VALUE_COLUMNS = {
    "integer_value": ("bigint", "int"),
    "flag_value": ("boolean",),
    "amount_value": ("decimal(10,2)",),
    "date_value": ("date",),
    "time_micros": ("time",),
}


def apply_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill omitted roles in staff inserts with their declared defaults, preserving explicit nulls."""
    requests = Extracts(spark, input_dir).requests(["staff"], ["insert"])
    return parse_requests(requests, CLINIC["staff"], with_defaults=True).select(
        "change_id",
        "staff_id",
        *STAFF_ROLES,
        names_where({role: ~names_column(role) for role in STAFF_ROLES}).alias(
            "defaulted"
        ),
        coalesce(ONE_ROLE.outcome(REFERENCE_TIME), lit(True)).alias(
            "passes_role_check"
        ),
    )


def _convert_cells(
    spark: SparkSession, input_dir: str, *value_columns: str
) -> DataFrame:
    """Convert insert and update cells whose data type maps to one of ``value_columns``, returning one row per cell."""
    data_types = [
        data_type for name in value_columns for data_type in VALUE_COLUMNS[name]
    ]
    column_types = literal_table(
        spark,
        "table_name string, column_name string, kind string",
        [
            (name, f.name, f.kind)
            for name in FEED_TABLES
            for f in CLINIC[name].value_fields
            if f.kind in data_types
        ],
    )

    def build_value_column(name: str) -> Column:
        conversions = (
            when(col("kind") == data_type, convert(col("cell.raw"), data_type))
            for data_type in VALUE_COLUMNS[name]
        )
        return coalesce(*conversions).alias(name)

    return (
        Extracts(spark, input_dir)
        .requests(FEED_TABLES, ["insert", "update"])
        .select("change_id", "table_name", posexplode("cells").alias("index", "cell"))
        .withColumns(
            {"cell_position": col("index") + 1, "column_name": lower("cell.col")}
        )
        .join(broadcast(column_types), ["table_name", "column_name"])
        .select(
            "change_id",
            "cell_position",
            "table_name",
            "column_name",
            "cell.raw",
            *map(build_value_column, value_columns),
        )
        .withColumn("failed", isnotnull("raw") & all_of(map(isnull, value_columns)))
    )


def conform_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw values as integers, booleans, decimals, dates and times, flagging failures instead of raising."""
    return _convert_cells(spark, input_dir, *VALUE_COLUMNS)


def conform_integer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw integers, flagging malformed input and 32-bit or 64-bit overflow."""
    return _convert_cells(spark, input_dir, "integer_value")


def conform_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw booleans, accepting 'true', 'false' or a number."""
    return _convert_cells(spark, input_dir, "flag_value")


def conform_decimal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw amounts to two decimal places, flagging malformed input and overflow."""
    return _convert_cells(spark, input_dir, "amount_value")


def conform_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw dates, flagging unsupported formats and invalid calendar dates."""
    return _convert_cells(spark, input_dir, "date_value")


def conform_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw times of day into microseconds since midnight, flagging invalid values."""
    return _convert_cells(spark, input_dir, "time_micros")
