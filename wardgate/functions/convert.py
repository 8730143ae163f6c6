"""Strict casts from strings to the declared types.

Each cast returns null for invalid input instead of failing the job. Leading and trailing spaces are ignored.
The format is validated first because Spark's casts are more lenient: they accept '2024' as a date and
'yes' as a boolean.
"""

from pyspark.sql import Column
from pyspark.sql.functions import rpad, substring, trim, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer that fits ``sql_type``."""
    return when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast(sql_type))


def to_boolean(text: Column) -> Column:
    """Parse a boolean from 'true' or 'false' (case-insensitive) or from a number (true if non-zero)."""
    return when(
        _matches_pattern(text, f"(?i:true|false)|{NUMBER_PATTERN}"),
        text.rlike("[1-9tT]"),
    )


def to_decimal(text: Column, sql_type: str = "decimal(10,2)") -> Column:
    """Parse a decimal that fits ``sql_type`` after rounding to its scale, with ties rounded away from zero."""
    return when(_matches_pattern(text, NUMBER_PATTERN), text.try_cast(sql_type))


def to_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date in year 1 or later."""
    return when(_matches_pattern(text, ISO_DATE_PATTERN), text.try_cast("date"))


def to_time_micros(text: Column) -> Column:
    """Parse HH:mm[:ss[.fraction]] as microseconds since midnight, truncating extra fractional digits."""
    trimmed = trim(text)

    def parse_digits(position: int, length: int) -> Column:
        return rpad(substring(trimmed, position, length), length, "0").cast("bigint")

    seconds = parse_digits(1, 2) * 3600 + parse_digits(4, 2) * 60 + parse_digits(7, 2)
    return when(
        _matches_pattern(text, TIME_PATTERN), seconds * 1_000_000 + parse_digits(10, 6)
    )


def convert(text: Column, data_type: str) -> Column:
    """Cast a string to a declared type: string, int, bigint, boolean, decimal(p,s), date or time."""
    match data_type.partition("(")[0]:
        case "string":
            return text
        case "int" | "bigint":
            return to_integer(text, data_type)
        case "boolean":
            return to_boolean(text)
        case "decimal":
            return to_decimal(text, data_type)
        case "date":
            return to_date(text)
        case "time":
            return to_time_micros(text)
    raise ValueError(f"no conversion from text to {data_type}")


def fails_to_convert(text: Column, data_type: str) -> Column:
    """Return true if the string is non-null and cannot be cast to ``data_type``."""
    # The pattern alone validates a time, which avoids the parsing arithmetic on the largest table.
    is_invalid = (
        ~_matches_pattern(text, TIME_PATTERN)
        if data_type == "time"
        else convert(text, data_type).isNull()
    )
    return text.isNotNull() & is_invalid
