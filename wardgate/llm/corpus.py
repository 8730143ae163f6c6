"""Shared operator utilities: document keys and text column expressions."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from wardgate.session import default_while
from wardgate.sources.scratch import materialize

# In Java regexes, whitespace is U+0020 and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
KEY_TYPE = "struct<doc: bigint, variant: bigint>"

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def file_fingerprint(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's source files. Return None if it has no rows."""
    files = table.select(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).distinct()
    return files.agg(bit_xor(xxhash64("*"))).first()[0]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return default_while(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialise_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and immediately delete its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def valid_utf8_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def document_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return struct(
        doc_id.alias("doc"), xxhash64(coalesce("text", lit(""))).alias("variant")
    ).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``key`` and ``text``."""
    return docs.select("doc_id", document_key(), valid_utf8_text())


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Extract all non-overlapping regex matches from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array_repeat(lit(0), 0)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each (start, end, replacement) span in the text. Overlapping spans merge and use the first replacement."""

    def replace_spans(
        code_points: Column, sorted_spans: Column, ends: Column
    ) -> Column:
        # Fixed-width UTF-32 makes slicing O(slice length). The prepended space preserves a leading U+FEFF (BOM).
        def slice_text(start: Column, end: Column) -> Column:
            encoded = concat(
                encode(lit(" "), "UTF-32"),
                substring(code_points, 4 * start + 1, 4 * (end - start)),
            )
            return substr(decode(encoded, "UTF-32"), lit(2))

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            substr(text, array_max(ends) + 1),
        )

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            -span["end"],
            span["replacement"].alias("replacement"),
        )

    inputs = struct(
        encode(text, "UTF-32").alias("code_points"),
        sort_array(transform(spans, sort_key)).alias("ordered"),
        sort_array(spans["end"]).alias("ends"),
    )
    masked_text = let(
        inputs,
        lambda bound: replace_spans(
            bound["code_points"], bound["ordered"], bound["ends"]
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)
