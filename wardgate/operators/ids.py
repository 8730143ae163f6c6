"""Find the few duplicate or unknown ids in a large table without shuffling the table.

Small inputs use a plain aggregation and join. For large ones the ids are packed into 64-bit bitmap
words, one bit per id. Partial aggregation then reduces sequential ids by up to 64:1 before the shuffle,
while sparse ids take no more rows than they would unpacked. The offending ids are materialized, so the
planner sees their actual size and uses a broadcast join whenever they are few.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from wardgate.operators.enrich import LookupTable, enrich
from wardgate.operators.lookup import lookup, materialize_for_join
from wardgate.operators.screen import BloomFilter
from wardgate.sources.scratch import materialize, reads_much, release

# An id with this many rows would skew its shuffle partition. Few ids can reach this threshold.
HOT_KEY_MIN_ROWS = 50_000

_WORD_BITS = 6
_MAX_BIT_INDEX = 2**_WORD_BITS - 1


def _word(id_column: str) -> Column:
    return shiftright(id_column, _WORD_BITS)


def _group_by_bitmap_word(ids: DataFrame) -> GroupedData:
    """Group the non-null ids by bitmap word index (``_word``), with each id's bit mask in ``_bit``."""
    [id_column] = ids.columns
    bit_index = col(id_column).bitwiseAND(_MAX_BIT_INDEX).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return (
        ids.filter(isnotnull(id_column))
        .withColumn("_bit", bit_mask)
        .groupBy(_word(id_column).alias("_word"))
    )


def _unpack_bitmap(words: DataFrame, bits: Column, id_column: str) -> DataFrame:
    return (
        words.filter(bits != 0)
        .withColumn("_place", explode(sequence(lit(0), lit(_MAX_BIT_INDEX))))
        .filter(getbit(bits, "_place") == 1)
        .select((shiftleft("_word", _WORD_BITS) + col("_place")).alias(id_column))
    )


def _count_duplicates(values: DataFrame) -> DataFrame:
    return (
        values.groupBy(values.columns)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
    )


def _find_duplicate_ids(ids: DataFrame) -> DataFrame:
    """Return the duplicate ids with their row counts in ``_rows``.

    An id with an even, non-zero count is a duplicate. If one extra row for each such id accounts for
    all rows of a bitmap word, the word has no other duplicates. Only the remaining words, in which
    some id occurs three times or more, need an exact count per id.
    """
    seen_bits = bit_or("_bit")
    words = materialize(
        _group_by_bitmap_word(ids)
        .agg(
            seen_bits.bitwiseXOR(bit_xor("_bit")).alias("_even"),
            (count("*") - bit_count(seen_bits)).alias("_extra"),
        )
        .filter(col("_extra") > 0)
    )
    is_resolved = col("_extra") == bit_count("_even")
    unresolved = words.filter(~is_resolved).select("_word")
    word = _word(*ids.columns)
    recounted = lookup(
        _count_duplicates(BloomFilter(unresolved).suspects(ids, word)),
        unresolved,
        {"_word": word},
        "semi",
    )
    seen_twice = _unpack_bitmap(
        words.filter(is_resolved), col("_even"), *ids.columns
    ).withColumn("_rows", lit(2))
    duplicates = materialize(seen_twice.union(recounted))
    release(words)
    return duplicates


def should_use_bitmap(values: DataFrame) -> bool:
    """Return whether ``values`` is a single bigint column from a large table."""
    return [sql_type for _, sql_type in values.dtypes] == ["bigint"] and reads_much(
        values
    )


def repeated(values: DataFrame, nulls_collide: bool = False) -> DataFrame:
    """Return each duplicated row once, for any schema. Rows containing a null count only if ``nulls_collide``."""
    values = values if nulls_collide else values.dropna()
    if not nulls_collide and should_use_bitmap(values):
        return _find_duplicate_ids(values).drop("_rows")
    return materialize_for_join(_count_duplicates(values).drop("_rows"), values)


def filter_unique_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the rows with a unique, non-null id. All rows sharing an id are dropped, even exact duplicates."""
    df = df.filter(isnotnull(id_column))
    ids = df.select(id_column)
    if not should_use_bitmap(ids):
        return lookup(df, repeated(ids), id_column, "anti")
    duplicates = _find_duplicate_ids(ids)
    if reads_much(duplicates):
        # The anti join will need a shuffle, so drop the hot keys at the scan first to avoid skew.
        df = lookup(
            df,
            materialize(duplicates.filter(col("_rows") >= HOT_KEY_MIN_ROWS)),
            id_column,
            "anti",
        )
    return lookup(df, duplicates, id_column, "anti")


def unknown_id_lookup(
    asked: DataFrame, known: DataFrame, flag: str
) -> tuple[LookupTable, Column]:
    """Return a lookup table that adds the column ``flag``, and a condition on it: true for unknown ids, else null.

    ``asked`` holds the integer id column to check. An id is unknown if it is non-null and missing from
    ``known``, which must be distinct.
    """
    [id_column] = asked.columns
    known = known.toDF(id_column)
    on = {id_column: col(id_column)}
    if asked.isStreaming or not reads_much(known):
        return LookupTable(known.withColumn(flag, lit(True)), on), when(
            isnotnull(id_column) & isnull(flag), True
        )
    input_words = _group_by_bitmap_word(asked).agg(bit_or("_bit").alias("_wanted"))
    words = input_words.join(
        _group_by_bitmap_word(known).agg(bit_or("_bit").alias("_known")),
        "_word",
        "left",
    )
    missing_bits = col("_wanted").bitwiseAND(bitwise_not(coalesce("_known", lit(0))))
    unknown_ids = materialize(
        _unpack_bitmap(words, missing_bits, id_column).to(asked.schema.toNullable())
    )
    return LookupTable(unknown_ids.withColumn(flag, lit(True)), on, sparse=True), col(
        flag
    )


def flag_unknown_ids(
    df: DataFrame, asked: DataFrame, known: DataFrame, flag: str
) -> DataFrame:
    """Add the column ``flag``: true where the row's id (the column in ``asked``) is unknown, else null."""
    lookup_table, is_unknown = unknown_id_lookup(asked, known, flag)
    return enrich(df, lookup_table).withColumn(flag, is_unknown)
