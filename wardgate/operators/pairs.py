"""Find pairs of rows without an all-pairs comparison within each group. No qualifying pair is missed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    isnotnull,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wardgate.operators.frames import repartition_by_hash
from wardgate.operators.lookup import lookup, flag_matches
from wardgate.sources.scratch import materialize

# Up to this many distinct strings per block, comparing all pairs is cheaper than computing signatures.
MAX_ALL_PAIRS_BLOCK_SIZE = 32

# Strings up to this length are indexed by their deletion variants, whose number grows polynomially with length.
MAX_DELETION_TEXT_LENGTH = 32

# Target number of group members per tile. Each pair of tiles is expanded by one task.
TILE_SIZE = 500


def _deletion_variants(text: Column, max_edits: int) -> Column:
    """Return the hash of every string obtained by deleting up to ``max_edits`` code points."""

    def delete_one_char(word: Column) -> Column:
        # The position past the end deletes nothing, which keeps the word itself.
        positions = sequence(lit(1), F.length(word) + 1)
        return transform(
            positions, lambda position: overlay(word, lit(""), position, lit(1))
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return transform(variants, lambda variant: xxhash64(variant))


def _segments(text: Column, max_edits: int) -> Column:
    """Hash the substrings that could match a segment of a string up to ``max_edits`` code points longer.

    When a string is split into max_edits + 1 segments, at least one is left unedited, shifted by no more
    positions than there are segments before it (Li et al., "PASS-JOIN", 2011).
    """
    segment_specs = [
        [extra_length, segment, shift]
        for extra_length in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]

    def hash_segment(spec: Column) -> Column:
        length = F.length(text) + spec[0]
        segment = spec[1]
        shift = spec[2]
        size = floor(length / (max_edits + 1)).cast("int")
        return xxhash64(length, segment, text.substr(segment * size + shift + 1, size))

    return transform(lit(segment_specs), hash_segment)


def _signatures(text: Column, max_edits: int) -> Column:
    """Return signature hashes. Any two strings within edit distance ``max_edits`` share at least one."""
    length = F.length(text)
    empty = array().cast("array<bigint>")
    deletions = when(
        length <= MAX_DELETION_TEXT_LENGTH + max_edits,
        _deletion_variants(text, max_edits),
    ).otherwise(empty)
    segments = when(
        length > MAX_DELETION_TEXT_LENGTH, _segments(text, max_edits)
    ).otherwise(empty)
    return array_union(deletions, segments)


def find_fuzzy_pairs(
    df: DataFrame, block: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Find the pairs of distinct strings in each block that are within Levenshtein distance ``max_edits``.

    Returns the blocking columns, ``text_a`` < ``text_b``, and their distance in ``edits``. In all but tiny
    blocks, strings are compared only if they share a signature, so even a block with a third of all rows
    avoids an all-pairs comparison and is spread across tasks.
    """
    distinct_texts = df.select(*block, text).dropna().distinct()
    block_sizes = (
        distinct_texts.groupBy(*block)
        .agg(count("*").alias("_spellings"))
        .filter("_spellings > 1")
    )
    is_large = col("_spellings") > MAX_ALL_PAIRS_BLOCK_SIZE
    signatures = when(is_large, _signatures(col(text), max_edits)).otherwise(
        array(lit(0))
    )
    signature_index = materialize(
        repartition_by_hash(
            lookup(distinct_texts, block_sizes, block, "inner"), *block, text
        ).select(*block, text, explode(signatures).alias("_signature"))
    )
    left, right = (
        signature_index.withColumnRenamed(text, name) for name in ("text_a", "text_b")
    )
    return (
        left.join(right, [*block, "_signature"])
        .filter(col("text_a") < col("text_b"))
        .select(
            *block,
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("edits"),
        )
        .filter(col("edits") > 0)
        .distinct()
    )


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of groups (``group_a``, ``group_b``) into pairs of their members (``a``, ``b``).

    ``members`` has the columns ``group`` and ``member``. A group paired with itself yields each pair of
    distinct members once. Use this when the output needs every pair: large groups are split into
    tiles, so that their pairs are written by many tasks.
    """
    large_groups = (
        members.groupBy("group")
        .agg(ceil(count("*") / TILE_SIZE).alias("_tiles"))
        .filter("_tiles > 1")
    )
    tile_count = coalesce("_tiles", lit(1))
    tiles = (
        lookup(members, large_groups, "group")
        .groupBy("group", pmod(xxhash64("member"), tile_count).alias("_tile"))
        .agg(collect_list("member").alias("_members"))
    )
    pairs = group_pairs
    for side in "ab":
        pairs = lookup(pairs, large_groups, {"group": col(f"group_{side}")})
        pairs = pairs.withColumn(
            f"_tile_{side}", explode(sequence(lit(0), tile_count - 1))
        ).drop("_tiles")
    for side in "ab":
        on = {"group": col(f"group_{side}"), "_tile": col(f"_tile_{side}")}
        pairs = lookup(pairs, tiles.withColumnRenamed("_members", side), on, "inner")
    return (
        repartition_by_hash(pairs, "group_a", "group_b", "_tile_a", "_tile_b")
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter((col("group_a") != col("group_b")) | (col("a") < col("b")))
        .drop("_tile_a", "_tile_b")
    )


def find_cooccurring_pairs(
    memberships: DataFrame, group: str, member: str
) -> DataFrame:
    """Find the member pairs (``a`` < ``b``) that co-occur in at least two groups, with the count in ``shared``.

    ``memberships`` must be distinct and free of nulls. Each member's largest group is excluded from
    candidate generation: of two shared groups only the larger can be either member's largest, so the pair
    is still found through the other. A group that contains nearly all members therefore generates no
    candidates, and is only checked for the pairs found elsewhere.
    """
    group_sizes = (
        memberships.groupBy(group).agg(count("*").alias("_size")).filter("_size > 1")
    )
    with_sizes = materialize(lookup(memberships, group_sizes, group, "inner"))
    largest_groups = with_sizes.groupBy(member).agg(
        F.max(struct("_size", group)).alias("_largest")
    )
    pruned = lookup(with_sizes, largest_groups, member, "inner").filter(
        col(group) != col("_largest")[group]
    )
    # Members that share two large groups produce many valid pairs. Salting by tile spreads that work across tasks.
    tile_count = ceil(col("_size") / TILE_SIZE)
    tiles = {
        "a": pmod(xxhash64(member), tile_count),
        "b": explode(sequence(lit(0), tile_count - 1)),
    }

    def build_join_side(side: str) -> DataFrame:
        tiled = pruned.select(group, member, "_largest", tiles[side]).toDF(
            group, side, f"_{side}", "_tile"
        )
        return repartition_by_hash(tiled, group, "_tile")

    # Of the two members' largest groups, only the smaller can contain both.
    candidates = (
        build_join_side("a")
        .join(build_join_side("b"), [group, "_tile"])
        .filter(col("a") < col("b"))
        .groupBy(
            "a",
            "b",
            least("_a", "_b")[group].alias("_left_out"),
            when(col("_a") < col("_b"), col("b")).otherwise(col("a")).alias("_other"),
        )
        .agg(count("*").alias("shared"))
    )
    on = {group: col("_left_out"), member: col("_other")}
    return (
        flag_matches(candidates, with_sizes.select(group, member), on, "_also")
        .select(
            "a", "b", (col("shared") + isnotnull("_also").cast("int")).alias("shared")
        )
        .filter(col("shared") >= 2)
    )
