"""String helpers that follow the model's comparison and length rules: case and trailing spaces are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    when,
)


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and trim trailing spaces. No other normalisation is applied."""
    return lower(rtrim(text))


def text_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is blank (null, empty or all spaces)."""
    return isnotnull(text) & (rtrim(text) != "")


def normalise_or_null(text: Column | str) -> Column:
    """Return the normalised text, or null if it is blank."""
    return when(has_text(text), normalise_text(text))


def tokenise(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def unigrams_and_bigrams(text: Column | str) -> Column:
    """Return the distinct unigrams and bigrams. A bigram is two tokens separated by a single space."""
    word_char = r"[\p{L}\p{M}\p{N}]"
    # Use a zero-width lookahead so that bigrams can overlap.
    bigrams = regexp_extract_all(
        lower(text), lit(f"(?<!{word_char})(?=({word_char}++ {word_char}++))"), 1
    )
    return array_union(tokenise(text), bigrams)
