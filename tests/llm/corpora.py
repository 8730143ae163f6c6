"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.results import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "score",
    "spans",
    "kept",
    "count",
    "size",
    "label",
    "ids",
    "failures",
    "numbers",
)

Row = tuple[int | None, str | None]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("untouched")))


def read_sample_rows(
    sf_dir: str, table: str = "documents", columns: Iterable[str] = ("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{sf_dir}/{table}.parquet", columns=list(columns))
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words containing only letters."""
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return [
        "w" + str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.randrange(10**9)}"
    return edited_words


def edge_case_rows() -> list[Row]:
    """Return edge cases: nulls, blanks, duplicate rows and ids, special characters, and long texts with or without spaces."""
    rng = random.Random(0)
    duplicate_text = " ".join(random_words(rng, 60))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (None, None),
        (None, duplicate_text),
        (None, " ".join(random_words(rng, 60))),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, " ".join(random_words(rng, 60))),
        (-9005, "﻿Éa éA İ ΣΑΣ. 😀 漢字 x y\x00z\x85\x1c ▁"),
        (9006, "\n".join(" ".join(random_words(rng, 3000)) for _ in range(10))),
        (9007, "ab" * 20_000),
    ]
