"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length 1 to 3, including word boundaries. Each text
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    sort_array,
    struct,
)

from wardgate.llm.batches import iter_chunks, map_texts
from wardgate.llm.corpus import valid_utf8_text
from wardgate.llm.hashing import run_starts, sorted_unique

PROFILE_SIZE = 400
UNDETERMINED = "und"

# Each n-gram is packed into one integer, 21 bits per code point. Non-letters are treated as spaces.
_BITS_PER_CHAR = 21
_SPACE = 0x20
_CHUNK_CHARS = 2**20


def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts."""
    chunk_results = []
    for start in range(0, len(text) + 1, _CHUNK_CHARS):
        end = start + _CHUNK_CHARS
        left_context = ("  " + text[max(start - 2, 0) : start].lower())[-2:]
        code_points = np.frombuffer(
            f"{left_context}{text[start:end].lower()}{' ' * (end > len(text))}".encode(
                "utf-32-le"
            ),
            "<u4",
        )
        is_letter = letter_table[code_points]
        unigrams = np.where(is_letter, code_points, _SPACE).astype(np.int64)
        bigrams = unigrams[1:-1] << _BITS_PER_CHAR | unigrams[2:]
        trigrams = unigrams[:-2] << 2 * _BITS_PER_CHAR | bigrams
        in_word_ngrams = [
            unigrams[2:][is_letter[2:]],
            bigrams[is_letter[1:-1] | is_letter[2:]],
            trigrams[is_letter[1:-1]],
        ]
        ngrams = np.sort(np.concatenate(in_word_ngrams))
        unique_idx = np.flatnonzero(run_starts(ngrams))
        chunk_results.append(
            (ngrams[unique_idx], np.diff(unique_idx, append=len(ngrams)))
        )
    if len(chunk_results) == 1:
        return chunk_results[0]
    ngrams, inverse_idx = np.unique(
        np.concatenate([ngrams for ngrams, _ in chunk_results]), return_inverse=True
    )
    return ngrams, np.bincount(
        inverse_idx, np.concatenate([counts for _, counts in chunk_results])
    ).astype(np.int64)


class LanguageProfiles:
    """Per-language profiles of up to ``size`` n-grams, ranked by descending frequency."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int) -> None:
        self.languages = sorted(ranked_ngrams)
        self.size = size
        # The int64 maximum is not a valid n-gram, so it serves as a sentinel that keeps searchsorted in bounds.
        self._grams = sorted_unique(
            np.array(
                [
                    2**63 - 1,
                    *(ngram for ngrams in ranked_ngrams.values() for ngram in ngrams),
                ]
            )
        )
        self._ranks = np.full(
            (len(self._grams), len(self.languages)), 2 * size, np.int32
        )
        for column, language in enumerate(self.languages):
            self._ranks[
                np.searchsorted(self._grams, ranked_ngrams[language]), column
            ] = np.arange(len(ranked_ngrams[language]))

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance and its score, 1 - distance / maximum possible distance."""
        if not ngrams.size or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self._grams, profile)
        rows[self._grams[rows] != profile] = -1
        distances = np.minimum(
            np.abs(self._ranks[rows] - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def fit_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Fit language profiles from the n-gram counts of all rows with ``text`` and ``lang``, including duplicates.

    Ties are broken by n-gram length, then by code points. A language whose texts contain no letters gets
    no profile.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = _letter_table()
        for chunk in iter_chunks(batches):
            texts_by_language = defaultdict(list)
            for row in chunk.to_pylist():
                texts_by_language[row["lang"]].append(row["text"])
            for language, texts in texts_by_language.items():
                ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    ranked_ngrams = (
        docs.select(col("lang").cast("string"), valid_utf8_text())
        .filter(isnotnull("lang"))
        .mapInArrow(count_partition_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("lang").orderBy(desc("count"), "gram")
            ),
        )
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
    )
    return LanguageProfiles(dict(ranked_ngrams.collect()), size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and a profile similarity ``score`` from 0 to 1.

    Predictions depend only on the full text, so null ids, duplicate rows and other columns have no effect.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if no profiles were
    fitted. Ties between languages are broken alphabetically.
    """
    letter_table = _letter_table()

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        predictions = [
            profiles.nearest(*_count_ngrams(text, letter_table))
            for text in texts.to_pylist()
        ]
        return [pa.array(column) for column in zip(*predictions, strict=True)]

    return map_texts(
        docs.select("doc_id", valid_utf8_text()),
        predict_batch,
        "lang_pred string, score double",
    )
