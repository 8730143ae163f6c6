from collections import Counter
from itertools import groupby

from pyspark.sql.functions import col, count, count_if

from tests.llm.corpora import create_documents_df, edge_case_rows, read_sample_rows
from tests.support.results import assert_rows_equal, create_df
from wardgate.llm import jobs
from wardgate.llm.language import identify_language, fit_profiles

LABELLED_SCHEMA = "lang string, text string"


def reference_profile(texts, profile_size):
    word_counts = Counter(
        "".join(chars)
        for text in texts
        for is_letter, chars in groupby((text or "").lower(), str.isalpha)
        if is_letter
    )
    ngram_counts = Counter()
    for word, occurrences in word_counts.items():
        for length in (1, 2, 3):
            for start in range(len(word) + 3 - length):
                ngram_counts[f" {word} "[start : start + length]] += occurrences
    del ngram_counts[" "]
    top_ngrams = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:profile_size]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def test_profile_distances_match_reference(spark, sample_clinic):
    profile_size = 60
    training_rows = read_sample_rows(sample_clinic, columns=["lang", "text"])[:80]
    training_rows += [(None, "zzz " * 999), ("xx", "123"), ("de", None)]
    texts_by_language = {
        language: [text for label, text in training_rows if label == language]
        for language in ("de", "en", "es", "fr")
    }
    profiles = {
        language: reference_profile(texts, profile_size)
        for language, texts in texts_by_language.items()
    }

    def predict_language(text):
        doc_profile = reference_profile([text], profile_size)
        if not doc_profile:
            return "und", 0.0
        distance, language = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else profile_size
                    for ngram, rank in doc_profile.items()
                ),
                language,
            )
            for language, ranks in profiles.items()
        )
        return language, 1 - distance / (profile_size * len(doc_profile))

    rows = read_sample_rows(sample_clinic)[80:140] + edge_case_rows()
    rows += [(1, "12 + 3²!"), (2, "the " * 262_143 + "einheit " * 300_000)]
    predictions_df = identify_language(
        create_documents_df(spark, rows),
        fit_profiles(create_df(spark, LABELLED_SCHEMA, training_rows), profile_size),
    )
    assert_rows_equal(
        predictions_df, [(doc_id, *predict_language(text)) for doc_id, text in rows]
    )


def test_ties_and_empty_tables(spark):
    identical_profiles = fit_profiles(
        create_df(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert_rows_equal(
        identify_language(
            create_documents_df(spark, [(1, "Same"), (2, "漢")]), identical_profiles
        ),
        [(1, "a", 1.0), (2, "a", 0.0)],
    )
    assert identify_language(
        create_documents_df(spark, []), identical_profiles
    ).isEmpty()
    empty_profiles = fit_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert_rows_equal(
        identify_language(create_documents_df(spark, [(1, "same")]), empty_profiles),
        [(1, "und", 0.0)],
    )


def test_held_out_accuracy(spark, sample_clinic):
    labels_df = spark.read.parquet(f"{sample_clinic}/documents.parquet")
    held_out_df = (
        jobs.document_languages(spark, sample_clinic)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    num_docs, num_correct = held_out_df.agg(
        count("*"), count_if(col("lang") == col("lang_pred"))
    ).first()
    assert num_docs > 200 and num_correct >= 0.98 * num_docs
