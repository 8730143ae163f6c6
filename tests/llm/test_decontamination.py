import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.llm import jobs
from wardgate.llm.decontamination import measure_contamination, drop_contaminated

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_contamination(rows, items, ngram_size=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), contaminated


@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_ngram_overlap_matches_reference(cluster, vocabulary):
    rng = random.Random(vocabulary)
    lengths = [*range(1 if vocabulary > 2 else 9, 16), 20, 40, 40, 200]
    passages = [random_words(rng, length, vocabulary) for length in lengths] + [
        ["again"] * 30
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[-2],
        (3, "Éa éA İ"),
        (None, edge_case_rows()[4][1]),
        (100, None),
        (101, "?!"),
        (102, "éa"),
    ]
    rows = edge_case_rows() + [(8000, "Again, " * 100), (8001, "again " * 12)]
    for doc_id in range(150):
        words = random_words(rng, rng.randrange(20), vocabulary)
        for passage in rng.sample(passages, 2):
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            words += passage[
                start : start + rng.choice([12, 13, 14, 50])
            ] + random_words(rng, rng.randrange(3), vocabulary)
        formatted_words = (
            rng.choice([word, word.upper()]) + rng.choice([" ", ",\n", "_"])
            for word in words
        )
        rows.append((doc_id, "".join(formatted_words)))
    assert_rows_equal(
        measure_contamination(
            create_documents_df(cluster, rows),
            create_df(cluster, BENCHMARK_SCHEMA, items),
        ),
        reference_contamination(rows, items),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(1)
    passage = random_words(rng, 13)
    rows = [
        (num_words, " ".join(passage + random_words(rng, num_words - 13)))
        for num_words in (13, 260, 261)
    ] + edge_case_rows()
    docs = create_documents_df(spark, rows + rows[:1])
    clean_df = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(passage))])
    )
    assert_rows_equal(
        clean_df, [row for row in collect_rows(docs) if row[0] not in (13, 260)]
    )


def test_empty_tables(spark):
    rows = [(1, "some words")]
    items = [(1, "some words")]
    assert_rows_equal(
        measure_contamination(
            create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, [])
        ),
        reference_contamination(rows, []),
    )
    assert measure_contamination(
        create_documents_df(spark, []), create_df(spark, BENCHMARK_SCHEMA, items)
    ).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_clinic):
    items = read_sample_rows(sample_clinic, "benchmark", ["item_id", "text"])
    expected = [
        (
            doc_id,
            num_words,
            len(matched_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, num_words, matched_positions, item_ids, contaminated in reference_contamination(
            read_sample_rows(sample_clinic), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.benchmark_overlap(spark, sample_clinic), expected)
