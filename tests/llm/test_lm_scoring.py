import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    read_sample_rows,
    split_words,
)
from tests.support.results import assert_rows_equal, collect_rows
from wardgate.llm import jobs
from wardgate.llm.lm_scoring import score_texts
from wardgate.llm.markov import HiddenMarkovModel

SEQUENCES = [[0, 1], [3], [2, 2, 0, 1, 3], [1, 0, 1, 2, 2], [3, 3, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])


def random_model():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def reference_unigram_scores(rows, is_training_doc):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, is_training_doc(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def test_forward_backward_matches_sum_over_all_paths():
    model = random_model()
    start_counts = np.zeros((1, 3))
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((4, 3))
    likelihoods = []
    for sequence in SEQUENCES:
        path_probabilities = {
            path: model.start[path[0]]
            * model.transitions[path[:-1], path[1:]].prod()
            * model.emissions[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            start_counts[0, path[0]] += probability / likelihoods[-1]
            np.add.at(
                transition_counts, (path[:-1], path[1:]), probability / likelihoods[-1]
            )
            np.add.at(emission_counts, (sequence, path), probability / likelihoods[-1])
    counts = np.zeros(model.size)
    model.add_expected_counts(counts, SYMBOLS, LENGTHS)
    assert counts == pytest.approx(
        np.vstack([start_counts, transition_counts, emission_counts]).ravel()
    )
    assert model.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        np.log10(likelihoods)
    )


def test_each_em_iteration_increases_likelihood():
    model = random_model()
    symbols = np.tile(SYMBOLS, 1000)
    lengths = np.tile(LENGTHS, 1000)
    log_likelihoods = []
    for _ in range(8):
        log_likelihoods.append(model.log10_likelihoods(symbols, lengths).sum())
        counts = np.zeros(model.size)
        model.add_expected_counts(counts, symbols, lengths)
        model = model.reestimated(counts, np.full(4, 0.5))
    assert all(before < after for before, after in pairwise(log_likelihoods))


def test_single_state_hmm_matches_unigram_model(cluster, sample_clinic):
    rows = read_sample_rows(sample_clinic)[:100] + edge_case_rows() + [(1, "E e </s>")]
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0
    )
    scored_df = score_texts(
        create_documents_df(cluster, rows),
        col("doc_id") % 3 != 0,
        states=1,
        iterations=1,
    )
    assert_rows_equal(scored_df, [(*row, row[-1]) for row in expected])


def test_empty_training_set(spark):
    assert score_texts(create_documents_df(spark, []), lit(True)).isEmpty()
    assert_rows_equal(
        score_texts(create_documents_df(spark, [(1, "a b")]), lit(False)),
        [(1, False, 3, 0, 0, 0.0, 0.0)],
    )


def test_held_out_perplexity_beats_unigram_baseline(spark, sample_clinic):
    scored_rows = collect_rows(jobs.text_likelihoods(spark, sample_clinic))
    expected = reference_unigram_scores(
        read_sample_rows(sample_clinic),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1,
    )
    assert_rows_equal(
        (row[:-1] for row in scored_rows),
        [(doc_id, not is_training, *rest) for doc_id, is_training, *rest in expected],
    )
    num_tokens, unigram_score, hmm_score = np.sum(
        [(row[2], *row[-2:]) for row in scored_rows if row[1]], axis=0
    )
    assert 10 ** (-hmm_score / num_tokens) < 0.7 * 10 ** (-unigram_score / num_tokens)
