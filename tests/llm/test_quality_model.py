import numpy as np
import pytest
from pyspark.sql.functions import avg

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    read_sample_rows,
    split_words,
)
from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.llm import jobs
from wardgate.llm.quality_model import NUM_FEATURES, fit_quality_model, score_quality


def ids(spark, doc_ids):
    return create_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_prior_and_classes_from_positive_labels_only(spark, prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < prior
    is_trusted = is_positive & (rng.random(6000) < 0.3)
    feature_matrix = rng.normal(0.2, 0.05, (6000, NUM_FEATURES))
    feature_matrix[~is_positive, :2] += 0.25
    feature_matrix[:, -1] = 1
    features_df = create_df(
        spark,
        "doc_id bigint, features binary",
        enumerate(map(bytes, feature_matrix.astype("<f2"))),
    )
    model = fit_quality_model(
        features_df, ids(spark, np.flatnonzero(is_trusted).tolist())
    )
    logits = feature_matrix @ model.weights
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((logits > 0) == is_positive) > 0.98

    # Overfitting would push the unbiased estimate of the negative-class loss below zero.
    negative_class_loss = np.logaddexp(0, logits)
    assert (
        negative_class_loss.mean()
        - model.prior * negative_class_loss[is_trusted].mean()
        > -1e-3
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, data_dir, scale):
    sf_dir = str(data_dir / scale)
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out_df = (
        jobs.quality_scores(spark, sf_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.05


def test_learns_vocabulary_of_trusted_documents(spark, sample_clinic):
    docs = spark.read.parquet(f"{sample_clinic}/documents.parquet")
    scored_df = score_quality(docs, docs.filter("lang = 'en' AND doc_id % 3 = 0")).join(
        docs, "doc_id"
    )
    assert (
        scored_df.filter("(score >= 0.5) = (lang = 'en')").count() > 0.93 * docs.count()
    )


def test_scores_edge_case_rows(spark, sample_clinic):
    rows = read_sample_rows(sample_clinic)[:200] + edge_case_rows()
    trusted_ids = [
        doc_id
        for doc_id, is_positive in read_sample_rows(
            sample_clinic, "labels", ["doc_id", "quality"]
        )
        if is_positive
    ]
    scored_rows = collect_rows(
        score_quality(
            create_documents_df(spark, rows),
            ids(spark, [*trusted_ids, *trusted_ids, None, 9001]),
        )
    )
    blank_flags = [(doc_id, not split_words(text)) for doc_id, text in rows]
    assert_rows_equal(
        ((doc_id, score == 0) for doc_id, score in scored_rows), blank_flags
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)


def test_no_or_all_documents_trusted(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    assert_rows_equal(score_quality(docs, ids(spark, [])), [(1, 0.5), (2, 0.0)])
    assert dict(collect_rows(score_quality(docs, ids(spark, [1, 2]))))[1] > 0.9
    assert score_quality(create_documents_df(spark, []), ids(spark, [1])).isEmpty()
