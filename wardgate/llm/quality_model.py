"""A quality classifier trained on trusted and unlabelled documents, without negative examples (PU learning).

A logistic model minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). That risk requires the positive class prior, which is estimated as in
Garg et al., "Mixture Proportion Estimation and PU Learning" (2021). Text shape features separate prose from
spam, markup and repetition with very few examples. The remaining features are hashed word frequencies, each
used only if the trusted documents differ significantly from the corpus on it.

Texts are scanned once. Each training iteration aggregates a gradient and a Hessian over all feature rows.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardgate.llm.batches import map_texts, aggregate_vector, to_utf8_bytes
from wardgate.llm.corpus import materialise_and_cleanup, valid_utf8_text
from wardgate.llm.hashing import parent_indices, run_starts, shingle_sets, word_hashes
from wardgate.operators.lookup import flag_matches
from wardgate.sources.scratch import release

# Character classes that are rare in prose. The fraction of a text's bytes in each class is a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "exclamations": "!",
    "markup": "|<>[]{}=_\\",
    "symbols": "#*$%&@^~+",
    "not_prose": "!|<>[]{}=_\\#*$%&@^~+",
}
SHAPE_FEATURES = (
    *CHARACTER_CLASSES,
    "stuttered_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)
WORD_BUCKETS = 128
# Shape features, word frequencies and an intercept, stored as half-precision floats.
NUM_FEATURES = len(SHAPE_FEATURES) + WORD_BUCKETS + 1

# Number of standard errors by which the trusted documents must differ for a word frequency to be used.
_SIGNIFICANCE = 5
_SCORE_BINS = 1000
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def _compute_features(texts: pa.Array) -> list[pa.Array]:
    """Compute feature vectors, square-rooting each ratio to stabilise variance. Texts without words yield null."""
    encoded_texts = to_utf8_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
            for encoded in encoded_texts
        ]
    )
    byte_lengths = np.maximum(byte_counts.sum(axis=1), 1)
    ratios = [
        byte_counts[:, list(chars.encode())].sum(axis=1) / byte_lengths
        for chars in CHARACTER_CLASSES.values()
    ]

    hashes, word_counts = word_hashes(encoded_texts)
    text_indices = parent_indices(word_counts)
    adjacent_repeats = np.bincount(
        text_indices[~run_starts(hashes) & ~run_starts(text_indices)],
        minlength=len(word_counts),
    )
    ratios.append(adjacent_repeats / np.maximum(word_counts, 1))
    for width in (2, 4):
        distinct_counts = np.array(
            [len(shingles) for shingles in shingle_sets(hashes, word_counts, width)]
        )
        ratios.append(1 - distinct_counts / np.maximum(word_counts - width + 1, 1))
    lines_per_text = (encoded.split(b"\n") for encoded in encoded_texts)
    ratios.append(
        np.array(
            [
                sum(map(len, lines)) - sum(map(len, set(lines)))
                for lines in lines_per_text
            ]
        )
        / byte_lengths
    )
    flat_indices = text_indices * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(word_counts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    ratios.append(bucket_counts / np.maximum(word_counts, 1)[:, None])

    matrix = np.sqrt(np.column_stack([*ratios, np.ones(len(word_counts))])).astype(
        "<f2"
    )
    return [pa.array([row.tobytes() for row in matrix], mask=word_counts == 0)]


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``features`` for each input row. Features are null for null or blank text."""
    return materialise_and_cleanup(
        map_texts(
            docs.select("doc_id", valid_utf8_text()),
            _compute_features,
            "features binary",
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Decode the non-null feature vectors into a matrix with one row per vector."""
    return (
        np.frombuffer(b"".join(features.drop_null().to_pylist()), "<f2")
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )


def _iter_samples(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the feature matrix of the trusted rows, then that of the unlabelled sample (all rows)."""
    matrix = _to_feature_matrix(batch["features"])
    yield matrix[batch["trusted"].is_valid().to_numpy(zero_copy_only=False)]
    yield matrix


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_moments(rows: DataFrame) -> np.ndarray:
    """Compute each sample's Gram matrix. The intercept entries hold the row count and the feature sums."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += np.concatenate(
            [(sample.T @ sample).ravel() for sample in _iter_samples(batch)]
        )

    return aggregate_vector(rows, 2 * NUM_FEATURES**2, accumulate).reshape(
        2, NUM_FEATURES, NUM_FEATURES
    )


def _estimate_prior(rows: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior from the ratio of the samples' upper score tails, where nearly all rows are positive."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for counts, sample in zip(
            acc.reshape(2, -1), _iter_samples(batch), strict=True
        ):
            counts += np.histogram(_sigmoid(sample @ weights), _SCORE_BINS, (0, 1))[0]

    tail_counts = (
        aggregate_vector(rows, 2 * _SCORE_BINS, accumulate)
        .reshape(2, -1)[:, ::-1]
        .cumsum(axis=1)
    )
    sample_sizes = tail_counts[:, -1]
    trusted_tail, unlabelled_tail = (tail_counts / sample_sizes[:, None])[
        :, tail_counts[0] > 0
    ]
    # Add the widths of both samples' 95% confidence bands so that a few top-scoring rows cannot dominate.
    uncertainty = 2 * np.sqrt(math.log(2 / 0.05) / (2 * sample_sizes)).sum()
    best_bin = np.argmin((unlabelled_tail + uncertainty) / trusted_tail)
    return float(min(unlabelled_tail[best_bin] / trusted_tail[best_bin], 1))


@dataclass(frozen=True)
class _Risk:
    """The non-negative risk: the maximum of two convex functions, the positive-class loss and the unbiased risk.

    Holds the values, gradients and Hessians of both at one point, including the regularisation penalty.
    """

    values: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Find the step that minimises the maximum of both quadratic approximations by bisecting on their mixture."""
        low, high = 0.0, 1.0
        for _ in range(40):
            mixture = np.array([1 - (low + high) / 2, (low + high) / 2])
            step = -np.linalg.solve(
                np.tensordot(mixture, self.hessians, 1), mixture @ self.gradients
            )
            positive_risk, unbiased_risk = (
                self.values + self.gradients @ step + self.hessians @ step @ step / 2
            )
            low, high = (
                (mixture[1], high)
                if unbiased_risk > positive_risk
                else (low, mixture[1])
            )
        return step


def _compute_risk(
    rows: DataFrame,
    prior: float,
    moments: np.ndarray,
    penalty: np.ndarray,
    weights: np.ndarray,
) -> _Risk:
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for sums, sample in zip(acc.reshape(2, -1), _iter_samples(batch), strict=True):
            logits = sample @ weights
            score = _sigmoid(logits)
            hessian = (sample.T * score * (1 - score)) @ sample
            sums += np.concatenate(
                [[np.logaddexp(0, logits).sum()], score @ sample, hessian.ravel()]
            )

    # The positive-label loss equals the negative-label loss minus the logit, so the same sums cover both.
    sample_sizes = moments[:, -1, -1]
    means = (
        aggregate_vector(
            rows, 2 * (1 + NUM_FEATURES + NUM_FEATURES**2), accumulate
        ).reshape(2, -1)
        * ([prior, 1] / sample_sizes)[:, None]
    )
    weighted_positive_mean = prior * moments[0, -1] / sample_sizes[0]
    return _Risk(
        means[:, 0]
        - weighted_positive_mean @ weights
        + weights @ penalty @ weights / 2,
        means[:, 1 : 1 + NUM_FEATURES] - weighted_positive_mean + penalty @ weights,
        means[:, 1 + NUM_FEATURES :].reshape(2, NUM_FEATURES, NUM_FEATURES) + penalty,
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: one weight per feature and the estimated fraction of good documents."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text is good quality. A text without words scores 0."""

        @arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            scores = np.zeros(len(batch))
            scores[batch.is_valid().to_numpy(zero_copy_only=False)] = _sigmoid(
                _to_feature_matrix(batch) @ self.weights
            )
            return pa.array(scores)

        return probability(features)


def _minimise(
    risk_fn: Callable[[np.ndarray], _Risk], weights: np.ndarray
) -> np.ndarray:
    risk = risk_fn(weights)
    step = risk.newton_step()
    for _ in range(_MAX_ITERATIONS):
        trial_risk = risk_fn(weights + step)
        improvement = risk.values.max() - trial_risk.values.max()
        if improvement > 0:
            weights = weights + step
            risk = trial_risk
            step = trial_risk.newton_step()
        else:
            step = step / 2
        if abs(improvement) < _TOLERANCE:
            break
    return weights


def fit_quality_model(
    features: DataFrame, trusted: DataFrame, ridge: float = 0.003
) -> QualityModel:
    """Fit a model to the output of :func:`text_features`, using rows whose ``doc_id`` is in ``trusted`` as positives.

    The trusted documents should be a random sample of the good ones. Null, duplicate or unmatched trusted
    ids have no effect, duplicate feature rows each count, and rows with null features are dropped.
    If no row is trusted, every text with words scores 0.5.
    """
    flagged = flag_matches(
        features.dropna(subset="features"),
        trusted.select("doc_id").distinct(),
        "doc_id",
        "trusted",
    )
    rows = materialise_and_cleanup(flagged.select("features", "trusted"))
    moments = _compute_moments(rows)
    if not moments[0, -1, -1]:
        return QualityModel((0.0,) * NUM_FEATURES, 0.5)

    trusted_mean, mean = moments[:, -1] / moments[:, -1, -1:]
    variances = np.maximum(np.diag(moments[1]) / moments[1, -1, -1] - mean**2, 0)
    insignificant = (trusted_mean - mean) ** 2 * moments[
        0, -1, -1
    ] <= _SIGNIFICANCE**2 * variances
    insignificant[: len(SHAPE_FEATURES)] = insignificant[-1] = False
    # The variance floor prevents huge weights on near-constant features; a huge scale forces a weight to zero.
    scales = np.where(insignificant, 1e9, variances + 0.01)
    # Initial score for estimating the prior: project each text onto the direction of the trusted mean.
    direction = (trusted_mean - mean) / scales
    direction[-1] = -direction @ trusted_mean
    penalty = ridge * np.diag(scales)
    prior = _estimate_prior(rows, direction)
    weights = _minimise(
        partial(_compute_risk, rows, prior, moments, penalty), np.zeros(NUM_FEATURES)
    )
    # Re-estimate the prior with the fitted model, which separates the samples better than the initial score.
    prior = _estimate_prior(rows, weights)
    weights = _minimise(partial(_compute_risk, rows, prior, moments, penalty), weights)
    release(rows)
    return QualityModel(tuple(weights.tolist()), prior)


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Fit a model to the documents and return ``doc_id`` and ``score`` for each input row.

    The model scores only the full text, so duplicate rows get the same score. Null and blank texts score 0.
    """
    features = text_features(docs)
    return features.select(
        "doc_id",
        fit_quality_model(features, trusted).score(col("features")).alias("score"),
    )
