"""Suggest a diagnosis from the symptoms of a visit.

The model is naive Bayes over unigrams and bigrams, stored as two tables. Diagnoses are free text, so
the number of classes and the vocabulary are both unbounded, and a dense model might not fit on one machine.
"""

from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    md5,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    unhex,
    xxhash64,
)

from wardgate.functions.flags import is_true
from wardgate.functions.text import (
    normalise_text,
    normalise_or_null,
    has_text,
    unigrams_and_bigrams,
)
from wardgate.operators.frames import repartition_by_hash
from wardgate.operators.lookup import lookup
from wardgate.plans.learning.models import TRAINED_BEFORE
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Store

# Pseudo-count of visits for smoothing each diagnosis's term frequencies towards the overall frequencies.
PRIOR_VISITS = 20

# Minimum co-occurrence z-score and lift for a term to count as evidence for a diagnosis.
# These thresholds keep common words from matching every visit to every diagnosis.
MIN_Z_SCORE = 3.0
MIN_LIFT = 1.2

# Each task processes one block of texts and one model shard. These are their approximate sizes, in terms and rows.
TERMS_PER_BLOCK = 500_000
EVIDENCE_PER_SHARD = 1_000_000

PRIORS_TABLE = "models/diagnosis_priors"
EVIDENCE_TABLE = "models/diagnosis_evidence"


def _fixed_point_log(factor: Column) -> Column:
    """Return the logarithm as a scaled integer. Integer sums are order-independent, so predictions are deterministic."""
    return floor(log(factor) * 1000)


def _explode_terms() -> Column:
    return explode(unigrams_and_bigrams("symptoms")).alias("term")


def train_diagnosis_model(store: Store, visits: DataFrame) -> None:
    """Train on visits with normalised ``symptoms`` and ``diagnosis``, and publish the model tables."""
    class_counts = materialize(
        visits.groupBy("diagnosis").agg(count("*").alias("visits"))
    )
    terms = visits.select("diagnosis", _explode_terms())
    cooccurrences = materialize(terms.groupBy("diagnosis", "term").count())
    term_counts = cooccurrences.groupBy("term").agg(F.sum("count").alias("term_visits"))
    base_rate = col("term_visits") / class_counts.agg(F.sum("visits")).scalar()
    expected = base_rate * col("visits")
    lift = (col("count") / base_rate + PRIOR_VISITS) / (col("visits") + PRIOR_VISITS)
    evidence = (
        lookup(
            lookup(cooccurrences, term_counts, "term", "inner"),
            class_counts,
            "diagnosis",
            "inner",
        )
        .filter(
            (col("count") - expected >= MIN_Z_SCORE * sqrt(expected))
            & (lift >= MIN_LIFT)
        )
        .select("term", "diagnosis", "visits", _fixed_point_log(lift).alias("points"))
    )
    store.publish(
        replace=store.write_all({PRIORS_TABLE: class_counts, EVIDENCE_TABLE: evidence})
    )


def _score_shard(texts: pa.Table, evidence: pa.Table) -> pa.Table:
    """Return the top ``score`` and its ``diagnosis`` for each text with a term in ``evidence``.

    Ties go to the diagnosis that sorts last.
    """
    evidence = evidence.sort_by("term")
    vocabulary = pc.unique(evidence["term"])
    labels = pc.unique(evidence["diagnosis"]).sort()
    label_ids = pc.index_in(evidence["diagnosis"], labels).to_numpy().astype(np.int64)
    # Pack each score as score * base + label id, so that a single max also breaks ties.
    packed_scores = np.zeros(len(labels), np.int64)
    base = max(len(labels), 1)
    packed_scores[label_ids] = evidence["prior"].to_numpy() * base + label_ids
    term_starts = (
        np.flatnonzero(np.diff(pc.index_in(evidence["term"], vocabulary).to_numpy()))
        + 1
    )
    evidence_by_term = np.split(
        np.stack([label_ids, evidence["points"].to_numpy() * base]), term_starts, axis=1
    )

    term_ids = (
        pc.index_in(pc.list_flatten(texts["terms"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    text_ends = np.cumsum(pc.list_value_length(texts["terms"]).to_numpy())
    best = np.full(len(texts), -1, np.int64)
    for text_index, (start, end) in enumerate(pairwise([0, *text_ends])):
        if matches := [
            evidence_by_term[term_id]
            for term_id in term_ids[start:end].tolist()
            if term_id >= 0
        ]:
            candidate_ids, weights = np.concatenate(matches, axis=1)
            priors = packed_scores[candidate_ids]
            np.add.at(packed_scores, candidate_ids, weights)
            best[text_index] = packed_scores[candidate_ids].max()
            packed_scores[candidate_ids] = priors
    scores, best_ids = np.divmod(best[best >= 0], base)
    return pa.table(
        {
            "_text": texts["_text"].filter(best >= 0),
            "score": scores,
            "diagnosis": labels.take(best_ids),
        }
    )


def _score_texts(texts: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the top score and diagnosis as ``_best`` for each ``_text`` whose ``terms`` match any evidence.

    The number of candidate diagnoses per text grows with the model, so text-diagnosis pairs are never
    materialized as rows. Each block of texts receives the evidence for its terms once and accumulates scores
    in place. Large models are sharded by diagnosis, and the best result is taken across shards.
    """
    num_blocks = (
        texts.agg(F.sum(size("terms"))).first()[0] or 0
    ) // TERMS_PER_BLOCK + 1
    num_shards = evidence.count() // EVIDENCE_PER_SHARD + 1
    block = pmod(xxhash64("_text"), lit(num_blocks))
    shard = pmod(F.hash("diagnosis"), lit(num_shards))
    block_terms = texts.select(
        block.alias("block"), explode("terms").alias("term")
    ).distinct()
    block_evidence = lookup(block_terms, evidence, "term", "inner").select(
        "block",
        shard.alias("shard"),
        "term",
        "diagnosis",
        "points",
        _fixed_point_log(col("visits")).alias("prior"),
    )
    all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
    block_texts = texts.select(
        block.alias("block"), all_shards.alias("shard"), "_text", "terms"
    )
    block_texts, block_evidence = (
        repartition_by_hash(df, "block", "shard").groupBy("block", "shard")
        for df in (block_texts, block_evidence)
    )
    return (
        block_texts.cogroup(block_evidence)
        .applyInArrow(_score_shard, "_text binary, score bigint, diagnosis string")
        .groupBy("_text")
        .agg(F.max(struct("score", "diagnosis")).alias("_best"))
    )


def predict_diagnoses(store: Store, visits: DataFrame) -> DataFrame:
    """Add ``suggested_diagnosis`` to visits with normalised ``symptoms``. Each distinct text is scored once."""
    visits = visits.withColumn("_text", unhex(md5("symptoms")))
    unique_symptoms = (
        visits.select("_text", "symptoms").filter(isnotnull("symptoms")).distinct()
    )
    texts = materialize(
        unique_symptoms.select("_text", unigrams_and_bigrams("symptoms").alias("terms"))
    )
    top_scores = _score_texts(texts, store[EVIDENCE_TABLE])
    # Diagnoses with no matching evidence are scored on their prior alone, so only the most frequent can rank first.
    top_prior = (
        store[PRIORS_TABLE]
        .agg(F.max(struct(_fixed_point_log(col("visits")).alias("score"), "diagnosis")))
        .scalar()
    )
    suggestion = greatest("_best", top_prior)["diagnosis"]
    return (
        lookup(visits, top_scores, "_text")
        .withColumn("suggested_diagnosis", suggestion)
        .drop("_text", "_best")
    )


def suggest_diagnosis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trained_before: date = TRAINED_BEFORE,
) -> DataFrame:
    """Train on labelled visits before ``trained_before`` and suggest a diagnosis for later or unlabelled visits."""
    store = Store(spark, output_dir)
    visits = (
        Extracts(spark, input_dir)
        .keyed("medical_records")
        .filter(has_text("symptoms"))
        .withColumns(
            {
                "symptoms": normalise_text("symptoms"),
                "diagnosis": normalise_or_null("diagnosis"),
            }
        )
    )
    is_training = is_true(col("visit_date") < trained_before) & isnotnull("diagnosis")
    train_diagnosis_model(store, visits.filter(is_training))
    return predict_diagnoses(store, visits.filter(~is_training)).select(
        "medical_record_id",
        "suggested_diagnosis",
        col("diagnosis").alias("recorded_diagnosis"),
    )
