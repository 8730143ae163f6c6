"""Probabilistic record linkage that assigns one person id to all of a patient's registrations."""

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    ltrim,
    nullif,
    split,
    struct,
    when,
)

from wardgate.functions.text import normalise_or_null
from wardgate.operators import linkage
from wardgate.operators.frames import literal_table
from wardgate.operators.graph import connected_components
from wardgate.operators.ids import filter_unique_ids
from wardgate.operators.linkage import DIFFERENT, EQUAL, NEAR, Comparison
from wardgate.operators.lookup import lookup
from wardgate.operators.pairs import expand_group_pairs
from wardgate.plans.identity.duplicates import (
    MAX_NAME_EDITS,
    NAME_DOB_COLUMNS,
    find_similar_names,
)
from wardgate.plans.identity.households import get_valid_phones
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Store

# Sentinel value the registration form uses for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

# Two names are a near match if they differ by at most one edit per this many characters of the longer name.
CHARACTERS_PER_EDIT = 4

# Initial (near, equal) probabilities for each field, per latent class. Without a same-household class,
# the model would link members of a family as one person.
FIELDS = ("first_name", "last_name", "dob", "address", "phone")
SAME_PERSON = ((0.15, 0.8), (0.15, 0.8), (0, 0.9), (0, 0.6), (0, 0.3))
SAME_HOUSEHOLD = ((0.01, 0.01), (0.001, 0.6), (0, 0.001), (0, 0.9), (0, 0.3))
UNRELATED = ((0.01, 0.01), (0.001, 0.001), (0, 0.0001), (0, 0.0001), (0, 0.0001))

_SINGLE_VALUED_FIELDS = FIELDS[:-1]


def _build_linkage_records(extracts: Extracts) -> DataFrame:
    """Return one normalised record per patient id, excluding ids with conflicting rows."""
    text_columns = (
        normalise_or_null(ltrim(name)).alias(name)
        for name in ("first_name", "last_name", "address")
    )
    dob = nullif("dob", lit(UNKNOWN_BIRTH_DATE)).alias("dob")
    return filter_unique_ids(
        extracts["patients"].select("patient_id", dob, *text_columns).distinct(),
        "patient_id",
    )


def _agreement_level(field: str) -> Column:
    left = col(f"a_{field}")
    right = col(f"b_{field}")
    level = when(left == right, EQUAL)
    if field.endswith("_name"):
        # Levenshtein distance counts a transposition as two edits, but it is a single typo.
        is_anagram = array_sort(split(left, "")) == array_sort(split(right, ""))
        edits = nullif(
            levenshtein(left, right, MAX_NAME_EDITS), lit(-1)
        ) - is_anagram.cast("int")
        level = level.when(
            edits * CHARACTERS_PER_EDIT <= greatest(length(left), length(right)), NEAR
        )
    return level.otherwise(DIFFERENT).alias(field)


def _compare_candidate_pairs(
    records: DataFrame, unique_records: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return per-field agreement levels for candidate pairs ``a``, ``b`` with a shared phone or a similar name."""
    patient_phones = phones.select("phone", "patient_id")
    phone_pairs = (
        patient_phones.toDF("phone", "a")
        .join(patient_phones.toDF("phone", "b"), "phone")
        .filter("a < b")
    )
    members = unique_records.select(
        struct(*NAME_DOB_COLUMNS).alias("group"), col("patient_id").alias("member")
    )
    name_pairs = expand_group_pairs(
        find_similar_names(unique_records)
        .drop("name_edits")
        .toDF("group_a", "group_b"),
        members,
    )
    pairs = (
        phone_pairs.select("a", "b", lit(EQUAL).alias("phone"))
        .union(name_pairs.select(least("a", "b"), greatest("a", "b"), lit(DIFFERENT)))
        .groupBy("a", "b")
        .agg(F.max("phone").alias("phone"))
    )
    for side in "ab":
        renamed = records.withColumnsRenamed(
            {name: f"{side}_{name}" for name in _SINGLE_VALUED_FIELDS}
        )
        pairs = lookup(pairs, renamed, {"patient_id": col(side)}, "inner")
    return materialize(
        pairs.select("a", "b", *map(_agreement_level, _SINGLE_VALUED_FIELDS), "phone")
    )


def _model_table(
    spark: SparkSession, counts: Counter, match_probs: Mapping[Comparison, float]
) -> DataFrame:
    schema = ", ".join(
        [*(f"{name} int" for name in FIELDS), "pairs double", "probability double"]
    )
    rows = [
        (*levels, float(counts[levels]), prob) for levels, prob in match_probs.items()
    ]
    return literal_table(spark, schema, rows)


def link_patient_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Link patient ids of the same person using an unsupervised model of names, birth dates, addresses and phones.

    Names compare as different (0), near (1) or equal (2), and phones are equal if any number is shared. Records
    with different first names are never linked directly, since twins agree on every other field.

    Returns one row per patient id: ``person_id`` is the person's smallest id, ``person_records`` is their
    number of ids, and ``match_probability`` is the id's highest link probability, or null if it has no links.
    Writes the result to ``persons`` and the fitted model to ``linkage_model``.
    """
    extracts = Extracts(spark, input_dir)
    store = Store(spark, output_dir)
    records = materialize(_build_linkage_records(extracts))
    # Deduplicate before fitting: identical records grow the pair count quadratically and add no information.
    unique_records = materialize(
        records.groupBy(*_SINGLE_VALUED_FIELDS).agg(
            F.min("patient_id").alias("patient_id")
        )
    )
    candidate_pairs = training_pairs = _compare_candidate_pairs(
        records, unique_records, get_valid_phones(extracts)
    )
    for side in "ab":
        training_pairs = lookup(
            training_pairs,
            unique_records.select("patient_id"),
            {"patient_id": col(side)},
            "semi",
        )
    agreements = linkage.count_agreements(unique_records, _SINGLE_VALUED_FIELDS)
    counts = linkage.count_comparisons(agreements, training_pairs, FIELDS)
    fitted_probs = linkage.match_probabilities(
        counts, [SAME_PERSON, SAME_HOUSEHOLD, UNRELATED]
    )
    match_probs = {
        levels: 0.0 if levels[0] == DIFFERENT else prob
        for levels, prob in fitted_probs.items()
    }
    model = _model_table(spark, counts, match_probs)

    pattern_probs = {
        pattern: match_probs[linkage.as_comparison(pattern, FIELDS)]
        for pattern in agreements
    }
    matched_pairs = candidate_pairs.join(
        broadcast(model.filter(col("probability") >= threshold)), list(FIELDS)
    )
    edges = materialize(
        linkage.find_likely_matches(
            records, "patient_id", pattern_probs, threshold
        ).union(matched_pairs.select(explode(array("a", "b")), "a", "probability"))
    )
    persons = connected_components(
        extracts.ids("patients"),
        edges.select("patient_id", "first_id"),
        "patient_id",
        "person_id",
        "person_records",
    )
    best_links = edges.groupBy("patient_id").agg(
        F.max("probability").alias("match_probability")
    )
    results = {
        "persons": lookup(persons, best_links, "patient_id"),
        "linkage_model": model,
    }
    store.publish(replace=store.write_all(results))
    return store["persons"]
