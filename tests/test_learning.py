"""Tests for the ML models: holdout accuracy, absence of data leakage and edge-case handling."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support.extracts import patient, read_table, make_visit, write_extracts
from tests.support.results import assert_rows_equal, collect_rows, sql_rows
from wardgate.jobs import JOBS
from wardgate.plans import identity, learning
from wardgate.plans.learning import diagnoses
from wardgate.sources.store import Store


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return ((scores.rank() * labels).sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("name", [*learning.__all__, "link_patient_records"])
def test_empty_input_returns_no_rows(spark, empty_clinic, name):
    assert JOBS[name](spark, empty_clinic).isEmpty()


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_clinic, tmp_path
):
    last_week_rows = sql_rows(
        sample_clinic,
        """SELECT lower(rtrim(specialization, ' ')), isodow(appointment_date)
        FROM keyed_appointments JOIN keyed_doctors USING (doctor_id)
        WHERE appointment_date BETWEEN '2024-11-25' AND '2024-12-01'""",
    )
    baseline = Counter(last_week_rows)
    forecast = collect_rows(learning.forecast_appointments(spark, sample_clinic))
    assert set(Counter(row[0] for row in forecast).values()) == {28}
    assert sum((predicted - actual) ** 2 for _, _, predicted, actual in forecast) < sum(
        (baseline[specialization, day.isoweekday()] - actual) ** 2
        for specialization, day, _, actual in forecast
    )

    def shift_holdout_date(row: dict) -> dict:
        is_future = (row["appointment_date"] or date.min) >= date(2024, 12, 2)
        return row | {"appointment_date": date(2025, 6, 1)} if is_future else row

    appointments = [
        shift_holdout_date(row) for row in read_table(sample_clinic, "appointments")
    ]
    shifted_dir = write_extracts(
        tmp_path,
        appointments=appointments,
        doctors=read_table(sample_clinic, "doctors"),
    )
    assert_rows_equal(
        learning.forecast_appointments(spark, shifted_dir),
        [(*row[:3], 0) for row in forecast],
    )


def test_diagnosis_accuracy_far_exceeds_majority_class_baseline(spark, sample_clinic):
    predictions_pdf = learning.suggest_diagnosis(spark, sample_clinic).toPandas()
    assert predictions_pdf.suggested_diagnosis.notna().all()
    labelled_pdf = predictions_pdf.dropna()
    accuracy = (
        labelled_pdf.suggested_diagnosis == labelled_pdf.recorded_diagnosis
    ).mean()
    assert (
        accuracy
        > 4 * labelled_pdf.recorded_diagnosis.value_counts(normalize=True).max()
    )


@pytest.mark.parametrize("size", [2, 1000])
def test_diagnosis_scoring_and_tie_breaking_are_independent_of_block_and_shard_size(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(diagnoses, "TERMS_PER_BLOCK", size)
    monkeypatch.setattr(diagnoses, "EVIDENCE_PER_SHARD", size)
    training_data = [
        ("itch, spots", "acne"),
        ("itch, scales", "éczema"),
        ("itch, pain", "zoster"),
    ] * 30
    training_data += [("fever", "flu")] * 90
    expected = {
        "spots": "acne",
        "pain, spots": "zoster",
        "spots, scales, pain, itch": "éczema",
        "itch": "flu",
    }
    visits = [
        make_visit(n, 1, symptoms=symptoms, diagnosis=diagnosis)
        for n, (symptoms, diagnosis) in enumerate(training_data)
    ]
    visits += [
        make_visit(n, 1, symptoms=symptoms) for n, symptoms in enumerate(expected, 1000)
    ]
    assert_rows_equal(
        learning.suggest_diagnosis(
            spark, write_extracts(tmp_path, medical_records=visits)
        ),
        [(n, diagnosis, None) for n, diagnosis in enumerate(expected.values(), 1000)],
    )


def test_segmentation_produces_compact_clusters_and_writes_centroids(
    spark, sample_clinic, output_dir
):
    segments_df = learning.patient_segments(spark, sample_clinic, output_dir)
    counts_query = """SELECT patient_id,
        (SELECT count(*) FROM keyed_appointments a WHERE a.patient_id = p.patient_id),
        (SELECT count(*) FROM keyed_appointments a WHERE a.patient_id = p.patient_id AND canceled),
        (SELECT count(*) FROM keyed_visits v WHERE v.patient_id = p.patient_id),
        (SELECT count(*) FROM keyed_prescriptions r WHERE r.patient_id = p.patient_id)
        FROM keyed_patients p"""
    assert_rows_equal(
        segments_df.drop("segment"), sql_rows(sample_clinic, counts_query)
    )
    segments_pdf = segments_df.toPandas()
    features = np.log1p(segments_pdf.drop(columns=["patient_id", "segment"]))
    means = features.groupby(segments_pdf.segment).mean()
    squared_distances = ((features.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(means.index) == [1, 2, 3, 4, 5]
        and means.sum(axis=1).is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    centroids = (
        Store(spark, output_dir)["segment_centres"]
        .toPandas()
        .set_index("segment")
        .sort_index()
    )
    assert centroids.to_numpy() == pytest.approx(means.to_numpy(), abs=0.01)


def test_record_linkage_matches_injected_duplicates_but_not_relatives(spark, tmp_path):
    rng = Random(3)

    def generate_name() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuv", k=7))

    # Synthetic families whose members share a last name, an address and a phone number.
    patients = []
    phones = []
    first_names = [generate_name() for _ in range(60)]
    for family_id in range(300):
        family_fields = {
            "last_name": generate_name(),
            "address": f"{family_id} Elm Way",
        }
        for first_name in rng.sample(first_names, 3):
            dob = date(1940, 1, 1) + timedelta(days=rng.randrange(30_000))
            phones.append((len(patients), f"555-{family_id}"))
            patients.append(
                patient(len(patients), first_name=first_name, dob=dob, **family_fields)
            )
    duplicate_to_original = {}
    for patient_id, original in enumerate(rng.sample(patients, 45), start=1000):
        variations = [
            {},
            {"last_name": original["last_name"] + "e", "address": None},
            {"address": f"{patient_id} Oak Way"},
        ]
        patients.append(
            original | {"patient_id": patient_id} | variations[patient_id % 3]
        )
        duplicate_to_original[patient_id] = original["patient_id"]
    for patient_id, original in enumerate(rng.sample(patients[:900], 30), start=2000):
        # A duplicate with no birth date or address is matched on a second phone number that relatives do not share.
        overrides = (
            {"dob": None, "address": None}
            if patient_id % 5 == 0
            else {"address": f"{patient_id} Ash Way"}
        )
        patients.append(original | {"patient_id": patient_id} | overrides)
        phones += [
            (patient_id, f"777-{patient_id}"),
            (original["patient_id"], f"777-{patient_id}"),
        ]
        duplicate_to_original[patient_id] = original["patient_id"]
    similar_names = [
        ("Tom", "Zedd"),
        ("Pam", "Zedd"),
        ("伟", "王"),
        ("芳", "王"),
        ("Ann", "Li"),
        ("Ann", "Wu"),
    ]
    for patient_id, (first_name, last_name) in enumerate(similar_names, start=3000):
        patients.append(
            patient(
                patient_id,
                first_name=first_name,
                last_name=last_name,
                address=f"{patient_id} Yew Way",
            )
        )

    linked_df = identity.link_patient_records(
        spark, write_extracts(tmp_path, patients=patients, patient_phone=phones)
    )
    patient_ids = [row["patient_id"] for row in patients]
    assert_rows_equal(
        linked_df.select("patient_id", "person_id"),
        [
            (patient_id, duplicate_to_original.get(patient_id, patient_id))
            for patient_id in patient_ids
        ],
    )
