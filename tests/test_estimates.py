"""Tests that approximate jobs match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from tests.support.results import assert_rows_equal, collect_rows, sql_rows
from wardgate.model.clinic import CLINIC
from wardgate.plans import auditing, reports


@pytest.fixture(params=["large_clinic", "odd_clinic", "empty_clinic"])
def clinic(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients(spark, clinic):
    exact_rows = sql_rows(
        clinic,
        """SELECT doctor_id, coalesce(month, 'all'), count(*), count(DISTINCT patient_id)
        FROM (SELECT *, strftime(appointment_date, '%Y-%m') AS month FROM appointments)
        WHERE doctor_id IS NOT NULL AND patient_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (doctor_id, month) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(reports.approx_distinct_patients(spark, clinic))
    }
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact_rows
    )


def test_payment_quantiles(spark, clinic):
    groups = sql_rows(
        clinic,
        """SELECT date_trunc('month', transaction_date)::DATE, method, list(amount ORDER BY amount)
        FROM labelled_payments WHERE amount > 0 AND transaction_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(reports.approx_payment_quantiles(spark, clinic))
    }
    assert len(estimates) == len(groups)
    for month, method, amounts in groups:
        size = len(amounts)
        for quantile, amount in zip(
            (0.5, 0.9, 0.99), estimates[month, method, size], strict=True
        ):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * size + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_hot_keys(spark, clinic):
    hot_keys = {
        row[:3]: row[3:]
        for row in collect_rows(auditing.approx_hot_keys(spark, clinic))
    }
    for fk in CLINIC.foreign_keys:
        counts = dict(
            sql_rows(
                clinic,
                f"SELECT {fk.column}, count({fk.column}) FROM {fk.table} GROUP BY 1",
            )
        )
        non_null_count = sum(counts.values())
        for key, row_count in counts.items():
            if estimate := hot_keys.pop((fk.table, fk.column, key), None):
                assert (
                    row_count >= non_null_count / 200
                    and abs(estimate[0] - row_count) <= non_null_count / 200
                    and estimate[1] == non_null_count
                )
            else:
                assert key is None or row_count < non_null_count / 100
    assert not hot_keys


def test_sampled_audit(spark, clinic):
    violations = [
        rules
        for (rules,) in sql_rows(clinic, "SELECT violations FROM audited_appointments")
    ]
    estimates = collect_rows(auditing.sampled_audit(spark, clinic))
    assert len(estimates) == 5
    for rule, row_count, sample_size, estimate in estimates:
        assert row_count == len(violations)
        assert abs(sample_size - row_count / 10) <= 1.5 * sqrt(row_count)
        if sample_size == 0:
            assert estimate is None
        else:
            rate = sum(rule in rules for rules in violations) / row_count
            assert (
                abs(estimate - rate)
                <= 5 * sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
            )


def test_large_table_plan_with_two_scans_produces_the_same_sample(
    spark, cluster, sample_clinic
):
    assert_rows_equal(
        auditing.sampled_audit(cluster, sample_clinic),
        collect_rows(auditing.sampled_audit(spark, sample_clinic)),
    )
