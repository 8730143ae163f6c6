"""Staffing, clinical and financial reports."""

from wardgate.plans.reports.finance import (
    approx_payment_quantiles,
    insurer_coverage,
    patient_payment_ledger,
    pending_payment_aging,
    revenue_rollup,
)
from wardgate.plans.reports.medications import (
    active_prescriptions_daily,
    concurrent_medication_pairs,
    diagnosis_medication_rules,
    medication_coverage_periods,
    prescription_last_visit,
    prescriptions_due_for_renewal,
)
from wardgate.plans.reports.service import approx_distinct_patients, rating_trend
from wardgate.plans.reports.staffing import (
    department_staffing,
    doctor_collaboration_pairs,
    doctor_monthly_workload,
    doctor_referral_rank,
)
from wardgate.plans.reports.visits import (
    care_episodes,
    diagnosis_prevalence,
    patient_retention_cohorts,
    return_visit_rates,
    top_diagnoses_by_department,
)

__all__ = [
    "active_prescriptions_daily",
    "approx_distinct_patients",
    "approx_payment_quantiles",
    "care_episodes",
    "concurrent_medication_pairs",
    "department_staffing",
    "diagnosis_medication_rules",
    "diagnosis_prevalence",
    "doctor_collaboration_pairs",
    "doctor_monthly_workload",
    "doctor_referral_rank",
    "insurer_coverage",
    "medication_coverage_periods",
    "patient_payment_ledger",
    "patient_retention_cohorts",
    "pending_payment_aging",
    "prescription_last_visit",
    "prescriptions_due_for_renewal",
    "rating_trend",
    "return_visit_rates",
    "revenue_rollup",
    "top_diagnoses_by_department",
]
