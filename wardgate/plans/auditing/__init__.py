"""Data quality audits. These jobs never modify the extracts."""

from wardgate.plans.auditing.consistency import (
    appointment_visit_reconciliation,
    double_bookings,
    lenient_rule_findings,
    payment_outliers,
    prescription_patient_mismatch,
    visits_outside_care_team,
)
from wardgate.plans.auditing.integrity import (
    broken_bridge_links,
    orphan_references,
    payer_key_conflicts,
    primary_key_conflicts,
    unique_value_conflicts,
)
from wardgate.plans.auditing.profiles import (
    approx_hot_keys,
    approx_orphan_screen,
    profile_columns,
    relationship_fanout,
    sampled_audit,
)
from wardgate.plans.auditing.rules import (
    audit_summary,
    audit_violations,
    check_max_length,
    check_outcomes,
    daily_violation_spikes,
    validate_appointments,
    validate_table,
)
from wardgate.plans.auditing.worklists import (
    check_at_most_one,
    check_before_now,
    check_between,
    check_column_order,
    check_exactly_one,
    check_in_set,
    check_length_or_null,
    check_like,
    check_not_null,
    check_positive,
    fk_bridge,
    fk_optional,
    fk_required,
    fk_shared_key,
    pk_composite,
    pk_single,
    unique_nullable,
    unique_required,
)

__all__ = [
    "appointment_visit_reconciliation",
    "approx_hot_keys",
    "approx_orphan_screen",
    "audit_summary",
    "audit_violations",
    "broken_bridge_links",
    "check_at_most_one",
    "check_before_now",
    "check_between",
    "check_column_order",
    "check_exactly_one",
    "check_in_set",
    "check_length_or_null",
    "check_like",
    "check_max_length",
    "check_not_null",
    "check_outcomes",
    "check_positive",
    "daily_violation_spikes",
    "double_bookings",
    "fk_bridge",
    "fk_optional",
    "fk_required",
    "fk_shared_key",
    "lenient_rule_findings",
    "orphan_references",
    "payer_key_conflicts",
    "payment_outliers",
    "pk_composite",
    "pk_single",
    "prescription_patient_mismatch",
    "primary_key_conflicts",
    "profile_columns",
    "relationship_fanout",
    "sampled_audit",
    "unique_nullable",
    "unique_required",
    "unique_value_conflicts",
    "validate_appointments",
    "validate_table",
    "visits_outside_care_team",
]
