"""Patient deduplication, record linkage and household grouping."""

from wardgate.plans.identity.duplicates import (
    duplicate_patient_candidates,
    merge_duplicate_patients,
)
from wardgate.plans.identity.households import patient_households
from wardgate.plans.identity.linkage import link_patient_records

__all__ = [
    "duplicate_patient_candidates",
    "link_patient_records",
    "merge_duplicate_patients",
    "patient_households",
]
