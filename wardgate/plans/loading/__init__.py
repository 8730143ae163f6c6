"""Load data into typed, validated tables and read it back."""

from wardgate.plans.loading.intake import (
    create_model_tables,
    ingest_csv_visits,
    ingest_files,
    ingest_json_payments,
    read_typed,
)
from wardgate.plans.loading.model_load import (
    audit_loaded_model,
    load_model,
    resume_model_load,
)
from wardgate.plans.loading.payments import load_payments_incrementally

__all__ = [
    "audit_loaded_model",
    "create_model_tables",
    "ingest_csv_visits",
    "ingest_files",
    "ingest_json_payments",
    "load_model",
    "load_payments_incrementally",
    "read_typed",
    "resume_model_load",
]
