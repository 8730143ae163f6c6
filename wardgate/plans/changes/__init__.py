"""Apply write requests from the change log while enforcing constraints."""

from wardgate.plans.changes.history import patient_address_history
from wardgate.plans.changes.inserts import admit_doctors_in_order, admit_inserts
from wardgate.plans.changes.quarantine import (
    quarantine_root_causes,
    release_exact_copies,
    requeue_quarantine,
)
from wardgate.plans.changes.removals import (
    erase_patients,
    restrict_delete,
    restrict_key_update,
)
from wardgate.plans.changes.stored_keys import (
    commit_deletes,
    commit_key_changes,
    delete_links,
    erase_stored_patients,
)
from wardgate.plans.changes.updates import (
    admit_updates,
    commit_updates,
    replay_appointment_changes,
    upsert_patients,
)
from wardgate.plans.changes.values import (
    apply_defaults,
    conform_date,
    conform_decimal,
    conform_flag,
    conform_integer,
    conform_time,
    conform_values,
)

__all__ = [
    "admit_doctors_in_order",
    "admit_inserts",
    "admit_updates",
    "apply_defaults",
    "commit_deletes",
    "commit_key_changes",
    "commit_updates",
    "conform_date",
    "conform_decimal",
    "conform_flag",
    "conform_integer",
    "conform_time",
    "conform_values",
    "delete_links",
    "erase_patients",
    "erase_stored_patients",
    "patient_address_history",
    "quarantine_root_causes",
    "release_exact_copies",
    "replay_appointment_changes",
    "requeue_quarantine",
    "restrict_delete",
    "restrict_key_update",
    "upsert_patients",
]
