"""Views over the extracts, based on the declared data model."""

from wardgate.plans.views.joins import join_bridge, join_extension, join_parent
from wardgate.plans.views.shapes import (
    decode_flags,
    nest_values,
    patient_timeline,
    unnest_values,
)

__all__ = [
    "decode_flags",
    "join_bridge",
    "join_extension",
    "join_parent",
    "nest_values",
    "patient_timeline",
    "unnest_values",
]
