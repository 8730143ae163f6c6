"""Machine learning models trained on the extracts."""

from wardgate.plans.learning.demand import forecast_appointments, predict_cancellation
from wardgate.plans.learning.diagnoses import suggest_diagnosis
from wardgate.plans.learning.segments import patient_segments

__all__ = [
    "forecast_appointments",
    "patient_segments",
    "predict_cancellation",
    "suggest_diagnosis",
]
