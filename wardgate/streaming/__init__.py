"""Structured Streaming jobs over the extract folders.

Each job processes the files that have arrived since its last run with the same ``output_dir``, then
stops and returns the current state of its table. Schedule it as often as the table needs refreshing.
The jobs use no watermarks, because late-arriving rows must never be dropped.
"""

from wardgate.streaming.bookings import (
    stream_admit_appointments,
    stream_booking_amendments,
)
from wardgate.streaming.changes import stream_appointment_status, stream_change_volume
from wardgate.streaming.payments import stream_daily_revenue, stream_key_collisions

__all__ = [
    "stream_admit_appointments",
    "stream_appointment_status",
    "stream_booking_amendments",
    "stream_change_volume",
    "stream_daily_revenue",
    "stream_key_collisions",
]
