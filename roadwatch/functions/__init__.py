"""Column expressions shared by the jobs."""

from roadwatch.functions.digest import plate_digest, plate_digest_legacy, register_plate_hash
from roadwatch.functions.encoding import encode_pass
from roadwatch.functions.temporal import (
    day_index,
    epoch_seconds,
    event_day,
    format_epoch,
    instant,
)

__all__ = [
    "day_index",
    "encode_pass",
    "epoch_seconds",
    "event_day",
    "format_epoch",
    "instant",
    "plate_digest",
    "plate_digest_legacy",
    "register_plate_hash",
]
