"""Column-level functions: JSON decoding and encoding, time labels."""

from dockflow.functions.json import encode_json, is_json_object, parse_json_text
from dockflow.functions.time import (
    day_from_epoch,
    day_label,
    day_of,
    epoch_seconds,
    hour_start,
    in_zone,
    local_wall_time_to_instant,
    minute_start,
    window_labels,
)

__all__ = [
    "encode_json",
    "is_json_object",
    "parse_json_text",
    "day_from_epoch",
    "day_label",
    "day_of",
    "epoch_seconds",
    "hour_start",
    "in_zone",
    "local_wall_time_to_instant",
    "minute_start",
    "window_labels",
]
