"""Column expressions shared by the operators (all JVM-side, no Python per row)."""

from eventide.functions.text import (
    double_text,
    java_split,
    java_trim,
    json_single_value,
)
from eventide.functions.time import epoch_ms_to_utc_date, seconds_to_ms

__all__ = [
    "double_text",
    "epoch_ms_to_utc_date",
    "java_split",
    "java_trim",
    "json_single_value",
    "seconds_to_ms",
]
