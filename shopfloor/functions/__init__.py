"""Column expressions shared by the operators. All run inside the JVM."""

from shopfloor.functions.labels import (
    failure_type_from_flags,
    machine_status,
    maintenance_status,
    quality_reason,
    quality_rules,
    valid_condition,
)
from shopfloor.functions.numeric import mean2, percent2, round_half_up
from shopfloor.functions.time import parse_event_time

__all__ = [
    "failure_type_from_flags",
    "machine_status",
    "maintenance_status",
    "mean2",
    "parse_event_time",
    "percent2",
    "quality_reason",
    "quality_rules",
    "round_half_up",
    "valid_condition",
]
