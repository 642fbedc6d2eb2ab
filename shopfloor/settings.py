"""Thresholds and labels of the quality rules, statuses and failure types."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class QualityThresholds:
    """Bounds used by the quality rules; a reading outside them is quarantined."""

    min_rpm_exclusive: float = 0
    min_torque_exclusive: float = 0
    min_tool_wear: float = 0
    temperature_low: float = 250.0
    temperature_high: float = 350.0


@dataclass(frozen=True)
class StatusThresholds:
    """Tool-wear bands of the maintenance status and the alert triggers."""

    healthy_below: int = 50
    monitor_below: int = 150
    alert_tool_wear: int = 170
    alert_temperature_delta: float = 12.0


# Labels written by the quality rules, in rule order.
QUALITY_LABELS = (
    "Missing Machine ID",
    "Missing Event Time",
    "Invalid RPM",
    "Invalid Torque",
    "Invalid Tool Wear",
    "Invalid Air Temperature",
    "Invalid Process Temperature",
)

# Maintenance and machine status labels.
HEALTHY, MONITOR, REPLACE_SOON = "Healthy", "Monitor", "Replace Soon"
FAILED, RUNNING = "FAILED", "RUNNING"

# Sensor failure flags in decoding order, with the failure type each one means.
FAILURE_FLAGS = (
    ("twf", "Tool Wear"),
    ("hdf", "Heat Dissipation"),
    ("pwf", "Power Failure"),
    ("osf", "Overstrain"),
    ("rnf", "Random Failure"),
)
NO_FAILURE = "NONE"

SOURCE_SYSTEM = "MES"
PIPELINE_NAME = "Manufacturing Gold"
