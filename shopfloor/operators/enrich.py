"""Enrichment of valid rows into the clean (silver) layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import machine_status, maintenance_status, parse_event_time
from shopfloor.functions.labels import Rule
from shopfloor.operators.quality import valid_rows
from shopfloor.schema import SILVER_COLUMNS
from shopfloor.settings import StatusThresholds


def enrich(valid: DataFrame, status: StatusThresholds = StatusThresholds()) -> DataFrame:
    """Add event_timestamp, temperature_delta, maintenance_status and machine_status.

    The delta is left unrounded so alert thresholds compare the exact value.
    """
    return valid.withColumns(
        {
            "event_timestamp": parse_event_time(F.col("event_time")),
            "temperature_delta": F.col("process_temperature") - F.col("air_temperature"),
            "maintenance_status": maintenance_status(F.col("tool_wear"), status),
            "machine_status": machine_status(F.col("machine_failure")),
        }
    )


def silver(
    bronze: DataFrame,
    rules: list[Rule] | None = None,
    status: StatusThresholds = StatusThresholds(),
) -> DataFrame:
    """Bronze to silver: keep valid rows and enrich them (26 columns)."""
    return enrich(valid_rows(bronze, rules), status).select(*SILVER_COLUMNS)
