"""Narrower or differently aggregated views of the gold tables.

Views that are a projection of a gold table are written as one, and Catalyst
prunes the aggregates they do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import kpis
from shopfloor.settings import StatusThresholds


def line_summary(silver: DataFrame) -> DataFrame:
    """Per plant and line: output, failures, mean speed and torque."""
    return kpis.production_line_performance(silver).select(
        "plant", "production_line", "production_count",
        F.col("failure_count").alias("failures"), "avg_rpm", "avg_torque",
    )


def machine_peaks(silver: DataFrame) -> DataFrame:
    """Per machine and plant: last reading time, peak wear and heat, latest statuses."""
    return (
        silver.groupBy("machine_id", "plant")
        .agg(
            F.max("event_timestamp").alias("last_seen"),
            F.max("tool_wear").alias("tool_wear"),
            F.max("temperature_delta").alias("temperature_delta"),
            kpis.latest_reading().alias("_latest"),
        )
        .select(
            "machine_id", "plant", "last_seen", "tool_wear", "temperature_delta",
            F.col("_latest.maintenance_status").alias("maintenance_status"),
            F.col("_latest.machine_status").alias("machine_status"),
        )
    )


def peak_watch_list(silver: DataFrame) -> DataFrame:
    """Machine peak rows that need attention."""
    return kpis.attention_rows(machine_peaks(silver))


def shift_summary(silver: DataFrame) -> DataFrame:
    """Per shift: output, failures, mean speed and wear."""
    return kpis.shift_performance(silver).select(
        "shift", F.col("production_count").alias("production"),
        F.col("failure_count").alias("failures"), "avg_rpm", "avg_tool_wear",
    )


def product_summary(silver: DataFrame) -> DataFrame:
    """Per product type: output, failures and mean heat difference."""
    return kpis.product_quality(silver).select(
        "product_type", F.col("production_count").alias("production"),
        F.col("failure_count").alias("failures"), "avg_temperature_delta",
    )


def failure_counts(silver: DataFrame) -> DataFrame:
    """Failed rows per failure type."""
    return kpis.failed_rows(silver).groupBy("failure_type").agg(kpis.rows().alias("failure_count"))


def narrow_features(silver: DataFrame) -> DataFrame:
    """Narrow per-event feature rows."""
    return silver.select(
        "event_timestamp", "machine_id", "plant", "product_type", "rpm", "torque",
        "tool_wear", "temperature_delta", "maintenance_status", "machine_failure",
    )


def overall_totals(silver: DataFrame) -> DataFrame:
    """One row of fleet totals (also for empty input)."""
    return kpis.executive_dashboard(silver).select(
        "total_production", "total_failures", "avg_rpm", "avg_tool_wear"
    )


def exact_cardinalities(silver: DataFrame) -> DataFrame:
    """Valid rows and exact distinct machines, plants and line names (batch only)."""
    return silver.agg(
        kpis.rows().alias("records_processed"),
        F.count_distinct("machine_id").alias("unique_machines"),
        F.count_distinct("plant").alias("plants"),
        F.count_distinct("production_line").alias("production_lines"),
    )


def strict_alerts(silver: DataFrame, status: StatusThresholds = StatusThresholds()) -> DataFrame:
    """Rows with wear strictly above the alert level or heat strictly above it."""
    cond = (F.col("tool_wear") > status.alert_tool_wear) | (
        F.col("temperature_delta") > status.alert_temperature_delta
    )
    return silver.filter(cond).select(
        "machine_id", "plant", "tool_wear", "temperature_delta", "maintenance_status"
    )


def raw_oee_inputs(silver: DataFrame) -> DataFrame:
    """Per plant availability inputs with unrounded means."""
    return silver.groupBy("plant").agg(
        kpis.rows().alias("total_events"),
        F.count_if(F.col("machine_failure") == 0).alias("running_events"),
        F.avg("rpm").alias("performance"),
        F.avg("tool_wear").alias("quality_proxy"),
    )
