"""Profiling jobs over the raw event table and the sensor file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import drift, profile
from shopfloor.operators.ingest import sensor_event_fields
from shopfloor.plans.layers import clean_events, raw_events, sensor_readings

LANDING_ORDER = ("kafka_partition", "kafka_offset", "ingestion_timestamp")
APPROX_ACCURACY = 10000


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_inventory(raw_events(spark, data_dir))


def bronze_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(raw_events(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows in landing order."""
    return profile.preview(raw_events(spark, data_dir), n, LANDING_ORDER)


def sensor_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_inventory(sensor_readings(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(sensor_readings(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(sensor_readings(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(sensor_readings(spark, data_dir), approx_accuracy=APPROX_ACCURACY)


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's live readings against the historic sensor file, to see when models of one no longer fit the other."""
    return drift.drift_report(clean_events(spark, data_dir), sensor_event_fields(sensor_readings(spark, data_dir)))
