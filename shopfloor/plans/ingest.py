"""Batch jobs for message encoding and parsing and the sensor-file mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import ingest
from shopfloor.operators.timeline import first_landings
from shopfloor.plans.layers import messages, raw_events, sensor_readings
from shopfloor.schema import BRONZE
from shopfloor.session import new_run_dir
from shopfloor.sources.tables import read_table


def event_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw event's sixteen fields as one JSON message value."""
    return ingest.encode_events(raw_events(spark, data_dir))


def message_lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages with lineage columns and the payload decoded to text."""
    return ingest.stamp_lineage(messages(spark, data_dir))


def event_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages parsed into the sixteen typed event fields."""
    return ingest.parse_message_fields(messages(spark, data_dir))


def sensor_event_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-file columns mapped to event fields."""
    return ingest.sensor_event_fields(sensor_readings(spark, data_dir))


def failure_flag_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor reading's failure type from its flags."""
    return ingest.decode_failure_flags(sensor_readings(spark, data_dir))


def raw_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw event table with each topic message once; returns the new table."""
    table = f"{new_run_dir(spark, 'raw_event_dedup')}/machine_events"
    first_landings(raw_events(spark, data_dir)).write.parquet(table)
    return read_table(spark, table, schema=BRONZE)
