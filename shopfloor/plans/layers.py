"""Readers of the stored tables and the clean layer derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators.enrich import silver
from shopfloor.schema import BRONZE, ENVELOPE, SENSOR
from shopfloor.session import configure
from shopfloor.sources.tables import read_table, table_path

RAW_EVENTS = "machine_events"
MESSAGES = "telemetry_messages"
SENSOR_FILE = "sensor_readings"
MACHINE_REGISTER = "machine_register"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw (bronze) event table."""
    configure(spark)
    return read_table(spark, table_path(data_dir, RAW_EVENTS)).select(*BRONZE.fieldNames())


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages not yet landed."""
    configure(spark)
    return read_table(spark, table_path(data_dir, MESSAGES)).select(*ENVELOPE.fieldNames())


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historic sensor file with failure labels."""
    configure(spark)
    return read_table(spark, table_path(data_dir, SENSOR_FILE)).select(*SENSOR.fieldNames())


def machine_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each machine is installed, from which day on."""
    configure(spark)
    return read_table(spark, table_path(data_dir, MACHINE_REGISTER)).select("entry_id", "machine_id", "plant", "installed_on")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, enriched rows of the raw table (the silver layer, computed on read)."""
    return silver(raw_events(spark, data_dir))
