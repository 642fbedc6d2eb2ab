"""Schemas of the telemetry layers.

Streaming file sources need their schema up front, so every layer is declared
here once and reused by readers, writers and tests.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen fields of one telemetry event, in message order.
EVENT_FIELDS = StructType(
    [
        StructField("event_time", StringType()),
        StructField("plant", StringType()),
        StructField("production_line", StringType()),
        StructField("work_center", StringType()),
        StructField("shift", StringType()),
        StructField("operator_id", StringType()),
        StructField("production_order", StringType()),
        StructField("machine_id", StringType()),
        StructField("product_type", StringType()),
        StructField("air_temperature", DoubleType()),
        StructField("process_temperature", DoubleType()),
        StructField("rpm", IntegerType()),
        StructField("torque", DoubleType()),
        StructField("tool_wear", IntegerType()),
        StructField("machine_failure", IntegerType()),
        StructField("failure_type", StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]

# Lineage columns stamped on every landed message.
LINEAGE_FIELDS = StructType(
    [
        StructField("kafka_timestamp", TimestampType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ingestion_timestamp", TimestampType()),
        StructField("source_system", StringType()),
    ]
)

BRONZE = StructType(LINEAGE_FIELDS.fields + EVENT_FIELDS.fields)
BRONZE_COLUMNS = [f.name for f in BRONZE]

QUARANTINE = StructType(BRONZE.fields + [StructField("quality_reason", StringType())])
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE]

ENRICHED_FIELDS = StructType(
    [
        StructField("event_timestamp", TimestampType()),
        StructField("temperature_delta", DoubleType()),
        StructField("maintenance_status", StringType()),
        StructField("machine_status", StringType()),
    ]
)
SILVER = StructType(QUARANTINE.fields + ENRICHED_FIELDS.fields)
SILVER_COLUMNS = [f.name for f in SILVER]

# A message as a topic reader returns it.
ENVELOPE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# The historic sensor file, with lower-cased headers.
SENSOR = StructType(
    [
        StructField("udi", LongType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("air_temperature_k", DoubleType()),
        StructField("process_temperature_k", DoubleType()),
        StructField("rotational_speed_rpm", LongType()),
        StructField("torque_nm", DoubleType()),
        StructField("tool_wear_min", LongType()),
        StructField("machine_failure", LongType()),
        StructField("twf", LongType()),
        StructField("hdf", LongType()),
        StructField("pwf", LongType()),
        StructField("osf", LongType()),
        StructField("rnf", LongType()),
    ]
)

# Headers of the original sensor CSV and the column each one becomes.
SENSOR_CSV_HEADERS = {
    "UDI": "udi",
    "Product ID": "product_id",
    "Type": "type",
    "Air temperature [K]": "air_temperature_k",
    "Process temperature [K]": "process_temperature_k",
    "Rotational speed [rpm]": "rotational_speed_rpm",
    "Torque [Nm]": "torque_nm",
    "Tool wear [min]": "tool_wear_min",
    "Machine failure": "machine_failure",
    "TWF": "twf",
    "HDF": "hdf",
    "PWF": "pwf",
    "OSF": "osf",
    "RNF": "rnf",
}
