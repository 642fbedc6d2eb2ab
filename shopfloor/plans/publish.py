"""Publishing the historic sensor file to the topic, and replaying it into bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.ingest import parse_payload, publishable, sensor_events
from shopfloor.plans.layers import sensor_readings
from shopfloor.plans.streams import land_topic
from shopfloor.schema import BRONZE
from shopfloor.session import configure, new_run_dir
from shopfloor.sources.tables import read_table
from shopfloor.sources.topic import KafkaTopic, publish, read_topic

MAPPED_COLUMNS = [
    "machine_id", "product_type", "air_temperature", "process_temperature",
    "rpm", "torque", "tool_wear", "machine_failure", "failure_type",
]
CONTEXT_COLUMNS = ["event_time", "plant", "production_line", "work_center", "shift", "operator_id", "production_order"]


def publish_sensor_file(
    spark: SparkSession,
    sensor: DataFrame,
    topic: str | KafkaTopic,
    context: dict[str, Column | str | None] | None = None,
) -> None:
    """One keyless JSON message per sensor reading, in parallel."""
    messages = publishable(sensor_events(sensor, context)).select("key", "value")
    publish(spark, messages, topic)


def sensor_event_publish(
    spark: SparkSession, data_dir: str, topic: str | None = None, context: dict | None = None
) -> DataFrame:
    """Publish the sensor file and return the published messages, read back from
    the topic with their fields, key and value."""
    configure(spark)
    topic = topic or f"{new_run_dir(spark, 'sensor_event_publish')}/topic"
    publish_sensor_file(spark, sensor_readings(spark, data_dir), topic, context)
    sent = read_topic(spark, topic)
    text = F.col("value").cast("string")
    return sent.select(parse_payload(text).alias("_e"), "key", text.alias("value")).select(
        *[F.col("_e")[c].alias(c) for c in MAPPED_COLUMNS + CONTEXT_COLUMNS], "key", "value"
    )


def sensor_replay_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Publish the sensor file to an empty topic and land it as bronze rows."""
    configure(spark)
    run = run_dir or new_run_dir(spark, "sensor_replay_ingest")
    topic = f"{run}/topic"
    publish_sensor_file(spark, sensor_readings(spark, data_dir), topic)
    bronze = land_topic(spark, topic, run)
    return read_table(spark, bronze, schema=BRONZE).select(*MAPPED_COLUMNS)

