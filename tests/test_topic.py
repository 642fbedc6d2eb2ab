"""Topic settings and the envelope-folder topic."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopfloor.operators.ingest import publishable, sensor_events
from shopfloor.sources.topic import KafkaTopic, publish, read_topic


def test_kafka_options_with_credentials():
    # Made-up broker address and credentials.
    topic = KafkaTopic("broker-1:9092", "machine-events", username="svc-user", password="not-a-secret")
    opts = topic.reader_options()
    assert opts["kafka.bootstrap.servers"] == "broker-1:9092"
    assert opts["subscribe"] == "machine-events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="svc-user"' in opts["kafka.sasl.jaas.config"]


def test_kafka_options_without_credentials():
    opts = KafkaTopic("localhost:9092", "t").options()
    assert opts == {"kafka.bootstrap.servers": "localhost:9092"}


def test_publish_to_envelope_folder_continues_offsets(spark, odd, scratch):
    sensor = spark.read.parquet(os.path.join(odd, "sensor_readings.parquet"))
    messages = publishable(sensor_events(sensor)).select("key", "value")
    topic = f"{scratch}/topic"
    publish(spark, messages, topic)
    publish(spark, messages, topic)
    sent = read_topic(spark, topic)
    n = sensor.count()
    assert sent.count() == 2 * n
    assert sent.select("partition", "offset").distinct().count() == 2 * n
    assert sent.filter(F.col("key").isNotNull()).count() == 0
