"""Land the telemetry topic in the raw event table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators.ingest import land_messages
from shopfloor.session import configure
from shopfloor.sources.tables import append_stream
from shopfloor.sources.topic import KafkaTopic, read_topic_stream


def start_bronze_ingest(
    spark: SparkSession,
    topic: str | KafkaTopic,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the topic from its earliest message and append one parsed row per
    message. Progress lives in ``checkpoint``, so a restart resumes after the
    last committed micro-batch with nothing lost or landed twice. Stateless:
    no shuffle, one task per input split."""
    configure(spark)
    messages = read_topic_stream(spark, topic, max_files_per_trigger)
    return append_stream(land_messages(messages), bronze_path, checkpoint, fmt, trigger, "bronze_ingest")
