"""The telemetry topic: Kafka when a broker is configured, otherwise a folder of
message-envelope files with the same columns a Kafka reader returns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import ENVELOPE
from shopfloor.sources import fs
from shopfloor.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings of a Kafka topic. With a user name the client
    authenticates over SASL_SSL with the PLAIN mechanism."""

    bootstrap_servers: str
    topic: str
    username: str | None = None
    password: str | None = None
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            jaas = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{self.username}" password="{self.password or ""}";'
            )
            opts.update(
                {
                    "kafka.security.protocol": "SASL_SSL",
                    "kafka.sasl.mechanism": "PLAIN",
                    "kafka.sasl.jaas.config": jaas,
                }
            )
        return opts

    def reader_options(self) -> dict[str, str]:
        return {**self.options(), "subscribe": self.topic, "startingOffsets": self.starting_offsets}

    def stream_options(self) -> dict[str, str]:
        """Reader options with the limit on messages per micro-batch, if there is one."""
        limit = {} if self.max_offsets_per_trigger is None else {"maxOffsetsPerTrigger": str(self.max_offsets_per_trigger)}
        return {**self.reader_options(), **limit}


def read_topic_stream(spark: SparkSession, source: str | KafkaTopic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the topic from its earliest message."""
    if isinstance(source, KafkaTopic):
        return spark.readStream.format("kafka").options(**source.stream_options()).load()
    return stream_table(spark, source, ENVELOPE, max_files_per_trigger=max_files_per_trigger)


def read_topic(spark: SparkSession, source: str | KafkaTopic) -> DataFrame:
    """All messages currently in the topic, as a batch."""
    if isinstance(source, KafkaTopic):
        return spark.read.format("kafka").options(**source.reader_options()).load()
    return read_table(spark, source, schema=ENVELOPE)


def publish(
    spark: SparkSession,
    messages: DataFrame,
    target: str | KafkaTopic,
    topic_name: str = "telemetry",
    partitions: int = 8,
) -> None:
    """Append keyless messages (columns ``key`` and ``value``) to the topic.

    For Kafka the broker assigns partitions and offsets. For an envelope
    folder each Spark partition of ``messages`` goes to one topic partition,
    and offsets continue after the highest offset already in the folder.
    """
    if isinstance(target, KafkaTopic):
        (
            messages.select("key", F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .options(**target.options())
            .option("topic", target.topic)
            .save()
        )
        return
    start = 0
    if fs.exists(spark, target):
        top = read_table(spark, target, schema=ENVELOPE).agg(F.max("offset")).first()[0]
        start = 0 if top is None else top + 1
    envelope = messages.select(
        F.lit(topic_name).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    envelope.write.mode("append").parquet(target)
