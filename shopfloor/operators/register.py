"""Readings beside the register of where machines are installed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plant_of_record(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Each reading with the register entry of its machine that held on its day.

    That is the latest one installed by then; of several for one day the greatest
    entry_id. Without one, or without an event time, entry_id, installed_on and
    plant_of_record are null. Entries without a day never hold.

    A machine's few entries make one sorted list, so readings meet one row each.
    """
    entry = F.struct("installed_on", "entry_id", "plant")
    entries = register.where("installed_on IS NOT NULL").groupBy(F.col("machine_id").alias("entered"))
    entries = entries.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    by_then = F.filter("entries", lambda e: e["installed_on"] <= F.to_date("event_timestamp"))
    return (
        silver.select("kafka_partition", "kafka_offset", "ingestion_timestamp", "event_timestamp", "machine_id", "plant")
        .join(entries, F.col("machine_id") == F.col("entered"), "left")
        .withColumn("entry", F.get(by_then, F.size(by_then) - 1))
        .select(
            "kafka_partition", "kafka_offset", "ingestion_timestamp", "event_timestamp", "machine_id", "plant",
            "entry.entry_id", "entry.installed_on", F.col("entry.plant").alias("plant_of_record"),
        )
    )
