"""Machines that have sent nothing for a long time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hours without a message from which on a machine is silent.
SILENT_HOURS = 168


def contacts(bronze: DataFrame) -> DataFrame:
    """Each machine's first and last message in every period of SILENT_HOURS.

    A silence can't lie within such a period, so these rows say all about silences, however
    many messages a machine sends. A late message only moves the ends of its period.
    Messages without a machine are kept as those of a null one, as they tell the time.
    """
    period = F.floor(F.unix_micros("kafka_timestamp") / F.lit(SILENT_HOURS * 3_600_000_000)).alias("period")
    return bronze.groupBy("machine_id", period).agg(F.min("kafka_timestamp").alias("first"), F.max("kafka_timestamp").alias("last"))


def silences(periods: DataFrame) -> DataFrame:
    """One row per silence: machine_id, silent_since, resumed_at (null while it lasts) and silent_hours.

    A lasting silence is measured up to the latest message of any machine.
    """
    now = periods.agg(F.max("last")).scalar()
    after = F.lead("first").over(Window.partitionBy("machine_id").orderBy("period"))
    gaps = periods.where("machine_id IS NOT NULL").select("machine_id", F.col("last").alias("silent_since"), after.alias("resumed_at"))
    until = F.coalesce("resumed_at", now)
    hours = (F.unix_micros(until) - F.unix_micros("silent_since")) / F.lit(3.6e9)
    return gaps.withColumn("silent_hours", hours).where(F.col("silent_hours") >= SILENT_HOURS)
