"""Batch jobs that monitor data quality across the raw and clean layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import parse_event_time
from shopfloor.operators.quality import add_quality_reason, rejected_counts
from shopfloor.operators.spelling import spellings, with_standard_spelling
from shopfloor.operators.timeline import lag_report
from shopfloor.plans.layers import raw_events
from shopfloor.session import new_run_dir
from shopfloor.sources.tables import staged


def quality_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per first broken rule."""
    return rejected_counts(add_quality_reason(raw_events(spark, data_dir)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against clean plus quarantined rows, in one pass over the raw table."""
    labelled = add_quality_reason(raw_events(spark, data_dir))
    reason = F.col("quality_reason")
    counts = labelled.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(reason.isNull()).alias("silver_rows"),
        F.count_if(reason.isNotNull()).alias("quarantine_rows"),
    )
    return counts.withColumn(
        "balanced", F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows")
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long readings take to reach the broker and then the raw table."""
    return lag_report(raw_events(spark, data_dir).withColumn("event_timestamp", parse_event_time(F.col("event_time"))))


def label_cleanup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the raw events with one spelling per label to ``out`` (a new folder under the shared root
    by default); returns what each stored spelling became."""
    events = raw_events(spark, data_dir)
    found = staged(spellings(events), "label-spellings")
    with_standard_spelling(events, found).write.parquet(out or new_run_dir(spark, "label_cleanup"))
    return found
