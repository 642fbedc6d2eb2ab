"""Stream jobs over the stored tables.

Each job follows its input table as a stream, runs until everything available
is processed (``availableNow``), and returns the output table read back as a
batch. Outputs and checkpoints go to a fresh folder under the shared
``spark.checkpoint.dir``; pass ``run_dir`` to resume an earlier run instead.
For continuous operation use the functions of :mod:`shopfloor.streaming`
directly with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.labels import Rule, optional_rules, quality_rules
from shopfloor.plans.layers import MESSAGES, RAW_EVENTS
from shopfloor.schema import BRONZE, QUARANTINE, SILVER
from shopfloor.session import configure_streaming, new_run_dir
from shopfloor.sources.snapshots import read_snapshot
from shopfloor.sources.tables import read_table, table_path
from shopfloor.streaming.bronze import start_bronze_ingest
from shopfloor.operators.measurements import quartiles
from shopfloor.operators.quality import add_quality_reason
from shopfloor.streaming.gold import (
    CARDINALITIES,
    QUALITY_MONITOR,
    GOLD_TABLES,
    LOG_TABLES,
    MEASUREMENT_SUMMARIES,
    SILENT_MACHINES,
    SNAPSHOT_GROUPS,
    start_gold,
    start_group,
)
from shopfloor.streaming.silver import clean_stream, raw_stream, start_validation, stored_stream


# Files per micro-batch when a stream catches up on a large table, so each
# batch stays a bounded amount of work (about 128 GB of 128 MB files).
BATCH_FILES = 1000


def _run(spark: SparkSession, name: str, run_dir: str | None) -> str:
    configure_streaming(spark)
    return run_dir or new_run_dir(spark, name)


def land_topic(spark: SparkSession, topic: str, run: str, trigger: dict | None = None) -> str:
    """Land ``topic`` into ``<run>/bronze``; returns the bronze path."""
    bronze = f"{run}/bronze"
    start_bronze_ingest(
        spark, topic, bronze, f"{run}/_checkpoints/bronze", trigger, max_files_per_trigger=BATCH_FILES
    ).awaitTermination()
    return bronze


def validate(
    spark: SparkSession, bronze: str, run: str, trigger: dict | None = None, rules: list[Rule] | None = None, batch_files: int = BATCH_FILES
) -> tuple[str, str]:
    """Validate ``bronze`` into ``<run>/silver`` and ``<run>/quarantine``."""
    silver, quarantine = f"{run}/silver", f"{run}/quarantine"
    start_validation(
        spark, bronze, silver, quarantine, f"{run}/_checkpoints", trigger, max_files_per_trigger=batch_files, rules=rules
    ).await_termination()
    return silver, quarantine


def bronze_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land every topic message as one parsed raw row with its lineage."""
    run = _run(spark, "bronze_ingest", run_dir)
    bronze = land_topic(spark, table_path(data_dir, MESSAGES), run)
    return read_table(spark, bronze, schema=BRONZE)


def silver_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate the raw table as a stream; returns the clean table."""
    run = _run(spark, "silver_validation", run_dir)
    silver, _ = validate(spark, table_path(data_dir, RAW_EVENTS), run)
    return read_table(spark, silver, schema=SILVER)


def quarantine_split(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate the raw table as a stream; returns the quarantine table."""
    run = _run(spark, "quarantine_split", run_dir)
    _, quarantine = validate(spark, table_path(data_dir, RAW_EVENTS), run)
    return read_table(spark, quarantine, schema=QUARANTINE)


def strict_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate the raw table with the two optional rules as well; returns the raw rows of both tables with their reasons."""
    run = _run(spark, "strict_validation", run_dir)
    silver, quarantine = validate(spark, table_path(data_dir, RAW_EVENTS), run, rules=quality_rules() + optional_rules())
    clean = read_table(spark, silver, schema=SILVER).select(*QUARANTINE.fieldNames())
    return clean.unionByName(read_table(spark, quarantine, schema=QUARANTINE))


def _group(name: str):
    return next(g for g in SNAPSHOT_GROUPS if name in g.tables)


def snapshot_job(spark: SparkSession, data_dir: str, table: str, run_dir: str | None = None, with_group: bool = False) -> DataFrame:
    """Keep the snapshot ``table`` (and, with ``with_group``, the tables sharing
    its aggregate) current over the raw table as a stream; returns ``table``."""
    run = _run(spark, f"{table}_stream", run_dir)
    clean = clean_stream(spark, table_path(data_dir, RAW_EVENTS), max_files_per_trigger=BATCH_FILES)
    group = CARDINALITIES if table in CARDINALITIES.tables else _group(table)
    wanted = None if with_group else {table}
    start_group(clean, group, f"{run}/gold", f"{run}/_checkpoints", wanted).awaitTermination()
    return read_snapshot(spark, f"{run}/gold/{table}")


def log_job(spark: SparkSession, data_dir: str, table: str, run_dir: str | None = None) -> DataFrame:
    """Append the row-level gold log ``table`` over the raw table as a stream."""
    run = _run(spark, f"{table}_stream", run_dir)
    clean = clean_stream(spark, table_path(data_dir, RAW_EVENTS), max_files_per_trigger=BATCH_FILES)
    refresh = start_gold(clean, f"{run}/gold", f"{run}/_checkpoints", {table})
    refresh.await_termination()
    return spark.read.parquet(f"{run}/gold/{table}")


def plant_performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-plant KPI snapshot kept current while raw events stream in."""
    return snapshot_job(spark, data_dir, "plant_performance")


def machine_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine health snapshot, with its watch list written at the same cadence."""
    return snapshot_job(spark, data_dir, "machine_health", with_group=True)


def exact_cardinalities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact running counts of valid rows and distinct machines, plants and lines."""
    return snapshot_job(spark, data_dir, "exact_cardinalities")


def executive_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row fleet headline kept current over the stream."""
    return snapshot_job(spark, data_dir, "executive_dashboard")


def failure_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failure type snapshot kept current over the stream."""
    return snapshot_job(spark, data_dir, "failure_summary")


def maintenance_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only alert log fed by the stream."""
    return log_job(spark, data_dir, "maintenance_alerts")


def feature_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only feature rows fed by the stream."""
    return log_job(spark, data_dir, "ml_feature_store")


def quality_reason_counts_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Live data-quality monitor: quarantined rows per first broken rule, kept
    current as raw events stream in (one state row per rule)."""
    run = _run(spark, "quality_reason_counts_stream", run_dir)
    labelled = add_quality_reason(raw_stream(spark, table_path(data_dir, RAW_EVENTS), max_files_per_trigger=BATCH_FILES))
    start_group(labelled, QUALITY_MONITOR, f"{run}/gold", f"{run}/_checkpoints").awaitTermination()
    return read_snapshot(spark, f"{run}/gold/quality_reason_counts")


def measurement_profile(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quartiles of each measurement over the 30 days up to every day, from daily summaries that
    a stream keeps current."""
    run = _run(spark, "measurement_profile", run_dir)
    clean = clean_stream(spark, table_path(data_dir, RAW_EVENTS), max_files_per_trigger=BATCH_FILES)
    start_group(clean, MEASUREMENT_SUMMARIES, f"{run}/gold", f"{run}/_checkpoints").awaitTermination()
    return quartiles(read_snapshot(spark, f"{run}/gold/measurement_summaries"))


def silent_machine_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Alerts for machines that sent nothing for a week, closed when they report again, kept current over the stream."""
    run = _run(spark, "silent_machine_alerts", run_dir)
    raw = raw_stream(spark, table_path(data_dir, RAW_EVENTS), max_files_per_trigger=BATCH_FILES)
    start_group(raw, SILENT_MACHINES, f"{run}/gold", f"{run}/_checkpoints").awaitTermination()
    return read_snapshot(spark, f"{run}/gold/silent_machine_alerts")


def end_to_end_plant_kpis(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Topic messages through landing, validation and enrichment to the plant
    KPI snapshot, writing bronze, silver and quarantine on the way."""
    run = _run(spark, "end_to_end_plant_kpis", run_dir)
    bronze = land_topic(spark, table_path(data_dir, MESSAGES), run)
    silver, _ = validate(spark, bronze, run)
    clean = stored_stream(spark, silver, max_files_per_trigger=BATCH_FILES)
    start_group(clean, _group("plant_performance"), f"{run}/gold", f"{run}/_checkpoints/gold", {"plant_performance"}).awaitTermination()
    return read_snapshot(spark, f"{run}/gold/plant_performance")


def gold_kpi_refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All twelve gold tables from the clean stream in one job.

    The raw table is validated into a clean table, which the gold queries
    follow. Returns one row per gold table: its name, whether it is a
    snapshot or an append-only log, and its current row count.
    """
    run = _run(spark, "gold_kpi_refresh", run_dir)
    silver, _ = validate(spark, table_path(data_dir, RAW_EVENTS), run)
    clean = stored_stream(spark, silver, max_files_per_trigger=BATCH_FILES)
    start_gold(clean, f"{run}/gold", f"{run}/_checkpoints/gold").await_termination()
    parts = []
    for table in GOLD_TABLES:
        if table in LOG_TABLES:
            df, kind = spark.read.parquet(f"{run}/gold/{table}"), "log"
        else:
            df, kind = read_snapshot(spark, f"{run}/gold/{table}"), "snapshot"
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
