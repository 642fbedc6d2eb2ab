"""Export of gold tables to headed CSV folders, and loading them back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor.operators import kpis
from shopfloor.plans.layers import clean_events
from shopfloor.schema import SILVER
from shopfloor.session import configure, new_run_dir
from shopfloor.sources.csv import export_csv, load_csv
from shopfloor.sources.snapshots import read_snapshot

# The gold tables the dashboard reads, in export order.
EXPORTED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "executive_dashboard": kpis.executive_dashboard,
    "plant_performance": kpis.plant_performance,
    "machine_health": kpis.machine_health,
    "failure_summary": kpis.failure_summary,
    "oee": kpis.oee,
}


def gold_schema(spark: SparkSession, table: str) -> StructType:
    """Declared schema of an exported gold table (derived from its definition)."""
    return EXPORTED[table](spark.createDataFrame([], SILVER)).schema


def export_gold(spark: SparkSession, clean: DataFrame, folder: str, tables: list[str] | None = None) -> dict[str, str]:
    """Write each gold table to ``<folder>/<table>``, replacing earlier exports.

    Every table reads only its own columns of the clean rows. To export tables
    that the gold streams keep, use :func:`export_snapshots`, which reads no events.
    """
    out = {}
    for table in tables or list(EXPORTED):
        path = f"{folder.rstrip('/')}/{table}"
        export_csv(EXPORTED[table](clean), path)
        out[table] = path
    return out


def export_snapshots(spark: SparkSession, gold_root: str, folder: str, tables: list[str] | None = None) -> dict[str, str]:
    """Export the stored gold snapshots under ``gold_root`` (as the gold
    streams keep them) to ``<folder>/<table>``, replacing earlier exports.
    Each table is read from its newest complete snapshot, so an export never
    mixes two micro-batches of one table."""
    out = {}
    for table in tables or list(EXPORTED):
        path = f"{folder.rstrip('/')}/{table}"
        export_csv(read_snapshot(spark, f"{gold_root.rstrip('/')}/{table}"), path)
        out[table] = path
    return out


def load_gold(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an exported gold table back with its declared schema."""
    return load_csv(spark, f"{folder.rstrip('/')}/{table}", gold_schema(spark, table))


def gold_csv_export(spark: SparkSession, data_dir: str, export_folder: str | None = None) -> DataFrame:
    """Export five gold tables; one row per table with the data rows written."""
    configure(spark)
    folder = export_folder or f"{new_run_dir(spark, 'gold_csv_export')}/export"
    paths = export_gold(spark, clean_events(spark, data_dir), folder)
    counts = [
        load_gold(spark, folder, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in paths
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def gold_csv_load(spark: SparkSession, data_dir: str, export_folder: str | None = None) -> DataFrame:
    """Export machine_health and read it back as the dashboard does."""
    configure(spark)
    folder = export_folder or f"{new_run_dir(spark, 'gold_csv_load')}/export"
    export_gold(spark, clean_events(spark, data_dir), folder, ["machine_health"])
    return load_gold(spark, folder, "machine_health")
