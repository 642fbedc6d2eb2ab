"""Batch jobs for the gold KPI tables and their narrower views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import kpis, register, reports, timeline, variants
from shopfloor.plans.layers import clean_events, machine_register


def plant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-plant output, failures and mean operating conditions."""
    return kpis.plant_performance(clean_events(spark, data_dir))


def production_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and line output, failures, mean speed, torque and wear."""
    return kpis.production_line_performance(clean_events(spark, data_dir))


def machine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and plant: last reading, mean wear and heat, latest statuses."""
    return kpis.machine_health(clean_events(spark, data_dir))


def maintenance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose latest status needs maintenance or shows a failure."""
    return kpis.maintenance_dashboard(clean_events(spark, data_dir))


def shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shift output, failures and means."""
    return kpis.shift_performance(clean_events(spark, data_dir))


def product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product type output, failures, heat and wear."""
    return kpis.product_quality(clean_events(spark, data_dir))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failure type: failures, approximate machines, mean wear and heat."""
    return kpis.failure_summary(clean_events(spark, data_dir))


def ml_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per clean event."""
    return kpis.ml_feature_store(clean_events(spark, data_dir))


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fleet headline row."""
    return kpis.executive_dashboard(clean_events(spark, data_dir))


def processing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of gold-layer processing metrics."""
    return kpis.processing_metrics(clean_events(spark, data_dir))


def maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows for high wear, high heat difference or failure."""
    return kpis.maintenance_alerts(clean_events(spark, data_dir))


def oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant availability proxy."""
    return kpis.oee(clean_events(spark, data_dir))


def line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.line_summary(clean_events(spark, data_dir))


def machine_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.machine_peaks(clean_events(spark, data_dir))


def peak_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.peak_watch_list(clean_events(spark, data_dir))


def shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.shift_summary(clean_events(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.product_summary(clean_events(spark, data_dir))


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.failure_counts(clean_events(spark, data_dir))


def narrow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.narrow_features(clean_events(spark, data_dir))


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.overall_totals(clean_events(spark, data_dir))


def exact_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.exact_cardinalities(clean_events(spark, data_dir))


def strict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.strict_alerts(clean_events(spark, data_dir))


def raw_oee_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.raw_oee_inputs(clean_events(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_kpis(clean_events(spark, data_dir))


def plant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plant_comparison(clean_events(spark, data_dir))


def failure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_share(clean_events(spark, data_dir))


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_availability(clean_events(spark, data_dir))


def wear_heat_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wear_heat_scatter(clean_events(spark, data_dir))


def wear_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wear_histogram(clean_events(spark, data_dir))


def machine_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's statuses with the band before it, to audit when a machine changed band."""
    return timeline.status_history(clean_events(spark, data_dir))


def line_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failure rate of each line against its preceding seven days."""
    return timeline.failure_trend(clean_events(spark, data_dir))


def tool_life_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tool that a machine used, how worn it was when changed and how often it failed."""
    return timeline.tool_cycles(clean_events(spark, data_dir))


def time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled with its machine's next failure, to train models that predict it."""
    return timeline.time_to_failure(clean_events(spark, data_dir))


def newly_failing_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, machines that began to fail and machines that recovered, to see whether failures spread."""
    return timeline.newly_failing(clean_events(spark, data_dir))


def production_order_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, where and by whom each production order was made, and what failed, for recalls."""
    return timeline.order_trace(clean_events(spark, data_dir))


def plant_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the plant where its machine was installed at the time."""
    return register.plant_of_record(clean_events(spark, data_dir), machine_register(spark, data_dir))


# Grouped tables whose output counts must add up to the number of clean rows,
# with the column holding each group's row count.
COUNTED_TABLES = (
    ("plant_performance", "production_count"),
    ("production_line_performance", "production_count"),
    ("shift_performance", "production_count"),
    ("product_quality", "production_count"),
    ("oee", "total_events"),
)


def totals_check(tables: dict[str, DataFrame], clean: DataFrame) -> DataFrame:
    """Per grouped gold table whether its row counts add up to the rows of ``clean``, counted by themselves."""
    expected = clean.agg(F.count(F.lit(1))).scalar()
    totals = [
        tables[name].agg(F.sum(counted).cast("bigint").alias("production_total")).select(F.lit(name).alias("table_name"), "production_total")
        for name, counted in COUNTED_TABLES
    ]
    return reduce(DataFrame.unionByName, totals).select(
        "table_name",
        "production_total",
        expected.alias("expected"),
        (F.coalesce("production_total", F.lit(0)) == expected).alias("matches"),
    )


def gold_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grouped gold table accounts for every clean row, null keys included.

    The raw table is read twice: for the cells that all five tables add up,
    and for the expected count.
    """
    clean = clean_events(spark, data_dir)
    cells = kpis.event_cells(clean)
    return totals_check({name: kpis.CELL_VIEWS[name](cells) for name, _ in COUNTED_TABLES}, clean)
