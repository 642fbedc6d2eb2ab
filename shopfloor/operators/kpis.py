"""Gold KPI tables over clean (silver) rows.

Each function is ``(silver) -> DataFrame``. Grouped tables are one hash
aggregate with a partial (map-side) stage, so the few plant, line and shift
keys never concentrate raw rows in one task. Keys are compared as stored and a
null key forms its own group. Measures shared by several tables are defined
once below.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import mean2, percent2, round_half_up
from shopfloor.settings import FAILED, HEALTHY, PIPELINE_NAME, StatusThresholds

# Relative standard deviation of the HyperLogLog++ sketches behind approximate
# distinct counts (2^11 registers): well inside a 10% error bound.
DEFAULT_RSD = 0.02

FEATURE_COLUMNS = [
    "event_timestamp",
    "machine_id",
    "plant",
    "production_line",
    "shift",
    "product_type",
    "rpm",
    "torque",
    "tool_wear",
    "air_temperature",
    "process_temperature",
    "temperature_delta",
    "maintenance_status",
    "machine_status",
    "machine_failure",
    "failure_type",
]

ALERT_COLUMNS = [
    "event_timestamp",
    "plant",
    "production_line",
    "machine_id",
    "tool_wear",
    "temperature_delta",
    "maintenance_status",
    "machine_status",
    "failure_type",
]


def rows() -> Column:
    """Number of rows, repeats included."""
    return F.count(F.lit(1))


def failures() -> Column:
    """Sum of machine_failure ignoring nulls (a 2 adds two); null if all null."""
    return F.sum("machine_failure").cast("bigint")


def failure_rate() -> Column:
    """failures / rows * 100, rounded half-up to two decimals."""
    return percent2(failures(), rows())


def approx_distinct(col: str, rsd: float = DEFAULT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values of ``col``."""
    return F.approx_count_distinct(col, rsd)


def latest_reading() -> Column:
    """The latest reading's statuses: greatest event time (null lowest), then
    partition, then offset. Rows tied on all three are copies of one message,
    so the result does not depend on arrival or processing order."""
    return F.max(
        F.struct(
            F.col("event_timestamp"),
            F.col("kafka_partition"),
            F.col("kafka_offset"),
            F.col("maintenance_status"),
            F.col("machine_status"),
        )
    )


def needs_attention() -> Column:
    """Latest status is not healthy, or the machine last reported a failure."""
    return (F.col("maintenance_status") != HEALTHY) | (F.col("machine_status") == FAILED)


def plant_kpis(silver: DataFrame) -> DataFrame:
    """Every per-plant measure in one aggregate; plant_performance and oee are
    projections of it, so a stream keeps one state store for both."""
    running = F.count_if(F.col("machine_failure") == 0)
    return silver.groupBy("plant").agg(
        rows().alias("production_count"),
        failures().alias("failure_count"),
        mean2("rpm").alias("avg_rpm"),
        mean2("torque").alias("avg_torque"),
        mean2("tool_wear").alias("avg_tool_wear"),
        mean2("temperature_delta").alias("avg_temperature_delta"),
        failure_rate().alias("failure_rate"),
        running.alias("running_events"),
        percent2(running, rows()).alias("availability"),
    )


def plant_performance_view(plants: DataFrame) -> DataFrame:
    return plants.select(
        "plant", "production_count", "failure_count", "avg_rpm", "avg_torque",
        "avg_tool_wear", "avg_temperature_delta", "failure_rate",
    )


def oee_view(plants: DataFrame) -> DataFrame:
    return plants.select(
        "plant",
        F.col("production_count").alias("total_events"),
        "running_events",
        F.col("avg_rpm").alias("performance"),
        F.col("avg_tool_wear").alias("quality_proxy"),
        "availability",
    )


def plant_performance(silver: DataFrame) -> DataFrame:
    """Per plant: output, failures, mean operating conditions and failure rate."""
    return plant_performance_view(plant_kpis(silver))


def production_line_performance(silver: DataFrame) -> DataFrame:
    """Per plant and line (line names repeat across plants)."""
    return silver.groupBy("plant", "production_line").agg(
        rows().alias("production_count"),
        failures().alias("failure_count"),
        mean2("rpm").alias("avg_rpm"),
        mean2("torque").alias("avg_torque"),
        mean2("tool_wear").alias("avg_tool_wear"),
        failure_rate().alias("failure_rate"),
    )


def machine_health(silver: DataFrame) -> DataFrame:
    """Per machine and plant: last reading time, mean wear and heat, latest statuses."""
    return (
        silver.groupBy("machine_id", "plant")
        .agg(
            F.max("event_timestamp").alias("last_seen"),
            mean2("tool_wear").alias("avg_tool_wear"),
            mean2("temperature_delta").alias("avg_temperature_delta"),
            latest_reading().alias("_latest"),
        )
        .select(
            "machine_id",
            "plant",
            "last_seen",
            "avg_tool_wear",
            "avg_temperature_delta",
            F.col("_latest.maintenance_status").alias("maintenance_status"),
            F.col("_latest.machine_status").alias("machine_status"),
        )
    )


def maintenance_dashboard(silver: DataFrame) -> DataFrame:
    """Machine health rows that need attention (a subset of machine_health)."""
    return attention_rows(machine_health(silver))


def attention_rows(health: DataFrame) -> DataFrame:
    """Filter health or peak rows down to machines that need attention."""
    return health.filter(needs_attention())


def shift_performance(silver: DataFrame) -> DataFrame:
    """Per shift label as stored."""
    return silver.groupBy("shift").agg(
        rows().alias("production_count"),
        failures().alias("failure_count"),
        mean2("rpm").alias("avg_rpm"),
        mean2("torque").alias("avg_torque"),
        mean2("tool_wear").alias("avg_tool_wear"),
        failure_rate().alias("failure_rate"),
    )


def product_quality(silver: DataFrame) -> DataFrame:
    """Per product type."""
    return silver.groupBy("product_type").agg(
        rows().alias("production_count"),
        failures().alias("failure_count"),
        mean2("temperature_delta").alias("avg_temperature_delta"),
        mean2("tool_wear").alias("avg_tool_wear"),
        failure_rate().alias("failure_rate"),
    )


def failed_rows(silver: DataFrame) -> DataFrame:
    """Rows whose machine_failure is exactly 1."""
    return silver.filter(F.col("machine_failure") == 1)


def failure_summary(silver: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per failure type among failed rows: count, approximate machines, mean wear and heat."""
    return failed_rows(silver).groupBy("failure_type").agg(
        rows().alias("failure_count"),
        approx_distinct("machine_id", rsd).alias("machines_affected"),
        mean2("tool_wear").alias("avg_tool_wear"),
        mean2("temperature_delta").alias("avg_temperature_delta"),
    )


def ml_feature_store(silver: DataFrame) -> DataFrame:
    """One feature row per clean event, values unchanged."""
    return silver.select(*FEATURE_COLUMNS)


def fleet_kpis(silver: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Every fleet-wide measure in one global aggregate (one row, also for
    empty input); executive_dashboard and processing_metrics are projections."""
    return silver.agg(
        rows().alias("total_production"),
        approx_distinct("machine_id", rsd).alias("total_machines"),
        approx_distinct("plant", rsd).alias("plants"),
        approx_distinct("production_line", rsd).alias("production_lines"),
        failures().alias("total_failures"),
        mean2("rpm").alias("avg_rpm"),
        mean2("torque").alias("avg_torque"),
        mean2("tool_wear").alias("avg_tool_wear"),
        mean2("temperature_delta").alias("avg_temperature_delta"),
        failure_rate().alias("failure_rate"),
    )


def executive_view(fleet: DataFrame, clock: Column | None = None) -> DataFrame:
    clock = clock if clock is not None else F.current_timestamp()
    return fleet.select(
        "total_production", "total_machines", "plants", "production_lines", "total_failures",
        "avg_rpm", "avg_torque", "avg_tool_wear", "avg_temperature_delta", "failure_rate",
        clock.alias("report_generated"),
    )


def processing_view(fleet: DataFrame, clock: Column | None = None) -> DataFrame:
    clock = clock if clock is not None else F.current_timestamp()
    return fleet.select(
        F.col("total_production").alias("records_processed"),
        F.col("total_machines").alias("unique_machines"),
        "plants",
        "production_lines",
        F.col("total_failures").alias("failed_records"),
        "avg_temperature_delta",
        F.lit(PIPELINE_NAME).alias("pipeline_name"),
        clock.alias("processed_time"),
    )


def executive_dashboard(
    silver: DataFrame, rsd: float = DEFAULT_RSD, clock: Column | None = None
) -> DataFrame:
    """One fleet headline row (also for empty input)."""
    return executive_view(fleet_kpis(silver, rsd), clock)


def processing_metrics(
    silver: DataFrame, rsd: float = DEFAULT_RSD, clock: Column | None = None
) -> DataFrame:
    """One row of gold-layer processing metrics (also for empty input)."""
    return processing_view(fleet_kpis(silver, rsd), clock)


def alert_condition(status: StatusThresholds = StatusThresholds()) -> Column:
    """High wear, high heat difference (unrounded) or a failure; a null term
    does not stop another from matching."""
    return (
        (F.col("tool_wear") >= status.alert_tool_wear)
        | (F.col("temperature_delta") >= status.alert_temperature_delta)
        | (F.col("machine_failure") == 1)
    )


def maintenance_alerts(silver: DataFrame, status: StatusThresholds = StatusThresholds()) -> DataFrame:
    """One alert row per clean event that needs maintenance attention."""
    return silver.filter(alert_condition(status)).select(*ALERT_COLUMNS)


def oee(silver: DataFrame) -> DataFrame:
    """Per plant availability proxy. No product of the three figures is formed."""
    return oee_view(plant_kpis(silver))


# Cells that every grouped gold table but machine health adds up from. Their number depends on the
# plants, lines and labels in use, not on the number of events.
CELL_KEYS = ("plant", "production_line", "shift", "product_type", "failure_type", "machine_failure")
AVERAGED = ("rpm", "torque", "tool_wear", "temperature_delta")


def event_cells(clean: DataFrame) -> DataFrame:
    """Counts, sums and a sketch of the machines per combination of ``CELL_KEYS``.

    One aggregate over the clean rows serves eight gold tables; the views in
    ``CELL_VIEWS`` add up its few rows.
    """
    sums = [F.sum(F.col(c).cast("double")).alias(f"{c}_sum") for c in AVERAGED]
    counts = [F.count(c).alias(f"{c}_count") for c in AVERAGED]
    # Sketches skip empty text, and an empty machine id is a value, hence the prefix.
    machines = F.hll_sketch_agg(F.concat(F.lit("m"), "machine_id")).alias("machines")
    return clean.groupBy(*CELL_KEYS).agg(rows().alias("events"), *sums, *counts, machines)


def add_up(cells: DataFrame, *keys: str) -> DataFrame:
    """Every measure of the gold tables per ``keys``; without keys one row, also for no cells."""
    running = F.sum(F.when(F.col("machine_failure") == 0, F.col("events")).otherwise(0))
    means = [round_half_up(F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count"))).alias(f"avg_{c}") for c in AVERAGED]
    failed = F.sum(F.col("machine_failure") * F.col("events"))
    events = F.coalesce(F.sum("events"), F.lit(0))
    return cells.groupBy(*keys).agg(
        events.alias("production_count"),
        failed.alias("failure_count"),
        *means,
        percent2(failed, events).alias("failure_rate"),
        running.alias("running_events"),
        percent2(running, events).alias("availability"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("machines")), F.lit(0)).alias("machines"),
        approx_distinct("plant").alias("plants"),
        approx_distinct("production_line").alias("production_lines"),
    )


def _fleet(cells: DataFrame) -> DataFrame:
    return add_up(cells).withColumnsRenamed(
        {"production_count": "total_production", "failure_count": "total_failures", "machines": "total_machines"}
    )


# Gold tables as views of the shared cells.
CELL_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "plant_performance": lambda cells: plant_performance_view(add_up(cells, "plant")),
    "oee": lambda cells: oee_view(add_up(cells, "plant")),
    "production_line_performance": lambda cells: add_up(cells, "plant", "production_line").select(
        "plant", "production_line", "production_count", "failure_count", "avg_rpm", "avg_torque", "avg_tool_wear", "failure_rate"
    ),
    "shift_performance": lambda cells: add_up(cells, "shift").select(
        "shift", "production_count", "failure_count", "avg_rpm", "avg_torque", "avg_tool_wear", "failure_rate"
    ),
    "product_quality": lambda cells: add_up(cells, "product_type").select(
        "product_type", "production_count", "failure_count", "avg_temperature_delta", "avg_tool_wear", "failure_rate"
    ),
    "failure_summary": lambda cells: add_up(failed_rows(cells), "failure_type").select(
        "failure_type",
        F.col("production_count").alias("failure_count"),
        F.col("machines").alias("machines_affected"),
        "avg_tool_wear",
        "avg_temperature_delta",
    ),
    "executive_dashboard": lambda cells: executive_view(_fleet(cells)),
    "processing_metrics": lambda cells: processing_view(_fleet(cells)),
}
