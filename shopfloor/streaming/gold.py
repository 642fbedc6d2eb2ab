"""Keep the gold tables current from a stream of clean rows.

Tables share streaming aggregates, and therefore state stores and scans of
the input. The full refresh (:func:`start_gold`) runs two: the event cells
behind the plant, line, shift, product, failure-type and fleet
tables, and machine health with its watch list. Jobs that keep a single table
use the smaller groups in ``SNAPSHOT_GROUPS``. Each aggregate runs in complete
mode and rewrites its snapshot tables after every micro-batch; the two
row-level logs are checkpointed appends. State never expires, as the KPIs
cover all time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators import kpis, measurements, silence
from shopfloor.operators.quality import rejected_counts
from shopfloor.sources.snapshots import snapshot_stream
from shopfloor.sources.tables import append_stream

Projection = Callable[[DataFrame], DataFrame]


def _same(df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class SnapshotGroup:
    """One streaming aggregate and the snapshot tables projected from it."""

    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    tables: dict[str, Projection]


def cardinality_state(clean: DataFrame) -> DataFrame:
    """Row counts per distinct machine, plant and line value.

    Keeping one state row per distinct value spreads the state over the
    shuffle partitions, where a set of all values would sit in one row."""
    kinds = F.array(
        F.struct(F.lit("machine").alias("kind"), F.col("machine_id").alias("value")),
        F.struct(F.lit("plant").alias("kind"), F.col("plant").alias("value")),
        F.struct(F.lit("line").alias("kind"), F.col("production_line").alias("value")),
    )
    return clean.select(F.inline(kinds)).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def cardinality_view(state: DataFrame) -> DataFrame:
    """The one-row exact cardinalities from the per-value counts."""
    kind, value = F.col("kind"), F.col("value")
    return state.agg(
        F.coalesce(F.sum(F.when(kind == "machine", F.col("rows"))), F.lit(0)).cast("bigint").alias("records_processed"),
        F.count_if((kind == "machine") & value.isNotNull()).alias("unique_machines"),
        F.count_if((kind == "plant") & value.isNotNull()).alias("plants"),
        F.count_if((kind == "line") & value.isNotNull()).alias("production_lines"),
    )


CELL_GROUP = SnapshotGroup("cells", kpis.event_cells, dict(kpis.CELL_VIEWS))

SNAPSHOT_GROUPS = (
    SnapshotGroup(
        "plants",
        kpis.plant_kpis,
        {"plant_performance": kpis.plant_performance_view, "oee": kpis.oee_view},
    ),
    SnapshotGroup("lines", kpis.production_line_performance, {"production_line_performance": _same}),
    SnapshotGroup(
        "machines",
        kpis.machine_health,
        {"machine_health": _same, "maintenance_dashboard": kpis.attention_rows},
    ),
    SnapshotGroup("shifts", kpis.shift_performance, {"shift_performance": _same}),
    SnapshotGroup("products", kpis.product_quality, {"product_quality": _same}),
    SnapshotGroup("failures", kpis.failure_summary, {"failure_summary": _same}),
    SnapshotGroup(
        "fleet",
        kpis.fleet_kpis,
        {"executive_dashboard": kpis.executive_view, "processing_metrics": kpis.processing_view},
    ),
)
QUALITY_MONITOR = SnapshotGroup("quality", rejected_counts, {"quality_reason_counts": _same})
CARDINALITIES = SnapshotGroup("cardinalities", cardinality_state, {"exact_cardinalities": cardinality_view})
MEASUREMENT_SUMMARIES = SnapshotGroup("measurements", measurements.daily_sketches, {"measurement_summaries": measurements.daily_summaries})
# The alerts read the contacts twice; with both tables kept, the aggregate is staged first.
SILENT_MACHINES = SnapshotGroup("silence", silence.contacts, {"machine_contacts": _same, "silent_machine_alerts": silence.silences})
# Groups the full refresh runs: eight tables add up the shared cells;
# machine health (sort-based, per machine) keeps its own.
REFRESH_GROUPS = (CELL_GROUP,) + tuple(g for g in SNAPSHOT_GROUPS if g.name == "machines")

LOG_TABLES: dict[str, Projection] = {
    "ml_feature_store": kpis.ml_feature_store,
    "maintenance_alerts": kpis.maintenance_alerts,
}
GOLD_TABLES = tuple(t for g in SNAPSHOT_GROUPS for t in g.tables) + tuple(LOG_TABLES)


@dataclass
class GoldRefresh:
    """Handles of the running gold queries."""

    spark: SparkSession
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_termination(self) -> None:
        for q in self.queries.values():
            q.awaitTermination()

    def await_any_then_stop(self) -> None:
        """Block until one query ends (finished or failed), then stop the rest."""
        try:
            self.spark.streams.awaitAnyTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()


def start_group(
    clean: DataFrame,
    group: SnapshotGroup,
    gold_root: str,
    checkpoint_root: str,
    tables: set[str] | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
    keep: int = 3,
) -> StreamingQuery | None:
    """Start one shared aggregate writing the selected snapshot tables."""
    chosen = {t: p for t, p in group.tables.items() if tables is None or t in tables}
    if not chosen:
        return None
    outputs = {t: (f"{gold_root}/{t}", proj) for t, proj in chosen.items()}
    return snapshot_stream(
        group.aggregate(clean),
        outputs,
        f"{checkpoint_root}/{group.name}",
        fmt=fmt,
        keep=keep,
        trigger=trigger,
        query_name=f"gold_{group.name}",
    )


def start_gold(
    clean: DataFrame,
    gold_root: str,
    checkpoint_root: str,
    tables: set[str] | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
    keep: int = 3,
) -> GoldRefresh:
    """Start the gold queries over a stream of clean rows (all tables by default)."""
    refresh = GoldRefresh(clean.sparkSession)
    for group in REFRESH_GROUPS:
        q = start_group(clean, group, gold_root, checkpoint_root, tables, trigger, fmt, keep)
        if q is not None:
            refresh.queries[group.name] = q
    for name, build in LOG_TABLES.items():
        if tables is None or name in tables:
            refresh.queries[name] = append_stream(
                build(clean), f"{gold_root}/{name}", f"{checkpoint_root}/{name}", fmt, trigger, f"gold_{name}"
            )
    return refresh
