"""Figures behind the dashboard: headline numbers and chart inputs.

Each returns a DataFrame; nothing is drawn and nothing is collected.
Fleet-wide totals that a chart divides by are scalar subqueries over the
already aggregated table, so they cost one small extra job, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import kpis, variants

HISTOGRAM_BINS = 25

# Availability gauge bands: (label, exclusive upper bound); the last band is open.
AVAILABILITY_BANDS = (("0-60", 60.0), ("60-85", 85.0), ("85-100", None))


def headline_kpis(silver: DataFrame) -> DataFrame:
    """Total output, failures, failure rate and (approximate) machine count."""
    return kpis.executive_dashboard(silver).select(
        "total_production", "total_failures", "failure_rate", "total_machines"
    )


def plant_comparison(silver: DataFrame) -> DataFrame:
    """Per plant output and failure rate."""
    return kpis.plant_performance(silver).select("plant", "production_count", "failure_rate")


def failure_share(silver: DataFrame) -> DataFrame:
    """Each failure type's unrounded percentage of all recorded failures."""
    counts = variants.failure_counts(silver)
    total = counts.select(F.sum("failure_count")).scalar()
    return counts.select(
        "failure_type", "failure_count", (F.col("failure_count") / total * F.lit(100.0)).alias("share_pct")
    )


def availability_band(availability) -> F.Column:
    """Gauge band of an availability percentage; a boundary value takes the higher band."""
    expr = None
    for label, upper in AVAILABILITY_BANDS:
        cond = availability < upper if upper is not None else availability.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def fleet_availability(silver: DataFrame) -> DataFrame:
    """Unweighted mean of the plants' rounded availability, and its band."""
    return (
        kpis.oee(silver)
        .agg(F.avg("availability").alias("availability"))
        .withColumn("band", availability_band(F.col("availability")))
    )


def wear_heat_scatter(silver: DataFrame) -> DataFrame:
    """Mean wear against mean heat difference per machine and plant."""
    return kpis.machine_health(silver).select(
        "machine_id", "avg_tool_wear", "avg_temperature_delta", "maintenance_status"
    )


def histogram(values: DataFrame, col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``.

    Bin k covers [lo + (k-1)w, lo + kw) with w = (hi - lo) / bins; the maximum
    falls in the last bin, and a zero range puts every value in bin 1. The
    range is one scalar subquery over ``values``; binning is a per-row
    expression followed by one small aggregate.
    """
    v = F.col(col)
    present = values.select(v.cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = present.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((F.col("v") - lo) / width).cast("int") + F.lit(1)
    # Correct the estimate against the same boundary expressions reported below.
    fixed = (
        F.when(F.col("v") >= lo + guess * width, guess + 1)
        .when(F.col("v") < lo + (guess - 1) * width, guess - 1)
        .otherwise(guess)
    )
    binned = present.withColumn(
        "bin",
        F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))).cast("int"),
    )
    return (
        binned.groupBy("bin")
        .agg(F.count(F.lit(1)).alias("machines"))
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"),
            "machines",
        )
    )


def wear_histogram(silver: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of machines' mean tool wear."""
    return histogram(kpis.machine_health(silver), "avg_tool_wear", bins)
