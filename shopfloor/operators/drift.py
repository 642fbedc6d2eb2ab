"""How far live readings have moved from the historic sensor file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.tables import staged

MEASUREMENTS = ("air_temperature", "process_temperature", "rpm", "torque", "tool_wear")
SERIES = ("product_type", "measurement")


def _values(readings: DataFrame, month: Column) -> DataFrame:
    """A row per reading and measurement; a value that is missing or NaN is null."""
    number = lambda name: F.col(name).cast("double")
    measured = [F.struct(F.lit(m).alias("measurement"), F.when(~F.isnan(number(m)), number(m)).alias("value")) for m in MEASUREMENTS]
    return readings.where("product_type IS NOT NULL").select(month.cast("date").alias("month"), "product_type", F.inline(F.array(*measured)))


def drift_report(clean: DataFrame, historic: DataFrame) -> DataFrame:
    """Per month, product type and measurement, the exact Kolmogorov-Smirnov distance to the historic readings.

    That is the greatest difference between the shares of live and of historic values up to any
    number: 0 if both are spread alike, 1 if they don't overlap, null if either side has no values.
    Live readings without an event time or product type are left out.

    Equal values are counted first. The counts are cut into slices of neighbouring values, and what lies
    below a slice is carried into it from one row per slice and month, so no product type is sorted in one task.
    Between two live values only the historic share grows, so it is enough to compare just before and at each live value.
    """
    live = _values(clean.where("event_timestamp IS NOT NULL"), F.trunc("event_timestamp", "month"))
    counts = live.unionByName(_values(historic, F.lit(None))).groupBy(*SERIES, "value", "month").agg(F.count("value").alias("n"))
    # Slices are numbered in order of value; they are written, since a second sampling could cut them elsewhere.
    sliced = counts.repartitionByRange(*SERIES, "value").withColumn("slice", F.spark_partition_id())
    sliced = staged(sliced, "drift-values").withColumn("old", F.when(F.col("month").isNull(), F.col("n")).otherwise(0))

    series, months = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES, "month")
    below = lambda count, window: F.coalesce(F.sum(count).over(window.orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = (
        sliced.groupBy(*SERIES, "slice", "month")
        .agg(F.sum("n").alias("n"), F.sum("old").alias("old"))
        .select(
            *SERIES, "slice", "month",
            below("n", months).alias("live_below"), F.sum("n").over(months).alias("live_readings"),
            below("old", series).alias("old_below"), F.sum("old").over(series).alias("historic_readings"),
        )
        .where("month IS NOT NULL")
    )
    in_slice = Window.partitionBy(*SERIES, "slice").orderBy("value")
    counted = sliced.select(
        *SERIES, "slice", "month", "n",
        F.sum("old").over(in_slice).alias("old_to"),
        F.sum("old").over(in_slice.rangeBetween(Window.currentRow, Window.currentRow)).alias("old_at"),
        F.sum("n").over(Window.partitionBy(*SERIES, "slice", "month").orderBy("value")).alias("live_to"),
    )
    live_to, old_to = F.col("live_below") + F.col("live_to"), F.col("old_below") + F.col("old_to")
    gap = lambda new, old: F.abs(F.try_divide(new, F.col("live_readings")) - F.try_divide(old, F.col("historic_readings")))
    return (
        counted.join(carried, [*SERIES, "slice", "month"])
        .groupBy("month", *SERIES)
        .agg(
            F.max("live_readings").alias("live_readings"), F.max("historic_readings").alias("historic_readings"),
            F.max(F.greatest(gap(live_to, old_to), gap(live_to - F.col("n"), old_to - F.col("old_at")))).alias("distance"),
        )
    )
