"""Daily summaries of each measurement, and quartiles over any span of days from them alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASUREMENTS = ("air_temperature", "process_temperature", "temperature_delta", "rpm", "torque", "tool_wear")
#: Size of a quantile sketch. At this size a rank is off by about 0.3 % of the readings, and a summary has at most 20 KB.
SKETCH_SIZE = 1600
QUARTILES = (0.25, 0.5, 0.75)


def daily_sketches(clean: DataFrame) -> DataFrame:
    """One row per day of event time, with a count and a quantile sketch for each measurement.

    Nulls and NaN are left out, readings without an event time too. Sketches merge, so a
    running stream adds late readings to their day without reading that day again.
    """

    def summary(name: str) -> Column:
        value = F.col(name).cast("double")
        known = F.when(~F.isnan(value), value)
        return F.struct(F.count(known).alias("readings"), F.kll_sketch_agg_double(known, SKETCH_SIZE).alias("sketch")).alias(name)

    timed = clean.where("event_timestamp IS NOT NULL")
    return timed.groupBy(F.to_date("event_timestamp").alias("day")).agg(*map(summary, MEASUREMENTS))


def daily_summaries(sketches: DataFrame) -> DataFrame:
    """The sketches with a row per measurement and day: measurement, day, readings and sketch."""
    rows = F.array(*(F.struct(F.lit(name).alias("measurement"), "day", f"{name}.readings", f"{name}.sketch") for name in MEASUREMENTS))
    return sketches.select(F.inline(rows))


def quartiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each measurement and day, the quartiles of that day and the calendar days before it, ``days`` in all.

    Returns measurement, day, the exact number of readings, and p25, p50 and p75, each one of
    the values read; null without readings. Only the summaries are read.
    """
    span = Window.partitionBy("measurement").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = summaries.select(
        "measurement", "day", F.sum("readings").over(span).alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(span).alias("sketch")
    )
    ranks = F.array(*map(F.lit, QUARTILES))
    found = merged.withColumn("found", F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)))
    return found.select("measurement", "day", "readings", *(F.get("found", F.lit(i)).alias(f"p{100 * q:.0f}") for i, q in enumerate(QUARTILES)))
