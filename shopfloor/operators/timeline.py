"""Readings in time order: status histories, tool cycles, coming failures, trends, lags and first landings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import percent2
from shopfloor.operators.kpis import failures, rows
from shopfloor.sources.tables import staged

#: Order of a machine's readings; rows equal in all four are copies of one landing.
READING_ORDER = ("event_timestamp", "kafka_partition", "kafka_offset", "ingestion_timestamp")
#: Sketch accuracy of the lag percentiles: ranks are off by at most n / 10,000.
LAG_ACCURACY = 10_000


#: Readings without an event time are sliced by this many offsets of a topic partition, as a number of bits.
OFFSET_BITS = 16


def _hour() -> Column:
    """Slice of a machine's readings: one machine can send a tenth of all rows, so none is sorted as a whole."""
    return F.date_trunc("hour", "event_timestamp").alias("hour")


def status_history(silver: DataFrame) -> DataFrame:
    """Each reading with the wear band of the one before it on the same machine and plant.

    A single machine can send a tenth of all readings, so a history is sorted
    in slices, each its own group: an hour, or for readings without an event
    time a range of offsets. The last band of every slice is
    carried into the next one that has readings.
    """
    # Structs compare null fields as equal, so a null plant or time joins like any value.
    untimed = F.col("event_timestamp").isNull()
    readings = silver.select(
        "machine_id", "plant", *READING_ORDER, "maintenance_status", "machine_status",
        F.struct(
            "machine_id", "plant", _hour(),
            F.when(untimed, F.col("kafka_partition")).alias("topic_partition"),
            F.when(untimed, F.shiftright("kafka_offset", OFFSET_BITS)).alias("offsets"),
        ).alias("slice"),
    )
    last = readings.groupBy("slice").agg(F.max(F.struct(*READING_ORDER, "maintenance_status")).alias("last"))
    slices = Window.partitionBy("slice.machine_id", "slice.plant").orderBy("slice.hour", "slice.topic_partition", "slice.offsets")
    carried = last.select("slice", F.lag("last.maintenance_status").over(slices).alias("carried"))
    before = F.lag("maintenance_status").over(Window.partitionBy("slice").orderBy(*READING_ORDER))
    previous = F.coalesce("before", "carried")
    return (
        readings.withColumn("before", before)
        .join(carried, "slice")
        .select(
            "machine_id", "plant", *READING_ORDER, "maintenance_status", "machine_status",
            previous.alias("previous_maintenance_status"),
            F.coalesce(previous != F.col("maintenance_status"), F.lit(False)).alias("band_changed"),
        )
    )


def tool_cycles(silver: DataFrame) -> DataFrame:
    """One row per tool that a machine used: when, how worn it was at the end, its readings and failures.

    A tool is new where wear is lower than at the machine's reading before, in
    any plant. Readings without an event time or wear are left out.

    Cycles are cut within each hour first. What an hour adds to the machine's count, and whether its
    first piece goes on with the tool of the hour before, follow from one row per hour. So
    a machine's readings never meet in one task.
    """
    worn = silver.where("event_timestamp IS NOT NULL AND tool_wear IS NOT NULL")
    readings = worn.select("machine_id", *READING_ORDER, "tool_wear", (F.col("machine_failure") == 1).alias("failed"), _hour())
    in_hour = Window.partitionBy("machine_id", "hour").orderBy(*READING_ORDER)
    changed = F.coalesce(F.col("tool_wear") < F.lag("tool_wear").over(in_hour), F.lit(False))
    piece = F.sum(F.col("changed").cast("long")).over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reading = F.struct(*READING_ORDER, "tool_wear")
    pieces = (
        readings.withColumn("changed", changed)
        .withColumn("piece", piece)
        .groupBy("machine_id", "hour", "piece")
        .agg(F.min(reading).alias("first"), F.max(reading).alias("last"), rows().alias("readings"), F.count_if("failed").alias("failures"))
    )
    pieces = staged(pieces, "tool-pieces")
    hours = pieces.groupBy("machine_id", "hour").agg(
        F.max("piece").alias("changes"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    by_hour = Window.partitionBy("machine_id").orderBy("hour")
    starts = F.coalesce(F.col("first.tool_wear") < F.lag("last.tool_wear").over(by_hour), F.lit(True)).cast("long")
    begun = F.sum(F.col("starts") + F.col("changes")).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = hours.withColumn("starts", starts).select("machine_id", "hour", (begun - F.col("changes")).alias("number"))
    return (
        pieces.join(numbered, ["machine_id", "hour"])
        .groupBy("machine_id", (F.col("number") + F.col("piece")).alias("cycle"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"), F.sum("failures").alias("failures"))
        .select(
            "machine_id", "cycle",
            F.col("first.event_timestamp").alias("first_reading"), F.col("last.event_timestamp").alias("last_reading"),
            F.col("last.tool_wear").alias("final_wear"), "readings", "failures",
        )
    )


def order_trace(silver: DataFrame) -> DataFrame:
    """One row per production order: its time span, where, on what and by whom it was made, its readings and failures.

    A message that was landed more than once counts once, as it landed first. Lists are
    sorted and hold each stored value once; an order without any has an empty list.
    """
    failed = F.col("machine_failure") == 1
    listed = lambda value: F.array_sort(F.collect_set(value))
    return (
        first_landings(silver.where("production_order IS NOT NULL"))
        .groupBy("production_order")
        .agg(
            F.min("event_timestamp").alias("first_reading"), F.max("event_timestamp").alias("last_reading"),
            listed("plant").alias("plants"), listed("work_center").alias("work_centers"),
            listed("machine_id").alias("machines"), listed("operator_id").alias("operators"),
            rows().alias("readings"), F.count_if(failed).alias("failures"), listed(F.when(failed, F.col("failure_type"))).alias("failure_types"),
        )
    )


#: Columns of a reading that a failure model learns from.
LABELLED_READING = (
    "event_timestamp", "machine_id", "plant", "product_type", "air_temperature", "process_temperature",
    "temperature_delta", "rpm", "torque", "tool_wear", "machine_failure",
)


def time_to_failure(silver: DataFrame, columns: Sequence[str] = LABELLED_READING) -> DataFrame:
    """``columns`` of each reading with its machine's next failure after it, in any plant, and the hours until then.

    A failed reading looks ahead to the next failure, not to itself. Readings without an
    event time are left out. ``columns`` include the machine, the event time and the failure flag.

    The search runs within each hour of a machine; the first failure of every hour is
    carried back to the hours before it, so a machine's readings never meet in one task.
    """
    readings = silver.where("event_timestamp IS NOT NULL").select(*columns, _hour())
    failed_at = F.when(F.col("machine_failure") == 1, F.col("event_timestamp"))
    # From the latest reading back, so that the earliest failure so far is kept as a running value.
    later_hours = Window.partitionBy("machine_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = readings.groupBy("machine_id", "hour").agg(F.min(failed_at).alias("first_failure"))
    carried = hours.select("machine_id", "hour", F.min("first_failure").over(later_hours).alias("carried"))
    later = Window.partitionBy("machine_id", "hour").orderBy(F.desc(F.unix_micros("event_timestamp"))).rangeBetween(Window.unboundedPreceding, -1)
    next_failure = F.coalesce("within", "carried")
    return (
        readings.withColumn("within", F.min(failed_at).over(later))
        .join(carried, ["machine_id", "hour"])
        .select(*columns, next_failure.alias("next_failure"), (_seconds("event_timestamp", next_failure) / 3600).alias("hours_to_failure"))
    )


def newly_failing(silver: DataFrame) -> DataFrame:
    """Per week from Monday: machines that fail in it, those that did not fail the week before, and those that recovered.

    Recovered machines failed the week before and report without failing in this one.
    Readings are reduced to one row per machine and week first. Readings without an event time are left out.
    """
    week = F.to_date(F.date_trunc("week", "event_timestamp")).alias("week")
    weeks = silver.where("event_timestamp IS NOT NULL").groupBy("machine_id", week)
    weeks = weeks.agg(F.coalesce(F.max(F.col("machine_failure") == 1), F.lit(False)).alias("fails"))
    before = F.lag(F.struct("week", "fails")).over(Window.partitionBy("machine_id").orderBy("week"))
    failed_before = F.coalesce(before["fails"] & (before["week"] == F.date_sub("week", 7)), F.lit(False))
    return (
        weeks.withColumn("failed_before", failed_before)
        .groupBy("week")
        .agg(
            F.count_if("fails").alias("failing"),
            F.count_if(F.col("fails") & ~F.col("failed_before")).alias("newly_failing"),
            F.count_if(~F.col("fails") & F.col("failed_before")).alias("recovered"),
        )
    )


def failure_trend(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily failure rate per plant and line beside the rate of the ``days`` calendar days before.

    Rows are counted per day first, so the window only sees a line's days.
    Readings without an event time belong to no day and are left out.
    """
    daily = (
        silver.where(F.col("event_timestamp").isNotNull())
        .groupBy("plant", "production_line", F.to_date("event_timestamp").alias("day"))
        .agg(rows().alias("production_count"), failures().alias("failure_count"))
    )
    earlier = (
        Window.partitionBy("plant", "production_line").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    prior_count = F.coalesce(F.sum("production_count").over(earlier), F.lit(0))
    return daily.select(
        "plant", "production_line", "day", "production_count", "failure_count",
        percent2(F.col("failure_count"), F.col("production_count")).alias("failure_rate"),
        prior_count.alias("prior_production_count"),
        percent2(F.sum("failure_count").over(earlier), prior_count).alias("prior_failure_rate"),
    )


def _seconds(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def lag_report(timed: DataFrame) -> DataFrame:
    """Per broker day: messages, and median and 99th percentile seconds to the broker and to the table.

    ``timed`` holds raw events with their ``event_timestamp``. Negative lags
    count; a missing time gives no lag. Percentiles are approximate and merge
    from small sketches.
    """
    lags = timed.select(
        F.to_date("kafka_timestamp").alias("day"),
        _seconds("event_timestamp", "kafka_timestamp").alias("event_lag"),
        _seconds("kafka_timestamp", "ingestion_timestamp").alias("landing_lag"),
    )
    ranks = [F.percentile_approx(lag, [0.5, 0.99], LAG_ACCURACY).alias(lag) for lag in ("event_lag", "landing_lag")]
    return lags.groupBy("day").agg(rows().alias("messages"), *ranks).select(
        "day", "messages",
        *[F.get(lag, F.lit(i)).alias(f"{lag}_{name}") for lag in ("event_lag", "landing_lag") for i, name in enumerate(("p50", "p99"))],
    )


def first_landings(bronze: DataFrame) -> DataFrame:
    """Each topic message once, as it landed first; a missing landing time counts as latest."""
    landings = Window.partitionBy("kafka_partition", "kafka_offset").orderBy(F.col("ingestion_timestamp").asc_nulls_last())
    return bronze.withColumn("landing", F.row_number().over(landings)).where("landing = 1").drop("landing")
