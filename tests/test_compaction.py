"""Compacted clean events hold the same rows in fewer files, between and after micro-batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopfloor.plans.layers import clean_events, raw_events
from shopfloor.plans.streams import validate
from shopfloor.schema import SILVER
from shopfloor.sources.compaction import compact, machine_day, read_compacted
from shopfloor.streaming.silver import stored_stream


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_keeps_rows_streams_and_lookups(spark, odd, scratch):
    raw, table, compacted = f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/compacted"
    assert read_compacted(spark, table, compacted).count() == 0 and compact(spark, table, compacted) is None
    parts = raw_events(spark, odd).repartition(12, "kafka_offset").cache()
    followed = f"{scratch}/followed"

    def follow():
        """A stream that follows the table, stopped and resumed."""
        rows = stored_stream(spark, table).writeStream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True)
        rows.format("parquet").start(followed).awaitTermination()

    for half in (0, 1):
        parts.where(F.col("kafka_partition") % 2 == half).write.mode("append").parquet(raw)
        validate(spark, raw, scratch, batch_files=2)
        stored = spark.read.schema(SILVER).parquet(table)
        assert same(read_compacted(spark, table, compacted), stored)
        small = len(stored.inputFiles())
        run = compact(spark, table, compacted, rows_per_file=2000)
        assert len(spark.read.parquet(f"{run}/events").inputFiles()) < small
        assert same(read_compacted(spark, table, compacted), stored) and compact(spark, table, compacted) is None
        follow()
    expected = clean_events(spark, odd)
    assert same(read_compacted(spark, table, compacted), expected) and same(spark.read.schema(SILVER).parquet(followed), expected)

    files = len(read_compacted(spark, table, compacted).inputFiles())
    days = expected.where("event_timestamp IS NOT NULL").groupBy("machine_id", F.to_date("event_timestamp").alias("day")).count()
    for machine, day, rows in [*days.orderBy(F.desc("count")).take(3), *days.orderBy("count", "machine_id", "day").take(3)]:
        found = machine_day(spark, table, compacted, machine, day)
        assert found.count() == rows and len(found.inputFiles()) <= 4 < files


def test_an_unfinished_run_does_not_count(spark, odd, scratch):
    table, compacted = f"{scratch}/silver", f"{scratch}/compacted"
    clean_events(spark, odd).repartition(5).write.parquet(table)
    run = compact(spark, table, compacted)
    os.remove(f"{run}/covers/_SUCCESS")
    assert same(read_compacted(spark, table, compacted), spark.read.parquet(table))
    assert compact(spark, table, compacted) not in (run, None)
    assert same(read_compacted(spark, table, compacted), spark.read.parquet(table))


def test_a_machine_without_a_working_clock_is_split_over_files(spark, scratch):
    """Events made up for the test: half have no readable time, the others all have the same."""
    table, compacted = f"{scratch}/silver", f"{scratch}/compacted"
    made = {
        "machine_id": F.lit("M1"),
        "event_timestamp": F.when(F.col("id") % 2 == 0, F.lit("2026-04-01 08:15:30").cast("timestamp")),
        "kafka_partition": (F.col("id") % 3).cast("int"),
        "kafka_offset": F.col("id"),
    }
    columns = [made.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in SILVER]
    spark.range(8000).select(*columns).write.parquet(table)
    run = compact(spark, table, compacted, rows_per_file=1000)
    sizes = [row["count"] for row in spark.read.parquet(f"{run}/events").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 2000
    assert same(read_compacted(spark, table, compacted), spark.read.schema(SILVER).parquet(table))
    assert machine_day(spark, table, compacted, "M1", dt.date(2026, 4, 1)).count() == 4000
