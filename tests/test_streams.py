"""Streams: several micro-batches give the batch answer; restarts add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import kpis, variants
from shopfloor.operators.enrich import silver
from shopfloor.operators.ingest import land_messages
from shopfloor.operators.quality import quarantined_rows
from shopfloor.plans.streams import land_topic, validate
from shopfloor.schema import BRONZE, ENVELOPE, SILVER
from shopfloor.sources.snapshots import SnapshotWriter, complete_versions, read_snapshot, snapshot_stream
from shopfloor.streaming.gold import CARDINALITIES, GOLD_TABLES, LOG_TABLES, start_gold, start_group
from shopfloor.streaming.silver import clean_stream
from tests.frames import assert_same_rows, spark_rows

CLOCK_COLUMNS = {"report_generated", "processed_time"}
APPROX_COLUMNS = {"total_machines", "plants", "production_lines", "unique_machines", "machines_affected"}


def raw_in_parts(spark, odd, folder, parts=3):
    raw = spark.read.parquet(os.path.join(odd, "machine_events.parquet")).select(*BRONZE.fieldNames())
    for k in range(parts):
        raw.filter(F.pmod(F.col("kafka_offset"), F.lit(parts)) == k).write.mode("append").parquet(folder)
    return raw


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def exact_part(df):
    return df.drop(*[c for c in df.columns if c in CLOCK_COLUMNS | APPROX_COLUMNS])


def test_gold_stream_in_micro_batches_equals_batch(spark, odd, scratch):
    raw_path = f"{scratch}/raw"
    raw = raw_in_parts(spark, odd, raw_path)
    clean = clean_stream(spark, raw_path, max_files_per_trigger=1)
    refresh = start_gold(clean, f"{scratch}/gold", f"{scratch}/ck")
    refresh.await_termination()
    batch_clean = silver(raw)
    batch = {
        "plant_performance": kpis.plant_performance, "production_line_performance": kpis.production_line_performance,
        "machine_health": kpis.machine_health, "maintenance_dashboard": kpis.maintenance_dashboard,
        "shift_performance": kpis.shift_performance, "product_quality": kpis.product_quality,
        "failure_summary": kpis.failure_summary, "executive_dashboard": kpis.executive_dashboard,
        "processing_metrics": kpis.processing_metrics, "oee": kpis.oee,
        "ml_feature_store": kpis.ml_feature_store, "maintenance_alerts": kpis.maintenance_alerts,
    }
    assert set(batch) == set(GOLD_TABLES)
    for table, build in batch.items():
        if table in LOG_TABLES:
            streamed = spark.read.parquet(f"{scratch}/gold/{table}")
        else:
            streamed = read_snapshot(spark, f"{scratch}/gold/{table}")
            assert len(complete_versions(spark, f"{scratch}/gold/{table}")) <= 3
        # Sums over micro-batches add in another order, so a mean within
        # floating noise of a rounding tie may land on the other cent.
        assert_same_rows(spark_rows(exact_part(streamed)), spark_rows(exact_part(build(batch_clean))))

    # A restart with no new input runs no batch and changes nothing.
    before = {t: spark.read.parquet(f"{scratch}/gold/{t}").count() for t in LOG_TABLES}
    start_gold(clean_stream(spark, raw_path), f"{scratch}/gold", f"{scratch}/ck").await_termination()
    after = {t: spark.read.parquet(f"{scratch}/gold/{t}").count() for t in LOG_TABLES}
    assert before == after


def test_exact_cardinalities_stream(spark, odd, scratch):
    raw_path = f"{scratch}/raw"
    raw = raw_in_parts(spark, odd, raw_path)
    clean = clean_stream(spark, raw_path, max_files_per_trigger=1)
    start_group(clean, CARDINALITIES, f"{scratch}/gold", f"{scratch}/ck").awaitTermination()
    got = read_snapshot(spark, f"{scratch}/gold/exact_cardinalities")
    assert same(got, variants.exact_cardinalities(silver(raw)))


def test_validation_restart_lands_each_row_once(spark, odd, scratch):
    raw = spark.read.parquet(os.path.join(odd, "machine_events.parquet")).select(*BRONZE.fieldNames())
    raw_path = f"{scratch}/raw"
    cut = raw.agg(F.percentile_approx("kafka_offset", 0.5)).first()[0]
    raw.filter(F.col("kafka_offset") <= cut).write.parquet(raw_path)
    validate(spark, raw_path, scratch)
    raw.filter(F.col("kafka_offset") > cut).write.mode("append").parquet(raw_path)
    validate(spark, raw_path, scratch)
    silver_path, quarantine_path = validate(spark, raw_path, scratch)
    clean_rows = spark.read.schema(SILVER).parquet(silver_path)
    quarantined = spark.read.parquet(quarantine_path)
    assert clean_rows.count() + quarantined.count() == raw.count()
    assert same(clean_rows, silver(raw))
    assert same(quarantined, quarantined_rows(raw))


def test_bronze_ingest_across_restart(spark, odd, scratch):
    msgs = spark.read.parquet(os.path.join(odd, "telemetry_messages.parquet")).select(*ENVELOPE.fieldNames())
    topic = f"{scratch}/topic"
    msgs.filter(F.col("offset") % 2 == 0).write.parquet(topic)
    land_topic(spark, topic, scratch)
    msgs.filter(F.col("offset") % 2 == 1).write.mode("append").parquet(topic)
    bronze = spark.read.parquet(land_topic(spark, topic, scratch))
    assert bronze.count() == msgs.count()
    assert bronze.select("kafka_partition", "kafka_offset").distinct().count() == msgs.select("partition", "offset").distinct().count()
    cols = [c for c in BRONZE.fieldNames() if c != "ingestion_timestamp"]
    assert same(bronze.select(*cols), land_messages(msgs).select(*cols))


def test_snapshot_versions(spark, scratch):
    path = f"{scratch}/snap"
    schema = "k string, n bigint"
    assert read_snapshot(spark, path, schema=spark.createDataFrame([], schema).schema).count() == 0
    writer = SnapshotWriter(spark, path, keep=2)
    for batch_id in range(4):
        writer.write(spark.createDataFrame([("a", batch_id)], schema), batch_id)
    # A replayed micro-batch keeps the version already written.
    writer.write(spark.createDataFrame([("a", 99)], schema), 3)
    assert read_snapshot(spark, path).first().n == 3
    assert len(complete_versions(spark, path)) == 2


def test_restarts_leave_a_bounded_number_of_versions(spark, scratch):
    source, table = f"{scratch}/source", f"{scratch}/table"
    spark.range(1).write.parquet(f"{table}/other")
    spark.range(1).write.parquet(f"{scratch}/slot=0")
    for step in range(6):
        spark.range(step + 1).selectExpr("id AS k").write.mode("append").parquet(source)
        total = spark.readStream.schema("k long").parquet(source).groupBy().count()
        snapshot_stream(total, {"t": (table, lambda df: df)}, f"{scratch}/ck", keep=3).awaitTermination()
        newest = read_snapshot(spark, table)
        assert newest.first()[0] == (step + 1) * (step + 2) // 2 and newest.schema[0].metadata == {}
    assert len(complete_versions(spark, table)) == 3
    assert sorted(os.listdir(table)) == ["other", "slot=0", "slot=1", "slot=2"]
    assert spark.read.parquet(f"{scratch}/slot=0").count() == 1


def test_an_unfinished_version_is_not_read(spark, scratch):
    writer = SnapshotWriter(spark, scratch, keep=2)
    for batch_id in range(3):
        slot = writer.write(spark.range(batch_id).selectExpr("id AS n"), batch_id)
    assert read_snapshot(spark, scratch).count() == 2
    os.remove(f"{slot}/_SUCCESS")
    assert read_snapshot(spark, scratch).count() == 1
    writer.write(spark.range(0).selectExpr("id AS n"), 3)
    assert read_snapshot(spark, scratch).count() == 0


def test_continuous_trigger_picks_up_new_files(spark, odd, scratch):
    raw = spark.read.parquet(os.path.join(odd, "machine_events.parquet")).select(*BRONZE.fieldNames())
    raw_path = f"{scratch}/raw"
    raw.filter(F.col("kafka_partition") < 4).write.parquet(raw_path)
    clean = clean_stream(spark, raw_path)
    refresh = start_gold(
        clean, f"{scratch}/gold", f"{scratch}/ck", {"plant_performance", "maintenance_alerts"},
        trigger={"processingTime": "1 second"},
    )
    try:
        for q in refresh.queries.values():
            q.processAllAvailable()
        raw.filter(F.col("kafka_partition") >= 4).write.mode("append").parquet(raw_path)
        for q in refresh.queries.values():
            q.processAllAvailable()
    finally:
        refresh.stop()
    assert all(not q.isActive for q in refresh.queries.values())
    whole = silver(raw)
    assert_same_rows(
        spark_rows(read_snapshot(spark, f"{scratch}/gold/plant_performance")),
        spark_rows(kpis.plant_performance(whole)),
    )
    assert spark.read.parquet(f"{scratch}/gold/maintenance_alerts").count() == kpis.maintenance_alerts(whole).count()


def test_quality_monitor_stream_equals_batch(spark, odd, scratch):
    from shopfloor.operators.quality import add_quality_reason, rejected_counts
    from shopfloor.streaming.gold import QUALITY_MONITOR
    from shopfloor.streaming.silver import raw_stream

    raw_path = f"{scratch}/raw"
    raw = raw_in_parts(spark, odd, raw_path)
    labelled = add_quality_reason(raw_stream(spark, raw_path, max_files_per_trigger=1))
    start_group(labelled, QUALITY_MONITOR, f"{scratch}/gold", f"{scratch}/ck").awaitTermination()
    got = read_snapshot(spark, f"{scratch}/gold/quality_reason_counts")
    assert same(got, rejected_counts(add_quality_reason(raw)))


def test_refresh_sketches_and_empty_fleet(spark, odd, scratch):
    raw = spark.read.parquet(os.path.join(odd, "machine_events.parquet")).select(*BRONZE.fieldNames())
    raw_path = f"{scratch}/raw"
    raw.write.parquet(raw_path)
    start_gold(clean_stream(spark, raw_path), f"{scratch}/gold", f"{scratch}/ck", {"executive_dashboard", "failure_summary"}).await_termination()
    row = read_snapshot(spark, f"{scratch}/gold/executive_dashboard").first()
    exact = variants.exact_cardinalities(silver(raw)).first()
    assert abs(row.total_machines - exact.unique_machines) <= 0.1 * exact.unique_machines
    assert abs(row.plants - exact.plants) <= 0.1 * exact.plants
    assert row.production_lines == exact.production_lines

    # Only invalid rows: no group has any row, yet the fleet row exists with zero counts.
    bad_path = f"{scratch}/bad"
    raw.withColumn("machine_id", F.lit(None).cast("string")).write.parquet(bad_path)
    start_gold(clean_stream(spark, bad_path), f"{scratch}/gold2", f"{scratch}/ck2", {"executive_dashboard", "plant_performance"}).await_termination()
    fleet = read_snapshot(spark, f"{scratch}/gold2/executive_dashboard").collect()
    assert len(fleet) == 1 and fleet[0].total_production == 0 and fleet[0].total_machines == 0
    assert fleet[0].avg_rpm is None
    assert read_snapshot(spark, f"{scratch}/gold2/plant_performance").count() == 0


def test_refresh_stops_all_queries_when_one_ends(spark, odd, scratch):
    import threading

    raw = os.path.join(odd, "machine_events.parquet")
    refresh = start_gold(
        clean_stream(spark, raw), f"{scratch}/gold", f"{scratch}/ck",
        {"plant_performance", "machine_health", "maintenance_alerts"}, trigger={"processingTime": "1 second"},
    )
    for q in refresh.queries.values():
        q.processAllAvailable()
    spark.streams.resetTerminated()
    first = next(iter(refresh.queries.values()))
    threading.Timer(1.0, first.stop).start()
    refresh.await_any_then_stop()
    assert all(not q.isActive for q in refresh.queries.values())


@pytest.mark.parametrize("tables", [1, 2])
def test_snapshot_stream_replays_a_batch_that_was_not_recorded(spark, scratch, tables):
    """A stop after the snapshot is written and before the micro-batch is recorded."""
    source, checkpoint = f"{scratch}/source", f"{scratch}/checkpoint"
    outputs = {f"t{i}": (f"{scratch}/t{i}", lambda df: df) for i in range(tables)}

    def run():
        counts = spark.readStream.schema("k long").parquet(source).groupBy("k").count()
        snapshot_stream(counts, outputs, checkpoint, trigger={"availableNow": True}).awaitTermination()

    for step in range(2):
        spark.range(10).selectExpr("id % 3 AS k").write.mode("append").parquet(source)
        run()
        last = max((p for p in os.listdir(f"{checkpoint}/commits") if p.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(f"{checkpoint}/commits/{name}")
        run()
        for path, _ in outputs.values():
            assert {r.k: r["count"] for r in read_snapshot(spark, path).collect()} == {0: 4 * (step + 1), 1: 3 * (step + 1), 2: 3 * (step + 1)}
    with pytest.raises(ValueError, match="another stream"):
        snapshot_stream(spark.readStream.schema("k long").parquet(source).groupBy("k").count(), outputs, f"{scratch}/new")
