"""The command line runs jobs and streams with the library's own functions."""

from __future__ import annotations

import os

from shopfloor.cli import PASSWORD_VARIABLE, _parser, kafka_topic, main
from shopfloor.sources.compaction import read_compacted
from shopfloor.sources.snapshots import read_snapshot


def test_run_job_to_parquet(spark, odd, scratch):
    assert main(["run", "gold.plant_performance", "--data-dir", odd, "--out", f"{scratch}/pp"], spark) == 0
    assert spark.read.parquet(f"{scratch}/pp").count() > 0


def test_streams_from_the_command_line(spark, odd, scratch):
    raw = os.path.join(odd, "machine_events.parquet")
    assert main(["validate", "--bronze", raw, "--silver", f"{scratch}/silver",
                 "--quarantine", f"{scratch}/q", "--checkpoint", f"{scratch}/ck1"], spark) == 0
    assert main(["compact", "--silver", f"{scratch}/silver", "--compacted", f"{scratch}/large"], spark) == 0
    assert read_compacted(spark, f"{scratch}/none", f"{scratch}/large").count() == spark.read.parquet(f"{scratch}/silver").count()
    assert main(["gold", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold",
                 "--checkpoint", f"{scratch}/ck2", "--tables", "plant_performance"], spark) == 0
    assert read_snapshot(spark, f"{scratch}/gold/plant_performance").count() > 0
    assert main(["export", "--gold", f"{scratch}/gold", "--out", f"{scratch}/csv", "--tables", "plant_performance"], spark) == 0
    assert spark.read.option("header", "true").csv(f"{scratch}/csv/plant_performance").count() > 0


def test_land_from_an_envelope_file(spark, odd, scratch):
    topic = os.path.join(odd, "telemetry_messages.parquet")
    assert main(["land", "--topic", topic, "--bronze", f"{scratch}/bronze", "--checkpoint", f"{scratch}/ck"], spark) == 0
    assert spark.read.parquet(f"{scratch}/bronze").count() == spark.read.parquet(topic).count()


def test_validation_queries_stop(spark, odd, scratch):
    from shopfloor.streaming.silver import start_validation

    queries = start_validation(
        spark, os.path.join(odd, "machine_events.parquet"), f"{scratch}/s", f"{scratch}/q", f"{scratch}/ck",
        trigger={"processingTime": "1 second"},
    )
    queries.silver.processAllAvailable()
    queries.quarantine.processAllAvailable()
    queries.stop()
    assert not queries.silver.isActive and not queries.quarantine.isActive


def test_strict_validation_rejects_more(spark, odd, scratch):
    raw = os.path.join(odd, "machine_events.parquet")
    for name, extra in (("usual", []), ("strict", ["--strict", "--max-files", "1"])):
        assert main(["validate", "--bronze", raw, "--silver", f"{scratch}/{name}/s", "--quarantine", f"{scratch}/{name}/q",
                     "--checkpoint", f"{scratch}/{name}/ck", *extra], spark) == 0
    usual, strict = (spark.read.parquet(f"{scratch}/{name}/s") for name in ("usual", "strict"))
    assert 0 < strict.count() < usual.count()
    assert strict.where("plant IS NULL OR shift IS NULL").count() == 0
    reasons = {r[0] for r in spark.read.parquet(f"{scratch}/strict/q").select("quality_reason").distinct().collect()}
    assert {"Missing Value", "Unknown Failure Type"} <= reasons


def test_kafka_password_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up-password")
    args = ["land", "--kafka-servers", "b:1", "--kafka-topic", "t", "--kafka-user", "u", "--max-offsets", "7", "--bronze", "b", "--checkpoint", "c"]
    options = kafka_topic(_parser().parse_args(args)).stream_options()
    assert 'password="made-up-password"' in options["kafka.sasl.jaas.config"]
    assert options["maxOffsetsPerTrigger"] == "7"


def test_streams_take_the_table_format():
    args = ["gold", "--silver", "s", "--gold", "g", "--checkpoint", "c", "--format", "delta"]
    assert _parser().parse_args(args).format == "delta"
