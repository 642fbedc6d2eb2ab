"""Results of whole stream and publishing jobs against figures that DuckDB works out from the tables."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from shopfloor.plans import publish, streams
from shopfloor.plans.ingest import event_json_parse
from shopfloor.plans.reference_sql import reference_sql
from tests.frames import assert_same_rows, duck_rows, spark_rows


@pytest.fixture()
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("machine_events", "telemetry_messages", "sensor_readings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd, name)}.parquet')")
    yield con
    con.close()


def clean_rows(duck, query: str) -> list[tuple]:
    """``query`` over the valid, enriched events, named ``clean``."""
    duck.execute(f"CREATE OR REPLACE TEMP TABLE clean AS {reference_sql('silver_validation')}")
    return duck_rows(duck, query)


def near(found: int, exact: int) -> bool:
    return abs(found - exact) <= 0.1 * exact


def test_fleet_headline(spark, odd, duck):
    row = streams.executive_dashboard_stream(spark, odd).first()
    exact = clean_rows(duck, """
        SELECT count(*), sum(machine_failure), round(avg(rpm), 2), round(avg(tool_wear), 2), round(sum(machine_failure) / count(*) * 100, 2),
          count(DISTINCT machine_id), count(DISTINCT plant), count(DISTINCT production_line) FROM clean""")[0]
    assert_same_rows([(row.total_production, row.total_failures, row.avg_rpm, row.avg_tool_wear, row.failure_rate)], [exact[:5]])
    assert all(near(*pair) for pair in zip((row.total_machines, row.plants, row.production_lines), exact[5:]))


def test_failures_per_type(spark, odd, duck):
    found = {r.failure_type: r for r in streams.failure_summary_stream(spark, odd).collect()}
    exact = clean_rows(duck, """
        SELECT failure_type, count(*), round(avg(tool_wear), 2), round(avg(temperature_delta), 2), count(DISTINCT machine_id)
        FROM clean WHERE machine_failure = 1 GROUP BY 1""")
    assert set(found) == {r[0] for r in exact}
    got = [(k, r.failure_count, r.avg_tool_wear, r.avg_temperature_delta) for k, r in found.items()]
    assert_same_rows(got, [r[:4] for r in exact])
    assert all(near(found[r[0]].machines_affected, r[4]) for r in exact)


def test_plant_kpis_from_messages(spark, odd, duck, scratch):
    found = spark_rows(streams.end_to_end_plant_kpis(spark, odd))
    # The parsed messages stand in for the raw event table; Parquet keeps NaN and null apart.
    event_json_parse(spark, odd).write.parquet(f"{scratch}/parsed")
    duck.execute(f"""CREATE OR REPLACE VIEW machine_events AS
        SELECT now()::TIMESTAMP AS kafka_timestamp, "partition" AS kafka_partition, "offset" AS kafka_offset,
          now()::TIMESTAMP AS ingestion_timestamp, 'MES' AS source_system, * EXCLUDE ("partition", "offset")
        FROM read_parquet('{scratch}/parsed/*.parquet')""")
    assert_same_rows(found, duck_rows(duck, reference_sql("plant_performance")))


def test_published_sensor_events(spark, odd, duck):
    sent = publish.sensor_event_publish(spark, odd, context={"plant": "Plant-1"})
    assert_same_rows(spark_rows(sent.select(*publish.MAPPED_COLUMNS)), duck_rows(duck, reference_sql("sensor_replay_ingest")))
    for row in sent.limit(20).collect():
        value = json.loads(row.value)
        assert row.key is None and len(value) == 16 and value["plant"] == "Plant-1" and value["shift"] is None


def test_strict_validation_sends_every_row_to_one_table(spark, odd, duck, scratch):
    expected = duck_rows(duck, reference_sql("strict_validation"))
    for _ in range(2):  # the second run resumes the first one's checkpoints and finds nothing new
        assert_same_rows(spark_rows(streams.strict_validation(spark, odd, scratch)), expected)
