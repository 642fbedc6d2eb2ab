"""Gold tables on hand-built rows and invariants on the odd tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from shopfloor.operators import kpis, reports, variants
from shopfloor.operators.enrich import silver
from shopfloor.plans import gold
from shopfloor.schema import SILVER
from tests.test_functions import rows_df


def clean(spark, changes):
    return silver(rows_df(spark, changes))


def test_plant_kpis_on_three_events(spark):
    df = clean(
        spark,
        [
            {"rpm": 1000, "machine_failure": 0},
            {"rpm": 2000, "machine_failure": 1},
            {"rpm": None, "machine_failure": None},
        ],
    )
    p = kpis.plant_performance(df).first()
    assert (p.production_count, p.failure_count, p.avg_rpm, p.failure_rate) == (3, 1, 1500.0, 33.33)
    o = kpis.oee(df).first()
    assert (o.total_events, o.running_events, o.availability) == (3, 1, 33.33)


def test_failure_of_two_counts_twice_but_is_not_running(spark):
    df = clean(spark, [{"machine_failure": 2}, {"machine_failure": 0}])
    assert kpis.plant_performance(df).first().failure_count == 2
    assert kpis.oee(df).first().running_events == 1


def test_half_up_mean(spark):
    wear = [1] * 29 + [0] * 171
    df = clean(spark, [{"tool_wear": w} for w in wear])
    assert kpis.plant_performance(df).first().avg_tool_wear == 0.15


def test_empty_input_gives_one_fleet_row(spark):
    empty = spark.createDataFrame([], SILVER)
    assert kpis.plant_performance(empty).count() == 0
    e = kpis.executive_dashboard(empty).first()
    assert e.total_production == 0 and e.total_machines == 0
    assert e.total_failures is None and e.avg_rpm is None and e.failure_rate is None
    m = kpis.processing_metrics(empty).first()
    assert m.records_processed == 0 and m.failed_records is None
    c = variants.exact_cardinalities(empty).first()
    assert tuple(c) == (0, 0, 0, 0)


def test_machine_in_two_plants(spark):
    df = clean(spark, [{"plant": "Plant-1"}, {"plant": "Plant-2"}])
    assert kpis.machine_health(df).count() == 2
    assert kpis.executive_dashboard(df).first().total_machines == 1


def test_latest_status_ignores_arrival_order(spark):
    newer = {"event_time": "2024-01-02T00:00:00", "machine_failure": 0, "tool_wear": 10}
    older_failure = {"event_time": "2024-01-01T00:00:00", "machine_failure": 1, "tool_wear": 160}
    for order in ([newer, older_failure], [older_failure, newer]):
        row = kpis.machine_health(clean(spark, order).repartition(3)).first()
        assert (row.machine_status, row.maintenance_status) == ("RUNNING", "Healthy")
        assert row.last_seen == dt.datetime(2024, 1, 2)


def test_null_event_time_is_oldest(spark):
    rows = [
        {"event_time": "garbage", "machine_failure": 1},
        {"event_time": "2024-01-01T00:00:00", "machine_failure": 0},
    ]
    row = kpis.machine_health(clean(spark, rows)).first()
    assert row.machine_status == "RUNNING"


def test_alert_thresholds(spark):
    cases = [
        {"tool_wear": 169},
        {"tool_wear": 170},
        {"tool_wear": 171},
        {"process_temperature": 311.9},
        {"process_temperature": 312.0},
        {"process_temperature": 312.1},
        {"machine_failure": 1},
        {"tool_wear": None, "machine_failure": 1},
    ]
    df = clean(spark, cases)
    alerts = {r.kafka_offset for r in df.filter(kpis.alert_condition()).collect()}
    strict = {r.kafka_offset for r in df.filter((F.col("tool_wear") > 170) | (F.col("temperature_delta") > 12)).collect()}
    assert alerts == {1, 2, 4, 5, 6, 7}
    assert strict == {2, 5}
    assert kpis.maintenance_alerts(df).count() == 6
    assert variants.strict_alerts(df).count() == 2


def test_gold_invariants_on_odd_rows(spark, odd):
    totals = gold.gold_totals_check(spark, odd).collect()
    assert len(totals) == 5 and all(r.matches for r in totals)
    health = gold.machine_health(spark, odd)
    dash = gold.maintenance_dashboard(spark, odd)
    assert dash.exceptAll(health).count() == 0
    assert gold.machine_peaks(spark, odd).count() == health.count()


def test_repartitioning_changes_nothing(spark, odd):
    c = silver(spark.read.parquet(os.path.join(odd, "machine_events.parquet")))
    a = kpis.machine_health(c)
    b = kpis.machine_health(c.repartition(7, "kafka_offset").sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_counts_within_ten_percent(spark, sf01):
    c = gold.executive_dashboard(spark, sf01).first()
    e = gold.exact_cardinalities(spark, sf01).first()
    for approx, exact in [(c.total_machines, e.unique_machines), (c.plants, e.plants), (c.production_lines, e.production_lines)]:
        assert abs(approx - exact) <= 0.1 * exact
    approx = {r.failure_type: r.machines_affected for r in gold.failure_summary(spark, sf01).collect()}
    exact = {
        r[0]: r[1]
        for r in kpis.failed_rows(silver(spark.read.parquet(os.path.join(sf01, "machine_events.parquet"))))
        .groupBy("failure_type")
        .agg(F.count_distinct("machine_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= max(1, 0.1 * exact[k])


def test_histogram_against_numpy(spark):
    values = [0.0, 1.0, 2.5, 2.5, 7.3, 10.0, None, 4.0, 9.99]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.bin: (r.machines, r.bin_start, r.bin_end) for r in reports.histogram(df, "v", 25).collect()}
    present = np.array([v for v in values if v is not None])
    lo, hi = present.min(), present.max()
    w = (hi - lo) / 25
    expected = {}
    for v in present:
        # Bin k holds lo + (k-1)w <= v < lo + kw; the maximum goes to the last bin.
        k = next((k for k in range(1, 26) if lo + (k - 1) * w <= v < lo + k * w), 25)
        expected[k] = expected.get(k, 0) + 1
    assert {k: n for k, (n, _, _) in got.items()} == expected
    for k, (_, start, end) in got.items():
        assert abs(start - (lo + (k - 1) * w)) < 1e-12 and abs(end - (lo + k * w)) < 1e-12


def test_histogram_zero_range(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = reports.histogram(df, "v").collect()
    assert [(r.bin, r.machines) for r in rows] == [(1, 2)]


def test_failure_share_sums_to_100(spark, sf01):
    rows = gold.failure_share(spark, sf01).collect()
    assert abs(sum(r.share_pct for r in rows) - 100) < 1e-9
    assert all(r.share_pct > 0 for r in rows)


def test_availability_band_boundaries(spark):
    df = spark.createDataFrame([(59.99,), (60.0,), (84.99,), (85.0,), (None,)], "a double")
    got = [r[0] for r in df.select(reports.availability_band(F.col("a"))).collect()]
    assert got == ["0-60", "60-85", "60-85", "85-100", None]
