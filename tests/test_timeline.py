"""Histories, trends, lags and first landings beyond their reference SQL."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shopfloor.functions import maintenance_status, parse_event_time
from shopfloor.operators import timeline
from shopfloor.operators.timeline import first_landings, lag_report
from shopfloor.plans import quality
from shopfloor.plans.layers import raw_events
from shopfloor.schema import SILVER


def test_lag_percentiles_hold_their_rank(spark, sf01):
    timed = raw_events(spark, sf01).select("*", parse_event_time(F.col("event_time")).alias("event_timestamp")).toPandas()
    report = {r.day: r for r in quality.ingest_lag_report(spark, sf01).collect()}
    assert sum(r.messages for r in report.values()) == len(timed)
    days = timed.groupby(timed.kafka_timestamp.dt.date)
    assert set(days.groups) == set(report)
    for day, rows in days:
        lags = {
            "event_lag": (rows.kafka_timestamp - rows.event_timestamp).dropna().dt.total_seconds(),
            "landing_lag": (rows.ingestion_timestamp - rows.kafka_timestamp).dropna().dt.total_seconds(),
        }
        for kind, values in lags.items():
            for name, share in (("p50", 0.5), ("p99", 0.99)):
                got, n = report[day][f"{kind}_{name}"], len(values)
                assert (values - got).abs().min() < 1e-6
                low, high = (values < got - 1e-6).sum() + 1, (values <= got + 1e-6).sum()
                assert low - (0.001 * n + 1) <= share * n <= high + 0.001 * n + 1


def test_lags_may_be_missing_or_negative(spark):
    at = dt.datetime(2026, 3, 2, 12)
    late = at + dt.timedelta(seconds=1.5)
    rows = [(late, at, at), (None, at, None)]
    timed = spark.createDataFrame(rows, "event_timestamp timestamp, kafka_timestamp timestamp, ingestion_timestamp timestamp")
    only = lag_report(timed).collect()
    assert [tuple(r) for r in only] == [(at.date(), 2, -1.5, -1.5, 0.0, 0.0)]
    missing = lag_report(timed.where("event_timestamp IS NULL")).first()
    assert missing.event_lag_p50 is None and missing.landing_lag_p99 is None
    assert lag_report(timed.limit(0)).count() == 0


def readings(spark, seed):
    """Made-up clean readings of three machines over two days, with ties and repeats."""
    rng, start = random.Random(seed), dt.datetime(2026, 3, 2)
    rows = []
    for offset in range(400):
        at = start + dt.timedelta(minutes=10 * rng.randrange(288)) if rng.random() > 0.1 else None
        rows.append((f"M{min(2, rng.randrange(6))}", rng.choice(["A", "B"]), at, 0, offset, start, rng.randrange(200), rng.choice([0, 0, 0, 1, None])))
    rows += rng.choices(rows, k=40)
    names = "machine_id string, plant string, event_timestamp timestamp, kafka_partition int, kafka_offset bigint, ingestion_timestamp timestamp, tool_wear int, machine_failure int"
    frame = spark.createDataFrame(rows, names)
    others = {c: F.lit(None).cast(SILVER[c].dataType) for c in timeline.LABELLED_READING if c not in frame.columns}
    status = maintenance_status(F.col("tool_wear"))
    return rows, frame.withColumns(others | {"maintenance_status": status, "machine_status": F.lit("RUNNING")})


def test_tool_cycles_match_a_plain_loop(spark):
    rows, frame = readings(spark, 1)
    expected = []
    for machine in {r[0] for r in rows}:
        wear, number = None, 0
        for r in sorted((r for r in rows if r[0] == machine and r[2]), key=lambda r: r[2:6]):
            if wear is None or r[6] < wear:
                number += 1
                expected.append([machine, number, r[2], None, None, 0, 0])
            wear, cycle = r[6], expected[-1]
            cycle[3:] = [r[2], wear, cycle[5] + 1, cycle[6] + (r[7] == 1)]
    assert sorted(map(list, timeline.tool_cycles(frame).collect())) == sorted(expected)
    assert timeline.tool_cycles(frame.limit(0)).count() == 0


def test_next_failures_match_a_plain_search(spark):
    rows, frame = readings(spark, 2)
    failures = {m: sorted({r[2] for r in rows if r[0] == m and r[2] and r[7] == 1}) for m in ("M0", "M1", "M2")}
    expected = [(r[0], r[2], r[6], next((f for f in failures[r[0]] if f > r[2]), None)) for r in rows if r[2]]
    found = timeline.time_to_failure(frame).collect()
    key = lambda r: (*r[:3], r[3] or dt.datetime.max)
    assert sorted(((r.machine_id, r.event_timestamp, r.tool_wear, r.next_failure) for r in found), key=key) == sorted(expected, key=key)
    assert all(r.hours_to_failure == ((r.next_failure - r.event_timestamp).total_seconds() / 3600 if r.next_failure else None) for r in found)


def test_histories_without_event_times_are_sorted_in_slices(spark, monkeypatch):
    rows, frame = readings(spark, 3)
    whole = sorted(map(tuple, timeline.status_history(frame).collect()), key=str)
    monkeypatch.setattr(timeline, "OFFSET_BITS", 3)
    assert sorted(map(tuple, timeline.status_history(frame).collect()), key=str) == whole


def test_a_week_without_readings_is_not_a_week_before(spark):
    monday = dt.datetime(2026, 3, 2)
    rows = [("a", 0, 1), ("a", 1, 0), ("a", 3, 1), ("b", 0, 1), ("b", 1, 1), ("b", 1, None), ("c", 0, 0), ("c", 1, 1), ("", 3, None)]
    frame = spark.createDataFrame([(m, monday + dt.timedelta(days=7 * week + 6, hours=23), f) for m, week, f in rows], "machine_id string, event_timestamp timestamp, machine_failure int")
    day = lambda week: (monday + dt.timedelta(days=7 * week)).date()
    assert sorted(map(tuple, timeline.newly_failing(frame).collect())) == [(day(0), 2, 2, 0), (day(1), 2, 1, 1), (day(3), 1, 1, 0)]


def test_first_landings_are_stable(spark, odd):
    once = first_landings(raw_events(spark, odd))
    again = first_landings(once.orderBy(F.rand(3)))
    assert once.count() == raw_events(spark, odd).select("kafka_partition", "kafka_offset").distinct().count()
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
