"""Row-level rules: quality labels, enrichment, time parsing, rounding, flags."""

from __future__ import annotations

import math

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import failure_type_from_flags, parse_event_time, round_half_up
from shopfloor.operators.enrich import enrich, silver
from shopfloor.operators.quality import add_quality_reason, split
from shopfloor.schema import BRONZE

# A made-up base event; each case below changes one or two fields.
BASE = {
    "kafka_timestamp": dt.datetime(2024, 1, 1, 8, 0, 1),
    "kafka_partition": 0,
    "kafka_offset": 1,
    "ingestion_timestamp": dt.datetime(2024, 1, 1, 8, 0, 2),
    "source_system": "MES",
    "event_time": "2024-01-01T08:00:00.250000",
    "plant": "Plant-1",
    "production_line": "Line-1",
    "work_center": "WC-10",
    "shift": "Day",
    "operator_id": "EMP1001",
    "production_order": "PO100001",
    "machine_id": "M00001",
    "product_type": "M",
    "air_temperature": 300.0,
    "process_temperature": 310.0,
    "rpm": 1500,
    "torque": 40.0,
    "tool_wear": 10,
    "machine_failure": 0,
    "failure_type": "NONE",
}

NAN = float("nan")

QUALITY_CASES = [
    ({}, None),
    ({"machine_id": None}, "Missing Machine ID"),
    ({"machine_id": ""}, None),
    ({"event_time": None}, "Missing Event Time"),
    ({"event_time": "soon"}, None),
    ({"rpm": 0}, "Invalid RPM"),
    ({"rpm": 1}, None),
    ({"rpm": None}, None),
    ({"torque": 0.0}, "Invalid Torque"),
    ({"torque": NAN}, None),
    ({"rpm": 0, "torque": 0.0}, "Invalid RPM"),
    ({"tool_wear": -1}, "Invalid Tool Wear"),
    ({"tool_wear": 0}, None),
    ({"air_temperature": 249.9}, "Invalid Air Temperature"),
    ({"air_temperature": 350.1}, "Invalid Air Temperature"),
    ({"air_temperature": NAN}, "Invalid Air Temperature"),
    ({"air_temperature": 250.0}, None),
    ({"air_temperature": 350.0}, None),
    ({"process_temperature": 249.9}, "Invalid Process Temperature"),
    ({"process_temperature": NAN}, "Invalid Process Temperature"),
    ({"process_temperature": 350.0}, None),
    ({"machine_failure": None}, None),
    ({"failure_type": "Other"}, None),
    ({"plant": None}, None),
    ({k: None for k in BASE if k not in ("kafka_timestamp", "kafka_partition", "kafka_offset", "ingestion_timestamp", "source_system")}, "Missing Machine ID"),
]


def rows_df(spark, changes_list):
    rows = []
    for i, changes in enumerate(changes_list):
        row = {**BASE, **changes, "kafka_offset": i}
        rows.append(tuple(row[c] for c in BRONZE.fieldNames()))
    return spark.createDataFrame(rows, BRONZE)


def test_quality_reasons(spark):
    df = rows_df(spark, [c for c, _ in QUALITY_CASES])
    got = {r.kafka_offset: r.quality_reason for r in add_quality_reason(df).collect()}
    for i, (_, expected) in enumerate(QUALITY_CASES):
        assert got[i] == expected, (QUALITY_CASES[i], got[i])


def test_split_is_a_partition(spark):
    df = rows_df(spark, [c for c, _ in QUALITY_CASES])
    valid, bad = split(df)
    assert valid.count() + bad.count() == df.count()
    assert valid.join(bad, ["kafka_partition", "kafka_offset"]).count() == 0


@pytest.mark.parametrize(
    "wear,status",
    [(49, "Healthy"), (50, "Monitor"), (149, "Monitor"), (150, "Replace Soon"), (None, "Replace Soon")],
)
def test_maintenance_status(spark, wear, status):
    row = silver(rows_df(spark, [{"tool_wear": wear}])).first()
    assert row.maintenance_status == status


@pytest.mark.parametrize("failure,status", [(1, "FAILED"), (0, "RUNNING"), (None, "RUNNING"), (2, "RUNNING")])
def test_machine_status(spark, failure, status):
    assert silver(rows_df(spark, [{"machine_failure": failure}])).first().machine_status == status


def test_enrichment_base_row(spark):
    row = silver(rows_df(spark, [{}])).first()
    assert row.temperature_delta == 10.0
    assert row.event_timestamp == dt.datetime(2024, 1, 1, 8, 0, 0, 250000)
    assert row.quality_reason is None


def test_delta_is_unrounded(spark):
    row = enrich(rows_df(spark, [{"air_temperature": 250.4, "process_temperature": 262.4}])).first()
    assert row.temperature_delta == 262.4 - 250.4
    assert row.temperature_delta < 12


TIME_CASES = [
    ("2026-03-02T00:05:15.221765", dt.datetime(2026, 3, 2, 0, 5, 15, 221765)),
    ("2026-03-02T00:05:15", dt.datetime(2026, 3, 2, 0, 5, 15)),
    ("2026-04-01 08:15:30.5", dt.datetime(2026, 4, 1, 8, 15, 30, 500000)),
    ("2026-04-01T08:15:30+02:00", dt.datetime(2026, 4, 1, 6, 15, 30)),
    ("2026-03-02T00:48:03.411297Z", dt.datetime(2026, 3, 2, 0, 48, 3, 411297)),
    ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1)),
    ("2026-13-45T99:00:00", None),
    ("2026-02-30T00:00:00", None),
    ("31/03/2026 14:02", None),
    ("2026-03-02", None),
    ("2026-03-02T00:05:15.1234567", None),
    ("", None),
    ("n/a", None),
    ("NaT", None),
    (None, None),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIME_CASES], "s string")
    got = [r[0] for r in df.select(parse_event_time(F.col("s"))).collect()]
    assert got == [e for _, e in TIME_CASES]


def test_round_half_up_ties(spark):
    df = spark.createDataFrame([(29 / 200,), (0.125,), (-0.125,), (2.675,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"))).collect()]
    assert got[:4] == [0.15, 0.13, -0.13, 2.68]
    assert got[4] != got[4]
    assert got[5] is None


def test_failure_flags_all_combinations(spark):
    order = ["twf", "hdf", "pwf", "osf", "rnf"]
    labels = ["Tool Wear", "Heat Dissipation", "Power Failure", "Overstrain", "Random Failure"]
    combos = list(itertools.product([0, 1], repeat=5))
    df = spark.createDataFrame(combos, ", ".join(f"{f} bigint" for f in order))
    got = [r[0] for r in df.select(failure_type_from_flags()).collect()]
    for bits, label in zip(combos, got):
        first = next((labels[i] for i, b in enumerate(bits) if b == 1), "NONE")
        assert label == first


def test_optional_rules_are_off_by_default(spark):
    from shopfloor.functions.labels import optional_rules, quality_rules

    df = rows_df(spark, [{"plant": None}, {"failure_type": "Other"}, {"failure_type": None}, {}, {"torque": math.nan}, {"rpm": 0, "plant": None}, {"failure_type": "tool wear"}])
    assert add_quality_reason(df).filter("quality_reason is not null").count() == 1
    strict = quality_rules() + optional_rules()
    got = [r.quality_reason for r in add_quality_reason(df, strict).orderBy("kafka_offset").collect()]
    assert got == ["Missing Value", "Unknown Failure Type", "Missing Value", None, "Missing Value", "Invalid RPM", "Unknown Failure Type"]
