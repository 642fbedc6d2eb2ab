"""Message landing: lineage stamp, permissive JSON parsing, encoding round trip."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from shopfloor.operators.ingest import (
    decode_failure_flags,
    encode_events,
    land_messages,
    parse_events,
    parse_payload,
    sensor_event_fields,
    sensor_events,
    stamp_lineage,
)
from shopfloor.schema import BRONZE, ENVELOPE, EVENT_COLUMNS

GOOD = (
    b'{"event_time":"2024-01-01T08:00:00.250000","plant":"Pl\\u00e4nt 1","production_line":"Line-1",'
    b'"work_center":"WC-10","shift":"Day","operator_id":"EMP1001","production_order":"PO100001",'
    b'"machine_id":" m00001","product_type":"M","air_temperature":300,"process_temperature":310.5,'
    b'"rpm":1500,"torque":NaN,"tool_wear":10,"machine_failure":0,"failure_type":"NONE","firmware":"x"}'
)
# Made-up payloads covering each way a message can be malformed.
PAYLOADS = [
    GOOD,
    None,
    b"",
    b"null",
    b"{}",
    b"[1,2,3]",
    b"<heartbeat/>",
    b'{"event_time": "2026", "plant": "P1", "rpm": 15',
    b"\xff\xfe\x00garbage",
    b'{"rpm":"1500","torque":"40.5","tool_wear":"16 min","machine_failure":1.0,"plant":"Caf\xc3\xa9"}',
]


def envelope(spark, payloads):
    rows = [("telemetry", i % 8, i, dt.datetime(2026, 3, 2, 0, 0, i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_landing_keeps_every_row(spark):
    bronze = land_messages(envelope(spark, PAYLOADS))
    assert bronze.columns == BRONZE.fieldNames()
    rows = {r.kafka_offset: r for r in bronze.collect()}
    assert len(rows) == len(PAYLOADS)
    good = rows[0]
    assert good.plant == "Plänt 1"
    assert good.machine_id == " m00001"
    assert good.air_temperature == 300.0
    assert math.isnan(good.torque)
    assert good.source_system == "MES"
    for i in range(1, 9):
        assert all(getattr(rows[i], c) is None for c in EVENT_COLUMNS), i
    wrong = rows[9]
    assert wrong.rpm is None and wrong.torque is None and wrong.tool_wear is None
    assert wrong.machine_failure is None
    assert wrong.plant == "Café"


def test_lineage_stamp(spark):
    stamped = stamp_lineage(envelope(spark, PAYLOADS)).collect()
    assert [r.kafka_offset for r in stamped] == list(range(len(PAYLOADS)))
    assert len({r.ingestion_timestamp for r in stamped}) == 1
    assert stamped[1].json_text is None
    assert "�" in stamped[8].json_text


def test_encode_then_parse_round_trip(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "machine_events.parquet")).select(*BRONZE.fieldNames())
    encoded = encode_events(raw).withColumn("_id", F.monotonically_increasing_id())
    parsed = parse_events(
        encoded.select("_id", F.col("value").alias("json_text"))
    ).select("_id", *EVENT_COLUMNS)
    original = raw.withColumn("_id", F.monotonically_increasing_id()).select("_id", *EVENT_COLUMNS)
    # NaN equals NaN in set operations, so exceptAll checks values exactly.
    assert parsed.exceptAll(original).count() == 0
    assert original.exceptAll(parsed).count() == 0
    nulls_written = encoded.filter(F.col("value").contains('"plant":null')).count()
    assert nulls_written == raw.filter(F.col("plant").isNull()).count()


def test_sensor_mapping_and_flags(spark, odd):
    sensor = spark.read.parquet(os.path.join(odd, "sensor_readings.parquet"))
    mapped = sensor_event_fields(sensor)
    assert mapped.count() == sensor.count()
    flags = decode_failure_flags(sensor).join(sensor, "udi")
    bad = flags.filter(
        ((F.col("twf") == 1) & (F.col("failure_type") != "Tool Wear"))
        | ((F.col("twf") != 1) & (F.col("hdf") == 1) & (F.col("failure_type") != "Heat Dissipation"))
    )
    assert bad.count() == 0
    events = sensor_events(sensor, {"plant": "Plant-1"}).collect()
    assert all(e.plant == "Plant-1" and len(e.event_time) == 26 for e in events)


def test_random_events_survive_json_round_trip(spark):
    import datetime as dt

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from shopfloor.schema import BRONZE

    text = st.one_of(st.none(), st.text(max_size=10))
    number = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
    integer = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
    # Made-up events: arbitrary text and numbers in every field.
    event = st.tuples(*(text for _ in range(9)), number, number, integer, number, integer, integer, text)

    @settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(event, min_size=1, max_size=30))
    def check(events):
        lineage = (dt.datetime(2026, 3, 2), 0, 0, dt.datetime(2026, 3, 2), "MES")
        rows = [lineage[:2] + (i,) + lineage[3:] + e for i, e in enumerate(events)]
        raw = spark.createDataFrame(rows, BRONZE)
        encoded = encode_events(raw)
        parsed = parse_events(encoded.select("kafka_offset", F.col("value").alias("json_text")))
        original = raw.select("kafka_offset", *EVENT_COLUMNS)
        assert parsed.exceptAll(original).count() == 0 and original.exceptAll(parsed).count() == 0

    check()


def test_text_that_is_not_one_object_gives_no_fields(spark):
    texts = ['{"rpm": 5} x', '{"rpm": 5} {"rpm": 6}', "{'rpm': 5}", '{"rpm": 5}, {"rpm": 6}', '[{"rpm": 5}]', "", None, "null", '{"rpm": 5', '{"rpm": 5}] x', '{"rpm": 5}],[{"rpm": 6}', '{"rpm": 5},', "5"]
    rows = spark.createDataFrame([(t,) for t in [*texts, ' {"rpm": 5, "torque": "1", "plant": "a"} ']], "t string")
    found = [r[0] for r in rows.select(parse_payload(F.col("t"))).collect()]
    assert all(f is None or not any(v is not None for v in f) for f in found[:-1])
    assert (found[-1].rpm, found[-1].torque, found[-1].plant) == (5, None, "a")


def test_fields_of_the_wrong_json_type_are_null(spark):
    # Made-up payloads with one wrongly typed value after another.
    texts = [
        '{"plant": 5, "shift": true, "machine_id": {"a": 1}, "failure_type": [1], "product_type": "M"}',
        '{"torque": "NaN", "air_temperature": "Infinity", "process_temperature": "300", "rpm": "5", "product_type": "M"}',
        '{"torque": true, "air_temperature": [1], "tool_wear": 1.5, "machine_failure": false, "product_type": "M"}',
        '{"pl\\u0061nt": 5, "shift" :\n7, "torque": "-Infinity", "product_type": "M"}',
    ]
    for row in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_payload(F.col("t"))).collect():
        assert {c: v for c, v in row[0].asDict().items() if v is not None} == {"product_type": "M"}


def test_nan_is_written_bare(spark):
    # A made-up plant name that looks like an encoded field must stay as it is.
    name = '"torque":"NaN"'
    event = {c: None for c in BRONZE.fieldNames()} | {"plant": name, "torque": math.nan, "air_temperature": -math.inf}
    value = encode_events(spark.createDataFrame([event], BRONZE)).first().value
    assert '"torque":NaN' in value and '"air_temperature":-Infinity' in value
    assert json.loads(value)["plant"] == name
