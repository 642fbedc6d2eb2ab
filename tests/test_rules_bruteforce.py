"""Quality labels and enrichment against a plain-Python statement of the rules,
on generated rows that hit every bound, null and NaN."""

from __future__ import annotations

import datetime as dt
import math
import random

from shopfloor.operators.enrich import enrich
from shopfloor.operators.quality import add_quality_reason
from shopfloor.schema import BRONZE

NAN = float("nan")


def expected_reason(r):
    def le(x, bound):
        return x is not None and not math.isnan(x) and x <= bound if isinstance(x, float) else x is not None and x <= bound

    def outside(x):
        if x is None:
            return False
        return math.isnan(x) or x < 250 or x > 350

    if r["machine_id"] is None:
        return "Missing Machine ID"
    if r["event_time"] is None:
        return "Missing Event Time"
    if r["rpm"] is not None and r["rpm"] <= 0:
        return "Invalid RPM"
    if le(r["torque"], 0):
        return "Invalid Torque"
    if r["tool_wear"] is not None and r["tool_wear"] < 0:
        return "Invalid Tool Wear"
    if outside(r["air_temperature"]):
        return "Invalid Air Temperature"
    if outside(r["process_temperature"]):
        return "Invalid Process Temperature"
    return None


def expected_status(wear, failure):
    band = "Replace Soon" if wear is None or wear >= 150 else ("Monitor" if wear >= 50 else "Healthy")
    return band, ("FAILED" if failure == 1 else "RUNNING")


def generated_rows(n, seed=23):
    rnd = random.Random(seed)

    def pick(choices):
        return rnd.choice(choices)

    rows = []
    for i in range(n):
        rows.append(
            {
                "kafka_timestamp": dt.datetime(2026, 3, 2),
                "kafka_partition": i % 8,
                "kafka_offset": i,
                "ingestion_timestamp": dt.datetime(2026, 3, 2, 0, 0, 1),
                "source_system": "MES",
                "event_time": pick([None, "", "2026-03-02T00:00:00", "soon"]),
                "plant": pick([None, "Plant-1", "plant-1 "]),
                "production_line": "Line-1",
                "work_center": "WC-1",
                "shift": "Day",
                "operator_id": "OP1",
                "production_order": "WO1",
                "machine_id": pick([None, "", "M1", " m1"]),
                "product_type": pick(["L", "M", "H", None]),
                "air_temperature": pick([None, NAN, 249.9, 250.0, 300.0, 350.0, 350.1, 25.0]),
                "process_temperature": pick([None, NAN, 249.9, 250.0, 310.0, 350.0, 350.1]),
                "rpm": pick([None, -5, 0, 1, 1500]),
                "torque": pick([None, NAN, -1.0, 0.0, 0.1, 40.0]),
                "tool_wear": pick([None, -1, 0, 49, 50, 149, 150, 170, 171]),
                "machine_failure": pick([None, 0, 1, 2]),
                "failure_type": pick([None, "NONE", "Tool Wear"]),
            }
        )
    return rows


def test_rules_match_plain_python(spark):
    rows = generated_rows(3000)
    df = spark.createDataFrame([tuple(r[c] for c in BRONZE.fieldNames()) for r in rows], BRONZE)
    got = {r.kafka_offset: r for r in enrich(add_quality_reason(df)).collect()}
    for r in rows:
        g = got[r["kafka_offset"]]
        assert g.quality_reason == expected_reason(r), r
        assert (g.maintenance_status, g.machine_status) == expected_status(r["tool_wear"], r["machine_failure"])
        if r["air_temperature"] is not None and r["process_temperature"] is not None:
            d = r["process_temperature"] - r["air_temperature"]
            assert (math.isnan(d) and math.isnan(g.temperature_delta)) or g.temperature_delta == d
