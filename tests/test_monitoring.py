"""Measurement profiles, silent machines and label spellings against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from shopfloor.operators.spelling import LABELS, plain_form, spellings, with_standard_spelling
from shopfloor.plans import quality, streams
from shopfloor.plans.layers import clean_events, raw_events
from shopfloor.plans.reference_sql import reference_sql
from shopfloor.schema import BRONZE
from tests.frames import assert_same_rows, duck_rows, spark_rows

MEASUREMENTS = ("air_temperature", "process_temperature", "temperature_delta", "rpm", "torque", "tool_wear")


def split(spark, folder, scratch, parts=3):
    """The raw table in files that a stream takes one by one, out of order."""
    raw = raw_events(spark, folder)
    for part in range(parts):
        raw.where(F.pmod(F.col("kafka_offset"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in/machine_events.parquet")
    return f"{scratch}/in"


def test_quartiles_hold_their_rank(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_FILES", 1)
    found = {(r.measurement, r.day): r for r in streams.measurement_profile(spark, split(spark, odd, scratch)).collect()}
    events = clean_events(spark, odd).where("event_timestamp IS NOT NULL").select("event_timestamp", *MEASUREMENTS).collect()
    days = {}
    for event in events:
        days.setdefault(event.event_timestamp.date(), []).append(event)
    assert set(found) == {(m, d) for m in MEASUREMENTS for d in days}
    for (name, day), row in found.items():
        span = [e[name] for back in range(30) for e in days.get(day - dt.timedelta(days=back), ())]
        values = sorted(v for v in span if v is not None and not math.isnan(v))
        assert row.readings == len(values)
        for share, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = sum(v < got for v in values) + 1, sum(v <= got for v in values)
            assert low <= high and low - (0.01 * len(values) + 1) <= share * len(values) <= high + 0.01 * len(values) + 1


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_silences_match_all_gaps(spark, data_root, scratch, monkeypatch, name):
    monkeypatch.setattr(streams, "BATCH_FILES", 1)
    folder = os.path.join(data_root, name)
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    duck.execute(f"CREATE VIEW machine_events AS SELECT * FROM read_parquet('{folder}/machine_events.parquet')")
    expected = duck_rows(duck, reference_sql("silent_machine_alerts"))
    parts = split(spark, folder, scratch)
    for _ in range(2):  # the second run resumes the first one's checkpoint and finds nothing new
        assert_same_rows(spark_rows(streams.silent_machine_alerts(spark, parts, f"{scratch}/run")), expected)
    assert len(expected) > 10


def test_plain_forms_ignore_case_accents_and_spaces_only():
    same = ["Plant  Zürich", " plant zurich ", "PLANT ZÜRICH", "plant\tzürich"]
    assert len(set(map(plain_form, same))) == 1
    assert len(set(map(plain_form, ["Line-1", "Line-2", "Line 1", "Line1", "", "ß", "ss"]))) == 7


def test_cleaned_labels_are_the_most_common_spellings(spark, odd, scratch):
    report = quality.label_cleanup(spark, odd, f"{scratch}/clean").collect()
    raw = [r.asDict() for r in raw_events(spark, odd).select(*LABELS).collect()]
    expected = {}
    for label in LABELS:
        counts = {}
        for row in raw:
            if row[label] is not None:
                counts[row[label]] = counts.get(row[label], 0) + 1
        groups = {}
        for spelling in counts:
            plain = "".join(c for c in unicodedata.normalize("NFD", spelling) if not unicodedata.combining(c))
            groups.setdefault(" ".join(plain.lower().split()), []).append(spelling)
        for members in groups.values():
            standard = min(members, key=lambda s: (-counts[s], len(s), s))
            expected |= {(label, s): (standard, counts[s]) for s in members}
    assert {(r.label, r.spelling): (r.standard, r.row_count) for r in report} == expected and len(report) == len(expected)
    assert any(r.spelling != r.standard for r in report)

    cleaned = spark.read.schema(BRONZE).parquet(f"{scratch}/clean")
    others = [c for c in BRONZE.fieldNames() if c not in LABELS]
    assert cleaned.select(*others).exceptAll(raw_events(spark, odd).select(*others)).count() == 0 and cleaned.count() == len(raw)
    again = spellings(cleaned)
    assert again.where("spelling <> standard").count() == 0
    assert with_standard_spelling(cleaned, again).exceptAll(cleaned).count() == 0
