"""CSV export and load keep values intact; the sensor CSV is read by header."""

from __future__ import annotations

import datetime as dt
import os

import pytest


def test_export_of_stream_snapshots(spark, odd, scratch):
    from shopfloor.operators import kpis
    from shopfloor.operators.enrich import silver
    from shopfloor.plans.exports import EXPORTED, export_snapshots, load_gold
    from shopfloor.streaming.gold import start_gold
    from shopfloor.streaming.silver import clean_stream

    raw = os.path.join(odd, "machine_events.parquet")
    start_gold(clean_stream(spark, raw), f"{scratch}/gold", f"{scratch}/ck", set(EXPORTED)).await_termination()
    paths = export_snapshots(spark, f"{scratch}/gold", f"{scratch}/export")
    assert set(paths) == set(EXPORTED)
    back = load_gold(spark, f"{scratch}/export", "machine_health")
    expected = kpis.machine_health(silver(spark.read.parquet(raw)))
    assert back.count() == expected.count()
    assert load_gold(spark, f"{scratch}/export", "executive_dashboard").count() == 1


def test_exported_tables_equal_direct_tables(spark, odd, scratch):
    from shopfloor.operators.enrich import silver
    from shopfloor.plans.exports import EXPORTED, export_gold, load_gold

    clean = silver(spark.read.parquet(os.path.join(odd, "machine_events.parquet")))
    export_gold(spark, clean, f"{scratch}/export")
    for table, build in EXPORTED.items():
        back = load_gold(spark, f"{scratch}/export", table).drop("report_generated")
        direct = build(clean).drop("report_generated")
        assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0, table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
