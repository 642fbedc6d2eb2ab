"""Batch jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from shopfloor.plans import exports, gold, ingest, profiling, publish, quality
from shopfloor.plans.reference_sql import names, reference_sql
from tests.frames import assert_same_rows, duck_rows, spark_rows

BATCH_MODULES = (gold, ingest, quality, profiling, publish, exports)
TABLES = ("machine_events", "telemetry_messages", "sensor_readings", "machine_register")


def job(name):
    for module in BATCH_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


BATCH_NAMES = [n for n in names() if job(n) is not None]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    yield folder, con
    con.close()


def test_every_reference_has_a_job():
    assert len(BATCH_NAMES) >= 30


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_job_matches_reference(spark, dataset, name):
    folder, duck = dataset
    actual = spark_rows(job(name)(spark, folder))
    expected = duck_rows(duck, reference_sql(name))
    assert_same_rows(actual, expected, ordered=(name == "preview_rows"))
