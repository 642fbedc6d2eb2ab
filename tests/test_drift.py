"""Distances between live and historic readings against a plain comparison at every value."""

from __future__ import annotations

import datetime as dt
import math
import random

from shopfloor.operators.drift import MEASUREMENTS, drift_report

FIELDS = "air_temperature double, process_temperature double, rpm int, torque double, tool_wear int"


def made_up(rng, low):
    """Made-up measurements with ties, a missing value now and then, and no torque but NaN for low readings."""
    torque = math.nan if low > 3 else float(rng.randrange(9))
    return (rng.gauss(300 + low, 1), float(rng.randrange(low, 12)), rng.choice([None, 1, 2, 3]), torque, rng.randrange(low, 9))


def share(values, x):
    return sum(v <= x for v in values) / len(values)


def test_distances_match_a_plain_comparison_across_slices(spark):
    rng = random.Random(5)
    live = [(dt.datetime(2026, 3 + rng.randrange(3), 28, 23), rng.choice("LMX")) for _ in range(300)]
    live = [(*row, *made_up(rng, row[0].month)) for row in live]
    past = [(rng.choice("LMH"), *made_up(rng, 2)) for _ in range(400)]
    ignored = [(None, "L", 1.0, 1.0, 1, 1.0, 1), (dt.datetime(2026, 3, 1), None, 1.0, 1.0, 1, 1.0, 1)]
    clean = spark.createDataFrame(live + ignored, f"event_timestamp timestamp, product_type string, {FIELDS}")
    historic = spark.createDataFrame(past, f"product_type string, {FIELDS}")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small slices stay apart
    try:
        found = {tuple(r)[:3]: tuple(r)[3:] for r in drift_report(clean, historic).select("month", "product_type", "measurement", "live_readings", "historic_readings", "distance").collect()}
        assert drift_report(clean.limit(0), historic).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    known = lambda values: [v for v in values if v is not None and not math.isnan(v)]
    groups = {(r[0].date().replace(day=1), r[1]) for r in live}
    assert len(found) == len(groups) * len(MEASUREMENTS)
    for month, kind in groups:
        for i, measurement in enumerate(MEASUREMENTS):
            new = known(r[2 + i] for r in live if r[1] == kind and r[0].month == month.month)
            old = known(r[1 + i] for r in past if r[0] == kind)
            n_new, n_old, distance = found[month, kind, measurement]
            assert (n_new, n_old) == (len(new), len(old))
            if new and old:
                assert math.isclose(distance, max(abs(share(new, x) - share(old, x)) for x in new + old), abs_tol=1e-12)
            else:
                assert distance is None
