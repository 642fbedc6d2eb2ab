"""Profiles against pandas computed on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np

from shopfloor.operators import profile


def test_numeric_summary_matches_pandas(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "sensor_readings.parquet"))
    pdf = df.toPandas()
    got = {r.column_name: r for r in profile.numeric_summary(df).collect()}
    assert set(got) == set(pdf.columns) - {"product_id", "type"}
    for name, row in got.items():
        s = pdf[name].astype("float64").replace([np.inf, -np.inf], np.nan).dropna()
        assert row["count"] == len(s)
        for stat, value in [("mean", s.mean()), ("std", s.std()), ("min", s.min()), ("max", s.max()),
                            ("p25", s.quantile(0.25)), ("p50", s.quantile(0.5)), ("p75", s.quantile(0.75))]:
            assert math.isclose(row[stat], value, rel_tol=1e-9, abs_tol=1e-9), (name, stat)


def test_approximate_quartiles_are_values_near_the_rank(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "sensor_readings.parquet"))
    pdf = df.toPandas()
    for row in profile.numeric_summary(df, approx_accuracy=10000).collect():
        s = np.sort(pdf[row.column_name].astype("float64").dropna().to_numpy())
        for q, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert value in set(s)
            lo, hi = np.searchsorted(s, value, "left"), np.searchsorted(s, value, "right")
            target = q * len(s)
            assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s) + 1


def test_missing_and_inventory(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "machine_events.parquet"))
    pdf = df.toPandas()
    missing = {r.column_name: r.missing for r in profile.missing_values(df).collect()}
    for c in pdf.columns:
        assert missing[c] == int(pdf[c].isna().sum()), c
    inventory = profile.column_inventory(df).collect()
    assert [r.column_name for r in inventory] == df.columns
    assert [r.ordinal for r in inventory] == list(range(1, len(df.columns) + 1))
    types = {r.column_name: r.data_type for r in inventory}
    assert types["kafka_offset"] == "bigint" and types["kafka_timestamp"] == "timestamp"
    non_null = {r.column_name: r.non_null for r in inventory}
    assert non_null["torque"] == int(df.filter("torque is not null").count())


def test_preview_order(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "machine_events.parquet"))
    got = profile.preview(df, 20, ["kafka_partition", "kafka_offset", "ingestion_timestamp"]).collect()
    keys = [(r.kafka_partition, r.kafka_offset, r.ingestion_timestamp) for r in got]
    assert keys == sorted(keys) and len(keys) == 20


def test_distributed_selection_matches_pandas_when_intervals_are_cut(spark):
    # Force several narrowing rounds with a tiny group bound, on made-up values
    # with heavy repeats, negatives and a single-value column.
    import pandas as pd

    rng = np.random.default_rng(5)
    n = 20000
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=n),
            "b": rng.integers(0, 3, size=n).astype("float64"),
            "c": np.where(rng.random(n) < 0.1, np.nan, rng.exponential(size=n)),
            "d": np.full(n, 7.0),
        }
    )
    df = spark.createDataFrame(pdf)
    got = {r.column_name: r for r in profile.numeric_summary(df, max_group_rows=50).collect()}
    for name in pdf.columns:
        s = pdf[name].dropna()
        for stat, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            assert math.isclose(got[name][stat], s.quantile(q), rel_tol=1e-12, abs_tol=1e-12), (name, stat)
        assert got[name]["count"] == len(s)


def test_exact_quartiles_of_repeated_values_on_every_path(spark):
    """One 0 and otherwise 1, and values of which half are equal, searched in small groups."""
    df = spark.range(20_000).selectExpr("if(id = 0, 0D, 1D) AS a", "if(id % 2 = 0, 7D, cast(id AS double)) AS b")
    pdf = df.toPandas()
    for limit in (50, 1_000_000):
        for row in profile.numeric_summary(df, max_group_rows=limit).collect():
            assert [row.p25, row.p50, row.p75] == pdf[row.column_name].quantile([0.25, 0.5, 0.75]).tolist()
