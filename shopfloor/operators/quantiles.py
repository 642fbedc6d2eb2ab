"""Exact quantiles of large columns without holding a column in one task.

Each wanted order statistic (a 0-based rank within one key's sorted values)
is found by narrowing a value interval that must contain it. Ranks of the
same key that share an interval are served together:

1. every open interval counts its values and takes their minimum and
   maximum; an interval holding one distinct value answers its ranks at once;
2. an interval with more than ``max_group_rows`` values is cut at ``fanout``
   approximate quantiles (Greenwald-Khanna sketches, bounded memory), the
   values at and between the cuts are counted (exact, one hash aggregate), and
   each rank is answered by the cut it falls on or moves between two cuts.
   Values that repeat often are cuts themselves, so what lies between shrinks
   in every round, however the values are distributed;
3. a small interval is finished with ``row_number`` over its values, a
   window group of at most ``max_group_rows`` rows, picking all its ranks in
   one sort.

When the number of values per key is known up front, keys that are small
enough go straight to step 3. Only counts, sketch cut points and the answers
come back to the driver: a few numbers per wanted rank. Every pass over the
values is a distributed scan with partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


@dataclass
class _Target:
    key: str
    rank: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    value: float | None = None

    def interval(self) -> tuple[str, float | None, float | None, int]:
        return (self.key, self.lo, self.hi, self.below)


def _intervals(targets: list[_Target]) -> dict[int, list[_Target]]:
    """Open targets grouped by the interval they are searched in, numbered."""
    groups: dict[tuple, list[_Target]] = {}
    for t in targets:
        groups.setdefault(t.interval(), []).append(t)
    return dict(enumerate(groups.values()))


def _interval_rows(values: DataFrame, intervals: dict[int, list[_Target]], key: str, value: str) -> DataFrame:
    """Values inside each open interval (lo, hi), tagged with the interval id.

    The interval table has a handful of rows per key, so it is broadcast."""
    schema = StructType(
        [
            StructField("_iid", IntegerType()),
            StructField("_key", StringType()),
            StructField("_lo", DoubleType()),
            StructField("_hi", DoubleType()),
        ]
    )
    rows = [(iid, ts[0].key, ts[0].lo, ts[0].hi) for iid, ts in intervals.items()]
    table = F.broadcast(values.sparkSession.createDataFrame(rows, schema))
    v = F.col(value)
    inside = (F.col("_lo").isNull() | (v > F.col("_lo"))) & (F.col("_hi").isNull() | (v < F.col("_hi")))
    return values.join(table, F.col(key) == F.col("_key")).filter(inside).select("_iid", v.alias("_v"))


def exact_order_statistics(
    values: DataFrame,
    wanted: dict[str, list[int]],
    key: str = "column_name",
    value: str = "v",
    max_group_rows: int = 1_000_000,
    fanout: int = 64,
    counts: dict[str, int] | None = None,
) -> dict[tuple[str, int], float]:
    """The value at each wanted 0-based rank of each key's sorted non-null values.

    With ``counts`` (values per key) known, keys small enough are ranked at
    once without a counting pass."""
    targets = [_Target(k, r) for k, ranks in wanted.items() for r in sorted(set(ranks))]
    if counts is not None:
        small = [t for t in targets if counts.get(t.key, 0) <= max_group_rows]
        if small:
            groups = _intervals(small)
            _finish(_interval_rows(values, groups, key, value), groups)
    while True:
        open_targets = [t for t in targets if t.value is None]
        if not open_targets:
            break
        groups = _intervals(open_targets)
        rows = _interval_rows(values, groups, key, value)
        stats = {
            r["_iid"]: r
            for r in rows.groupBy("_iid")
            .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
            .collect()
        }
        small, large = {}, {}
        for iid, ts in groups.items():
            s = stats[iid]
            if s["lo"] == s["hi"]:
                for t in ts:
                    t.value = s["lo"]
            elif s["n"] <= max_group_rows:
                small[iid] = ts
            else:
                large[iid] = ts
        if small:
            _finish(rows, small)
        if large:
            _narrow(rows, large, fanout)
    return {(t.key, t.rank): t.value for t in targets}


def _finish(rows: DataFrame, groups: dict[int, list[_Target]]) -> None:
    """Rank each (bounded) interval once and pick all of its wanted positions."""
    positions = {iid: sorted({t.rank - t.below + 1 for t in ts}) for iid, ts in groups.items()}
    wanted = F.create_map(
        *[x for iid, pos in positions.items() for x in (F.lit(iid), F.array(*[F.lit(p) for p in pos]))]
    )
    order = Window.partitionBy("_iid").orderBy("_v")
    found = (
        rows.filter(F.col("_iid").isin(list(positions)))
        .withColumn("_pos", F.row_number().over(order))
        .filter(F.array_contains(wanted[F.col("_iid")], F.col("_pos")))
        .select("_iid", "_pos", "_v")
        .collect()
    )
    answers = {(r["_iid"], r["_pos"]): r["_v"] for r in found}
    for iid, ts in groups.items():
        for t in ts:
            t.value = answers[(iid, t.rank - t.below + 1)]


def _narrow(rows: DataFrame, groups: dict[int, list[_Target]], fanout: int) -> None:
    """Cut each large interval at approximate quantiles; each rank is that of a cut or moves between two."""
    ids = list(groups)
    probs = [i / fanout for i in range(1, fanout)]
    subset = rows.filter(F.col("_iid").isin(ids))
    cuts = {
        r["_iid"]: sorted(set(r["cuts"]))
        for r in subset.groupBy("_iid").agg(F.percentile_approx("_v", probs, 10 * fanout).alias("cuts")).collect()
    }
    cut_table = F.broadcast(
        rows.sparkSession.createDataFrame(
            [(iid, [float(c) for c in cuts[iid]]) for iid in ids], "_iid int, _cuts array<double>"
        )
    )
    # Even pieces lie between cuts, odd ones hold the values equal to a cut.
    passed = lambda c: F.when(F.col("_v") > c, 2).when(F.col("_v") == c, 1).otherwise(0)
    piece = F.aggregate("_cuts", F.lit(0), lambda acc, c: acc + passed(c))
    counts: dict[int, dict[int, int]] = {}
    for r in (
        subset.join(cut_table, "_iid").groupBy("_iid", piece.alias("_piece")).agg(F.count(F.lit(1)).alias("n")).collect()
    ):
        counts.setdefault(r["_iid"], {})[r["_piece"]] = r["n"]
    for iid, ts in groups.items():
        c = cuts[iid]
        for t in ts:
            seen = t.below
            for p in range(2 * len(c) + 1):
                n = counts[iid].get(p, 0)
                if seen + n > t.rank:
                    if p % 2:
                        t.value = c[p // 2]
                    else:
                        t.lo = c[p // 2 - 1] if p > 0 else t.lo
                        t.hi = c[p // 2] if p < 2 * len(c) else t.hi
                        t.below = seen
                    break
                seen += n


def exact_quantiles(
    values: DataFrame,
    counts: dict[str, int],
    probs: Sequence[float],
    key: str = "column_name",
    value: str = "v",
    max_group_rows: int = 1_000_000,
    fanout: int = 64,
) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation at position ``q * (count - 1)``."""
    positions = {k: [q * (n - 1) for q in probs] for k, n in counts.items() if n > 0}
    wanted = {
        k: [r for p in pos for r in (math.floor(p), min(math.floor(p) + 1, counts[k] - 1))]
        for k, pos in positions.items()
    }
    stats = exact_order_statistics(values, wanted, key, value, max_group_rows, fanout, counts) if wanted else {}
    out: dict[str, list[float | None]] = {}
    for k, n in counts.items():
        if n == 0:
            out[k] = [None] * len(probs)
            continue
        qs = []
        for p in positions[k]:
            i = math.floor(p)
            a, b = stats[(k, i)], stats[(k, min(i + 1, n - 1))]
            qs.append(a + (b - a) * (p - i))
        out[k] = qs
    return out
