import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import mixing, topk
from tests.llm.frames import documents


@pytest.mark.parametrize("rows", [topk.INDEX_ROWS, 50])
def test_top_k_matches_all_inner_products(spark, monkeypatch, rows):
    monkeypatch.setattr(topk, "INDEX_ROWS", rows)
    monkeypatch.setattr(topk, "QUERY_ROWS", 10)
    points = np.random.default_rng(1).standard_normal((300, 16)) / 4
    points[50:90] = points[10]
    odd = [(900, None), (920, [float("nan")] * 16), (940, [None] * 16), (960, [0.0] * 16), (961, [-1.0])]
    table = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    found = topk.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = {**{i: np.floor(64 * p) for i, p in enumerate(points)}, 960: np.zeros(16), 961: np.array([-64.0] + [0.0] * 15)}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_top_k_leaves_segments_unscored(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy("vec_id").select("embedding").toPandas().embedding
    points = np.floor(64 * np.stack(rows).astype(float)).astype(np.int64)
    impacts = points - points.min(axis=0)
    possible, unscored = topk._possible(points[::20], impacts, int(impacts.max()).bit_length() - 1, list(range(0, len(points), 20)), 20)
    assert unscored > 0 and possible.mean() < 0.2
    scores = points[::20] @ points.T
    scores[np.arange(len(scores)), np.arange(0, len(points), 20)] = -(1 << 60)
    assert all(possible[i, np.argsort(-row)[:20]].all() for i, row in enumerate(scores))


def test_top_k_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 20 == 0
    assert [tuple(r) for r in topk.top_k(table, asks).collect()] == [(0, 1, 1, 64 * 128)]
    assert topk.top_k(table.limit(0), asks).count() == 0
    assert topk.top_k(table.where("vec_id = 1"), asks).count() == 0


@pytest.mark.parametrize("size", [20_000.0, 5e6])
def test_top_k_keeps_large_components(spark, size):
    points = np.random.default_rng(3).standard_normal((200, 8))
    points[::7] *= size
    points[5] = points[7]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    whole = [[int(x) for x in np.floor(64 * p)] for p in points]
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    expected = set()
    for q in range(0, 200, 20):
        best = sorted((-score(q, i), i) for i in range(200) if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in topk.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()} == expected


def test_top_k_refuses_what_has_no_exact_score(spark):
    for large in (1e300, 1e9):
        table = spark.createDataFrame([(0, [large]), (1, [large])], "vec_id long, embedding array<double>")
        with pytest.raises(Exception, match="too large"):
            topk.top_k(table, F.col("vec_id") % 20 == 0).collect()


def plain_targets(sizes):
    """Shares by weight, with what is over a source's limit shared again until nothing is."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {s: (left - sum(full.values())) * weights[s] / sum(w for t, w in weights.items() if t not in full) for s in sizes if s not in full}
        over = {s: 2.0 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(2)
    names = rng.choice(["b", "a", "Z", "é", None, "rare"], 3000, p=[0.4, 0.2, 0.2, 0.1, 0.09, 0.01])
    texts = [None if i % 97 == 0 else "word " * int(rng.integers(0, 60)) for i in range(3000)]
    docs = documents(spark, texts, list(names))
    rows = mixing.mix(docs).collect()
    assert len(rows) == 3000 and rows and {tuple(r) for r in mixing.mix(docs.repartition(7)).collect()} == {tuple(r) for r in rows}
    sizes = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = plain_targets(sizes)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 30
        assert all(r.taken == r.copies * r.size <= 2 * r.size for r in own)


def test_mix_is_fair_to_every_document(spark):
    docs = documents(spark, ["word " * 10] * 400, ["a", "b"] * 200)
    taken = sum((np.array([r.copies for r in mixing.mix(docs, seed=seed).orderBy("doc_id").collect()]) for seed in range(12)), np.zeros(400))
    b = taken[1::2] / 12
    assert abs(b.mean() - 1.0) < 0.02 and taken[0::2].min() == 24


def test_mixed_repeats_rows(spark):
    docs = documents(spark, ["a b", "c d", "", None], ["x", None, "y", "z"])
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == sorted(i for i, n in copies.items() for _ in range(n))
    clashing = docs.withColumns({c: F.lit(c) for c in ("chance", "whole", "cut", "copies", "_copy", "target", "row", "a.b")})
    assert mixing.mixed(clashing).columns == clashing.columns
    assert {(r.chance, r._copy, r["a.b"]) for r in mixing.mixed(clashing).collect()} == {("chance", "_copy", "a.b")}
    assert mixing.mix(docs.limit(0)).count() == 0 == mixing.mixed(docs.limit(0)).count()
