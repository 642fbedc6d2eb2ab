import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopfloor.llm import simhash, vectors
from shopfloor.llm.graph import connected_components
from tests.llm.frames import documents, groups

WORDS = [f"w{i}é" for i in range(300)]


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts(monkeypatch):
    long = " ".join(random.Random(1).choices(WORDS, k=500))
    texts = ["", " \n", "One", "one TWO", "a b c", "É é A", "same same same same same", long]
    for chunk in (1 << 16, 7):
        monkeypatch.setattr(simhash, "CHUNK", chunk)
        assert [simhash.fingerprint(t.encode(), 3) & (2**64 - 1) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_close_fingerprints_agree_on_a_mask():
    masks = [m & (2**64 - 1) for m in simhash.block_masks(3)]
    rng = random.Random(2)
    for _ in range(500):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not bits & m for m in masks)


@pytest.mark.parametrize("tile", [simhash.TILE, 8])
def test_near_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(3)
    base = rng.choices(WORDS, k=120)
    near = [" ".join(w if i != k else "other" for i, w in enumerate(base)) for k in range(0, 120, 2)]
    texts = [None, "", "short", *near, " ".join(base), " ".join(base), *(" ".join(rng.choices(WORDS, k=40)) for _ in range(30))]
    rows = simhash.near_groups(documents(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = groups(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.simhash & (2**64 - 1) for r in rows} == dict(enumerate(prints))


def test_near_groups_keep_rows_without_key_and_repeats(spark):
    docs = documents(spark, ["a b c d", "a b c d", "e f g h"]).withColumn("simhash", F.lit("clash"))
    odd = docs.unionByName(docs.where("doc_id = 0")).unionByName(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    rows = simhash.near_groups(odd).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id is not None) == [(0, 0), (0, 0), (1, 0), (2, 2)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    kept = simhash.one_per_group(odd)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2]
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_connected_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, *((7, i) for i in range(8, 60)), (5, 5), (None, 3), (7, 8)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(101, 161), 100), **dict.fromkeys(range(8, 60), 7)}


@pytest.mark.parametrize("tile, filing", [(vectors.TILE, None), (16, None), (16, vectors.Filing(3, 25))])
def test_near_vectors_match_all_cosines(spark, monkeypatch, tile, filing):
    monkeypatch.setattr(vectors, "TILE", tile)
    if filing:
        monkeypatch.setattr(vectors, "filing", lambda rows, recall: filing)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 24))
    points = np.repeat(centres, 10, axis=0) + rng.standard_normal((120, 24)) * rng.choice([0.1, 0.25, 0.4], (120, 1))
    points[7] = points[3] * 2
    points[20] = points[21] = points[22]
    labels = [None if i % 29 == 0 else i // 60 for i in range(120)]
    odd = [(200, None, 0), (201, [0.0] * 24, 0), (202, [float("nan")] + [1.0] * 23, 0), (203, [None] + [1.0] * 23, 0), (204, [float("inf")] * 24, 0), (205, [], 0), (206, [1.0, 2.0], 0)]
    table = spark.createDataFrame([*((i, p.tolist(), label) for i, (p, label) in enumerate(zip(points, labels))), *odd], "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.array([[a == b and a is not None for b in labels] for a in labels])
    np.fill_diagonal(near, False)
    expected = {i: (int(near[i].sum()), c) for i, c in groups(list(range(120)), lambda a, b: near[a, b]).items()}
    rows = vectors.near_vectors(table).collect()
    assert near.sum() > 100
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {**expected, **{i: (0, i) for i, *_ in odd}}
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_needed_collisions_keep_the_wanted_recall():
    rng = np.random.default_rng(5)
    first = rng.standard_normal((2000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    across = rng.standard_normal((2000, 64))
    across -= (across * first).sum(axis=1, keepdims=True) * first
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    second = 0.93 * first + (1 - 0.93**2) ** 0.5 * across
    hits = np.array([vectors.collisions(a[None], b[None], 0.14**0.5)[0, 0] for a, b in zip(first, second)])
    assert (hits >= vectors.needed_collisions(0.99)).mean() > 0.97


def test_cells_keep_near_pairs_and_part_others():
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first, others = unit(rng.standard_normal((2000, 64))), unit(rng.standard_normal((2000, 64)))
    across = unit(others - (others * first).sum(axis=1, keepdims=True) * first)
    second = 0.93 * first + (1 - 0.93**2) ** 0.5 * across
    small, large = vectors.filing(5000, 0.999), vectors.filing(1e7, 0.999)
    assert small == vectors.Filing(0, 1) and large.projections > 5
    codes = [vectors.cells(x, large.projections, large.tables, vectors.CELL_WIDTH * 0.14**0.5) for x in (first, second, others)]
    assert (codes[0] == codes[1]).any(axis=1).mean() > 0.99
    assert (codes[0] == codes[2]).mean() < 0.001


def test_work_grows_more_slowly_than_pairs():
    cost = lambda n: n * (f := vectors.filing(n, 0.9999)).tables * (n * vectors.FAR_CHANCE**f.projections + vectors.TILE)
    assert cost(5e7) < 10 * cost(1e7)
