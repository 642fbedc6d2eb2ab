import hashlib
import random
import zlib
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import filter_audit, jobs, merkle
from tests.llm.frames import DOCUMENTS, documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """Root of a list of digests, and each leaf's siblings as (before, after) from its level up."""
    level, places, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(places):
            start = place // 16 * 16
            steps[i].append(("".join(level[start:place]), "".join(level[place + 1 : start + 16])))
            places[i] = place // 16
        level = [sha("".join(level[at : at + 16])) for at in range(0, len(level), 16)]
    return level[0], steps


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row."""
    order = lambda r: (r[0] is not None, r[0] or 0, leaf_of((r[0], r[3], r[2], r[4], r[1])))
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[3] == s), key=order) for s in sources}
    trees = {s: plain_tree([leaf_of((r[0], r[3], r[2], r[4], r[1])) for r in members[s]]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources])
    found = []
    for source, above in zip(sources, upper):
        subroot, steps = trees[source]
        for (key, text, lang, _, n_chars), path in zip(members[source], steps):
            leaf = shown = leaf_of((key, source, lang, n_chars, text))
            if text and zlib.crc32(str(key).encode()) % 5 == 0 and key is not None:
                shown = leaf_of((key, source, lang, n_chars, "".join(c.lower() if c.isascii() else c for c in text)))
            for before, after in path + above:
                shown = sha(before + shown + after)
            found.append((key, leaf, subroot, root, sha("".join(a + b for a, b in path + above)), shown, shown == root))
    return found


def stored(spark, rows, folder, labels=()):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


ODD_KEYS = {
    "dense": [*range(700)],
    "sparse": [(-1) ** i * i**6 * 70 for i in range(700)],
    "repeated": [*range(300), *[7] * 40, *[None] * 60],
    "one": [5],
    "none": [],
}


@pytest.mark.parametrize("kind", ODD_KEYS)
def test_manifest_matches_a_plain_tree(spark, tmp_path, kind):
    rng = random.Random(1)
    source = lambda: rng.choice(["hot"] * 30 + ["é", "Z", "", None] + [f"s{i}" for i in range(20)])
    rows = [(k, rng.choice([None, "", f"Text {rng.random()}", "small", "É Ü"]), rng.choice(["en", None]), source(), rng.choice([3, None])) for k in ODD_KEYS[kind]]
    found = jobs.document_manifest(spark, stored(spark, rows, tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    expected = plain_manifest(rows) if rows else []
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_manifest_keeps_columns_of_any_name(spark):
    leaves = documents(spark, ["a", "b"]).select(F.col("doc_id").alias("at"), F.col("source").alias("tree"), F.sha2("text", 256).alias("digest"), F.lit(1).alias("row"), F.lit(2).alias("a.b"))
    rows = merkle.with_proofs(leaves, "at", "tree", "digest").collect()
    assert sorted((r.row["at"], r.row["row"], r.row["a.b"]) for r in rows) == [(0, 1, 2), (1, 1, 2)]


def plain_failures(text, is_copy):
    words = "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    return "".join(
        letter
        for letter, fails in zip("ABCDE", (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            any(c in "#$%&*|" for c in text),
            is_copy,
        ))
        if fails
    )


def plain_audit(rows, labels):
    marks = {}
    for key, quality, toxic in (row for row in labels if row[0] is not None):
        good, bad = marks.get(key, (False, False))
        marks[key] = (good or quality == 1, bad or toxic == 1)
    docs = [(source or "", plain_failures(text or "", any(k is not None and key is not None and k < key and (t or "") == (text or "") for k, t, *_ in rows)), *marks.get(key, (False, False))) for key, text, _, source, _ in rows]
    found = []
    for part in {d[0] for d in docs}:
        own, shapley, lines = [d[1:] for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                shapley[letter] += len(gone)
                fails = sum(letter in d[0] for d in own)
                lines.append((letter, "".join(order), step, len(left), len(gone), fails - len(gone), sum(d[0] == letter for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)))
        found += [(part, *line, shapley[letter]) for letter, *line in lines]
    return found


def test_filter_audit_matches_applying_every_order(spark, tmp_path):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "Text", "ÉTÉ", "a|b", "x\x1cy", "z"] + [f"w{i}" for i in range(60)])
    texts = [None, "", "A", "word " * 60, *(rng.choice([" ", "\n", "  "]).join(word() for _ in range(rng.choice([3, 49, 50, 80]))) for _ in range(60))]
    rows = [(k, rng.choice(texts), "en", rng.choice(["a", "b", None, ""]), 1) for k in [*range(250), 4, None, None]]
    rows += [rows[9], rows[9]]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in [*range(0, 250, 2), 4, None]]
    found = jobs.filter_orders(spark, stored(spark, rows, tmp_path, labels))
    expected = plain_audit(rows, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert len(expected) == 3 * 600 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_filter_audit_of_an_empty_table(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.mask_counts(docs, labels)).count() == 0
