"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most d of 64 bits, cut into d + 3 blocks,
agree on at least three whole blocks. So each fingerprint is filed under every
choice of three blocks, and only fingerprints filed together are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.graph import connected_components, roots
from shopfloor.llm.tables import settled
from shopfloor.llm.tiles import meetings

SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16
#: Blocks on which two near fingerprints agree, at about 11 bits each.
SHARED_BLOCKS = 3
#: Fingerprints of one crowded bucket that meet in one comparison, from each of two sides.
TILE = 256


def fingerprint(text: bytes, words_in_shingle: int) -> int:
    """SimHash of the lower-cased words' shingles, as a signed 64-bit number.

    A bit is 1 if it is set in over half of the shingles' XXH64 values, repeats
    included. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_in_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start : min(start + CHUNK, n) + words_in_shingle - 1]
        shingles = zip(*(part[k:] for k in range(min(words_in_shingle, len(part)))), strict=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words_in_shingle: int = 3, into: str = "simhash") -> DataFrame:
    """``docs`` and a column of their texts' fingerprints; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", words_in_shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.withColumn(into, simhash(F.col(text)))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words_in_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its key, ``simhash`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key that links reach. Rows without a key
    link with nothing and have no component. Repeated rows stay repeated.

    Equal fingerprints are one entry in the search, so copies, however many,
    cost one row. A crowded bucket is dealt out in tiles that meet pairwise in
    different tasks, and each meeting returns a tree of links, never all pairs.
    """
    prints = settled(with_fingerprint(docs, text, words_in_shingle).select(F.col(key), "simhash"), "simhash")
    distinct = settled(prints.where(F.col(key).isNotNull()).groupBy("simhash").agg(F.min(key).alias("first")), "fingerprints")
    groups = connected_components(_links(distinct, max_bits))
    named = distinct.join(groups, distinct["first"] == groups["node"], "left")
    named = settled(named.select("simhash", F.coalesce("component", "first").alias("component_id")), "fingerprint-groups")
    component = F.when(F.col(key).isNotNull(), F.col("component_id"))
    return prints.join(named, "simhash", "left").select(key, "simhash", component.alias("component_id"))


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words_in_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest key.

    Of rows that repeat a key one stays. Rows without a key all stay, as nothing
    tells which of them are the same document.

    Texts are shuffled once, by key, at any size: repeated keys go within each task
    first, and the keys that stay meet the texts where these then lie.
    """
    groups = near_groups(docs, key, text, words_in_shingle, max_bits)
    first = settled(groups.where(F.col(key) == F.col("component_id")).select(key).distinct(), "first-of-group")
    kept = docs.dropDuplicates([key]).join(first.hint("shuffle_hash"), key)
    return kept.unionByName(docs.where(F.col(key).isNull())).select(docs.columns)


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of SHARED_BLOCKS out of max_bits + SHARED_BLOCKS blocks, signed."""
    count = max_bits + SHARED_BLOCKS
    cuts = [round(64 * k / count) for k in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    filed = F.explode(
        F.array(*[F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits))])
    )
    buckets = distinct.select("first", "simhash", filed.alias("bucket")).select("first", "simhash", "bucket.*")
    met = meetings(buckets, ["mask", "bits"], "simhash", TILE, ["first", "simhash"])

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def near(members: pa.Array) -> pa.Array:
        flat = members.flatten()
        firsts, prints = flat.field("first").to_numpy(), flat.field("simhash").to_numpy().view(np.uint64)
        second = flat.field("other_side").to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))])
        trees = [_tree(firsts[i:j], prints[i:j], second[i:j], max_bits) for i, j in zip(ends, ends[1:])]
        return pa.array(trees, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return met.select(F.explode(near("members")).alias("link")).select("link.*")


def _tree(firsts: np.ndarray, prints: np.ndarray, second: np.ndarray, max_bits: int) -> list[dict]:
    """Links that join what lies within max_bits of each other, one fewer than each group has members."""
    if len(prints) == 2:
        near = int(prints[0] ^ prints[1]).bit_count() <= max_bits
        return [{"a": int(firsts[0]), "b": int(firsts[1])}] if near else []
    one, two = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(prints)),) * 2
    left, right = np.nonzero(np.bitwise_count(prints[one, None] ^ prints[None, two]) <= max_bits)
    low = roots(len(prints), one[left], two[right])
    return [{"a": int(firsts[i]), "b": int(firsts[low[i]])} for i in np.flatnonzero(low != np.arange(len(prints)))]
