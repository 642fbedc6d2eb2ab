"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two unit vectors at a cosine c differ along a random direction by a normal
variable of deviation sqrt(2 - 2c). So a near pair falls into one window, as wide
as that deviation on either side of a vector, in about two thirds of many random
directions, and a far pair in few. Pairs that collide often enough are verified by their
exact cosine. The count asked for is the largest that a pair at the least cosine
still reaches with the wanted recall.

Within a small label every two vectors are compared. In a large one, each vector is filed
under cells of several projections at once, in several independent tables, and only vectors that
share a cell are. Cells get finer as a label grows, and tables more, so that the recall stays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.graph import connected_components, roots
from shopfloor.llm.tables import settled
from shopfloor.llm.tiles import meetings

#: Random directions; their chance that a pair at the least cosine collides is erf(1 / sqrt(2)).
DIRECTIONS = 64
COLLISION_CHANCE = math.erf(1 / math.sqrt(2))
#: Vectors from either side of one comparison.
TILE = 1024
#: Width of a cell along one projection, in deviations of a pair at the least cosine, and the chances that such
#: a pair and a pair of unrelated vectors (at the default cosine) share it.
CELL_WIDTH = 4.0
CELL_CHANCE, FAR_CHANCE = 0.8, 0.39
#: Pairs verified at a time, which bounds the memory of a dense group.
VERIFIED_AT_ONCE = 1 << 16


def needed_collisions(recall: float, directions: int = DIRECTIONS, chance: float = COLLISION_CHANCE) -> int:
    """The largest count that a pair at the least cosine reaches with probability ``recall``."""
    missed = 0.0
    for count in range(directions + 1):
        missed += math.comb(directions, count) * chance**count * (1 - chance) ** (directions - count)
        if missed > 1 - recall:
            return count
    return directions


@dataclass(frozen=True)
class Filing:
    """How a label's vectors are filed: ``tables`` of cells, each cell of ``projections`` of them. None: one cell for all."""

    projections: int
    tables: int


def filing(rows: float, recall: float) -> Filing:
    """The cheapest filing of a label of so many vectors that keeps the wanted recall.

    A vector costs one tile and its cell's other vectors in every table.
    """
    options = [Filing(0, 1)]
    options += [Filing(k, math.ceil(math.log(1 - recall) / math.log(1 - CELL_CHANCE**k))) for k in range(1, 21)]
    return min(options, key=lambda f: f.tables * (rows * FAR_CHANCE**f.projections + TILE))


def cells(points: np.ndarray, projections: int, tables: int, width: float) -> np.ndarray:
    """For each unit vector, a code of its cell in every table."""
    if not projections:
        return np.zeros((len(points), tables), np.int64)
    rng = np.random.default_rng(1)
    directions, offsets = rng.standard_normal((points.shape[1], tables * projections)), rng.random(tables * projections)
    places = np.floor(points @ directions / width + offsets).astype(np.int64).reshape(len(points), tables, projections)
    return (places * rng.integers(1, 1 << 62, projections)).sum(axis=2)


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, is not all zeros and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = 0.93, recall: float = 0.9999
) -> DataFrame:
    """One row per row of ``table``: key, n_links, component_id and kept.

    Vectors link if their labels are equal, their lengths too, and their cosine
    is at least ``min_cosine``. n_links counts the others linked directly,
    component_id is the smallest key that links reach, and kept tells whether that is
    the row's own. Rows with an unusable vector or a null label link with nothing;
    a row without a key links with nothing either and has no component.

    Equal vectors are one entry with a count of copies. The search compares
    tiles of a cell's vectors, so no task holds a whole cell, and returns sums
    and a tree of links, never all pairs. A link is missed with a chance of about 1 - ``recall``.
    """
    rows = table.select(F.col(key), F.col(label), F.col(vector))
    usable = rows.where(is_usable(F.col(vector)) & F.col(label).isNotNull() & F.col(key).isNotNull())
    distinct = settled(usable.groupBy(label, vector).agg(F.min(key).alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    found = settled(_links(distinct.withColumn("length", F.size(vector)), label, vector, min_cosine, recall), "vector-links")
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links, "first", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(label, vector, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    found = rows.join(settled(named, "vector-groups"), [label, vector], "left")
    linked = F.col("n_links").isNotNull() & F.col(key).isNotNull()
    return found.select(
        key,
        F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(linked, F.col("component_id")).otherwise(F.col(key)).alias("component_id"),
        (linked & (F.col(key) == F.col("component_id")) | F.col("n_links").isNull() & F.col(key).isNotNull()).alias("kept"),
    )


def _links(distinct: DataFrame, label: str, vector: str, min_cosine: float, recall: float) -> DataFrame:
    """For each distinct vector and comparison with links: first, links (copies counted) and root, a vector it reaches."""
    needed, width = needed_collisions(recall), CELL_WIDTH * math.sqrt(max(1e-9, 2 - 2 * min_cosine))
    met = meetings(_filed(distinct, label, vector, recall, width), [label, "length", "table", "cell"], "first", TILE, ["first", "copies", vector, "table", "cells"])

    @F.arrow_udf("array<struct<first:long,links:long,root:long>>")
    def compared(members: pa.Array) -> pa.Array:
        out = []
        for k in range(len(members)):
            group = members[k].values
            firsts, copies = (group.field(c).to_numpy() for c in ("first", "copies"))
            second = group.field("other_side").to_numpy(zero_copy_only=False)
            points = group.field(vector).flatten().to_numpy().astype(np.float64).reshape(len(group), -1)
            left, right = near_pairs(points, second, min_cosine, needed)
            # A pair that shares cells of several tables counts in the first of them.
            earlier = np.stack(group.field("cells").to_numpy(zero_copy_only=False))[:, : group.field("table")[0].as_py()]
            fresh = ~(earlier[left] == earlier[right]).any(axis=1)
            left, right = left[fresh], right[fresh]
            links = np.bincount(left, copies[right], len(group)) + np.bincount(right, copies[left], len(group))
            low = roots(len(group), left, right)
            out.append([{"first": int(firsts[i]), "links": int(links[i]), "root": int(firsts[low[i]])} for i in np.flatnonzero(links)])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))

    return met.select(F.explode(compared("members")).alias("found")).select("found.*")


def _filed(distinct: DataFrame, label: str, vector: str, recall: float, width: float) -> DataFrame:
    """``distinct`` with a row per table, the vector's cell there, and its ``cells`` of all tables."""
    # The filings of labels of 2, 4, 8, ... vectors; a label takes that of the largest number it reaches.
    by_size = F.array(*(F.struct(F.lit(f.projections).alias("projections"), F.lit(f.tables).alias("tables")) for f in (filing(2.0**k, recall) for k in range(50))))

    @F.arrow_udf("array<long>")
    def codes(vectors: pa.Array, projections: pa.Array, tables: pa.Array) -> pa.Array:
        out: list[np.ndarray | None] = [None] * len(vectors)
        kinds: dict[tuple[int, int, int], list[int]] = {}
        for i, kind in enumerate(zip(vectors.value_lengths().to_pylist(), projections.to_pylist(), tables.to_pylist())):
            kinds.setdefault(kind, []).append(i)
        for (length, *shape), members in kinds.items():
            points = vectors.take(pa.array(members)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            for i, code in zip(members, cells(_unit(points), *shape, width)):
                out[i] = code
        return pa.array(out, pa.list_(pa.int64()))

    sizes = distinct.groupBy(label, "length").agg(F.get(by_size, F.floor(F.log2(F.count("*"))).cast("int")).alias("filing"))
    filed = distinct.join(sizes, [label, "length"]).withColumn("cells", codes(vector, "filing.projections", "filing.tables")).drop("filing")
    return settled(filed, "vector-cells").select("*", F.posexplode("cells").alias("table", "cell"))


def _unit(points: np.ndarray) -> np.ndarray:
    unit = points / np.abs(points).max(axis=1, keepdims=True)
    return unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True))


def near_pairs(points: np.ndarray, second: np.ndarray, min_cosine: float, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs at min_cosine or more: across the two sides, or within the one that there is."""
    unit = _unit(points)
    one, two = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(points)),) * 2
    hits = collisions(unit[one], unit[two], math.sqrt(max(0.0, 2 - 2 * min_cosine)))
    if not second.any():
        hits = np.triu(hits, 1)
    left, right = np.nonzero(hits >= needed)
    near = np.zeros(len(left), bool)
    for at in range(0, len(left), VERIFIED_AT_ONCE):
        part = slice(at, at + VERIFIED_AT_ONCE)
        near[part] = np.einsum("ij,ij->i", unit[one[left[part]]], unit[two[right[part]]]) >= min_cosine
    return one[left[near]], two[right[near]]


def collisions(queries: np.ndarray, others: np.ndarray, half_window: float) -> np.ndarray:
    """In how many random directions each of ``others`` lies in the window centred on each query.

    The others are sorted along each direction, so a window is a range of ranks.
    """
    directions = np.random.default_rng(0).standard_normal((queries.shape[1], DIRECTIONS))
    hits = np.zeros((len(queries), len(others)), np.uint8)
    for centres, values in zip((queries @ directions).T, (others @ directions).T):
        order = np.argsort(values)
        rank = np.empty(len(others), np.uint16)
        rank[order] = np.arange(len(others), dtype=np.uint16)
        start = np.searchsorted(values[order], centres - half_window, "left").astype(np.uint16)
        width = np.searchsorted(values[order], centres + half_window, "right").astype(np.uint16) - start
        hits += (rank[None, :] - start[:, None]) < width[:, None]
    return hits
