"""Exact top-k search by integer inner product over an impact-ordered index.

Every component, less the least of its dimension, is an impact of at least 0. Its
binary digits file the vector under posting segments of impacts ..., 8, 4, 2, 1, and
the segments of all dimensions are scored from the highest impact down. What
the segments still to come can add to a score is known, so scoring stops once it is
cheaper to score exactly the vectors that can still be among the best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one index and queries that meet it in one task.
INDEX_ROWS = 4096
QUERY_ROWS = 4096
#: Queries scored at a time, which bounds the memory for scores.
SCORED_AT_ONCE = 256
#: Scoring one vector exactly costs as much as scoring this many under one more digit, where all are scored at once.
EXACT_COST = 10
#: Integer components are smaller than this, so that the difference of two fits 64 bits.
LARGEST = 1 << 62


def whole_numbers(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component, as integers; null for a vector that takes no part.

    That is a null vector, or one with a null or non-finite component. A finite
    component of LARGEST or more after scaling is an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.abs(x) < float(LARGEST))
    too_large = F.raise_error(F.lit(f"A vector has a component of {LARGEST / scale:g} or more, too large for an exact score"))
    return F.when(finite & fits, F.transform(scaled, lambda x: F.floor(x).cast("long"))).when(finite, too_large)


def top_k(table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, scale: float = 64.0) -> DataFrame:
    """For each row for which ``is_query`` holds, the k other rows with the highest inner products.

    Returns query_id, rank from 1, the found row's key and score; ties go to the smaller key.
    Rows without a key take no part; a shorter vector counts as followed by zeros.
    A score among the best that doesn't fit 64 bits is an error.

    Queries and vectors meet in blocks of bounded size, one pair of blocks in a
    task. Each pair returns its k best, of which Spark keeps the best k per query.
    """
    rows = table.select(F.col(key).alias("id"), whole_numbers(F.col(vector), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-n // INDEX_ROWS)), max(1, -(-asking // QUERY_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    query_block = F.pmod(F.xxhash64("id"), F.lit(query_blocks))
    indexed = rows.select("id", "v", F.lit(False).alias("asks"), block.alias("b"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    queries = rows.where("asks").select("id", "v", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), query_block.alias("q"))
    met = indexed.union(queries).groupBy("b", "q").agg(F.collect_list(F.struct("id", "v", "asks")).alias("members"))

    @F.arrow_udf("array<struct<query_id:long,id:long,score:long>>")
    def best(members: pa.Array) -> pa.Array:
        return pa.array([_best_of(members[i].values, k) for i in range(len(members))], pa.list_(pa.struct([(c, pa.int64()) for c in ("query_id", "id", "score")])))

    found = met.select(F.explode(best("members")).alias("found")).select("found.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _best_of(members: pa.StructArray, k: int) -> pa.Array:
    ids, asks = members.field("id").to_numpy(), members.field("asks").to_numpy(zero_copy_only=False)
    vectors = members.field("v")
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(ids), max(1, lengths.max())), np.int64)
    points[np.arange(points.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    parts = search(points[asks], ids[asks], points[~asks], ids[~asks], k)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in parts], ["query_id", "id", "score"])


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best points but itself: query ids, ids and scores."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 3]
    if not len(points):
        return out[0]
    least = points.min(axis=0)
    impacts = points - least
    highest = int(impacts.max()).bit_length() - 1
    own = dict(zip(ids.tolist(), range(len(ids))))
    for at in range(0, len(queries), SCORED_AT_ONCE):
        part, part_ids = queries[at : at + SCORED_AT_ONCE], query_ids[at : at + SCORED_AT_ONCE]
        possible, _ = _possible(part, impacts, highest, [own.get(i) for i in part_ids.tolist()], k)
        for query, query_id, members in zip(part, part_ids, possible):
            members = np.flatnonzero(members)
            scores, first = _first(points[members], query, ids[members], k)
            out.append((np.full(len(first), query_id), ids[members[first]], scores))
    return tuple(np.concatenate(x) for x in zip(*out))


def _first(points: np.ndarray, query: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores and places of the k best points; sums that may not fit 64 bits are taken over Python's integers."""
    if np.abs(points).max(initial=0) * np.abs(query.astype(np.float64)).sum() < 2.0**62:
        scores = points @ query
        first = np.lexsort((ids, -scores))[:k]
    else:
        scores = points.astype(object) @ query.astype(object)
        first = np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], np.int64)
    return scores[first].astype(np.int64), first


def _possible(queries: np.ndarray, impacts: np.ndarray, highest: int, own: list[int | None], k: int) -> tuple[np.ndarray, int]:
    """Which points can be among each query's k best, and how many digits could be left unscored."""
    weights = queries.astype(np.float64)
    scores = np.zeros((len(queries), len(impacts)))
    itself = [(row, column) for row, column in enumerate(own) if column is not None]
    if itself:
        scores[tuple(zip(*itself))] = -np.inf
    possible = scores > -np.inf
    # Below 2^53 every sum is exact; above, rounding may move a score by this much at most.
    reach = np.abs(weights).sum(axis=1) * 2.0 ** (highest + 1)
    rounding = np.where(reach < 2.0**53, 0.0, reach * (impacts.shape[1] + highest + 8) * 2.0**-50)
    digit = 0
    for digit in range(highest, -1, -1):
        segments = ((impacts >> digit) & 1).astype(np.float64)
        scores += (weights * (1 << digit)) @ segments.T
        if len(impacts) > k:
            open_ = np.abs(weights).sum(axis=1) * ((1 << digit) - 1)
            kth = np.partition(scores, -k, axis=1)[:, -k]
            possible = (scores >= (kth - open_ - rounding)[:, None]) & (scores > -np.inf)
        if possible.mean() * EXACT_COST <= digit:
            break
    return possible, digit
