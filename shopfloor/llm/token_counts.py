"""Token counts of texts under a unigram model, without listing the tokens.

A token's chance is how often byte-pair encoding yields it over all texts. A
pre-token is cut so that the product of its tokens' chances is highest. The
distinct pre-tokens of many texts form a trie, walked in sorted order: the best score and its
count up to a byte are computed once for all pre-tokens that share the prefix.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.bpe import LONGEST_REMEMBERED, REMEMBERED, encoder, split

#: Pre-tokens, repeats included, that are counted together; their distinct new ones form one trie.
TOGETHER = 500_000


def log_chances(docs: DataFrame, vocabulary: bytes, text: str = "text") -> bytes:
    """Log chance of each token by its rank, as packed doubles, from the tokens of all texts.

    Each distinct pre-token is encoded once, and at most one row per token reaches the
    driver. Every token counts once more than it occurs, so that none is impossible.
    """

    def pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        packed = lambda: pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pretoken", "n"])
        for batch in batches:
            for one in batch.column(0):
                found.update(split(one.as_py() or ""))
                if len(found) >= TOGETHER:
                    yield packed()
                    found.clear()
        yield packed()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = encoder(vocabulary)
        for batch in batches:
            packed = [run[p] for p in batch.column(0).to_pylist()]
            run.clear()
            ids, places = np.unique(np.frombuffer(b"".join(packed), "<u4"), return_inverse=True)
            totals = np.zeros(len(ids), np.int64)
            np.add.at(totals, places, np.repeat(batch.column(1).to_numpy(), [len(p) // 4 for p in packed]))
            yield pa.record_batch([pa.array(ids.astype(np.int64)), pa.array(totals)], ["id", "n"])

    distinct = docs.select(text).mapInArrow(pretokens, "pretoken string, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
    rows = distinct.mapInArrow(tokens, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(len(encoder(vocabulary).words))
    for row in rows:
        counts[row["id"]] += row["n"]
    return np.log(counts / counts.sum()).tobytes()


@lru_cache(maxsize=2)
def _scores(vocabulary: bytes, chances: bytes) -> dict[bytes, float]:
    """Log chance of each token, and minus infinity for each other string of bytes that a token ends with."""
    tokens = {token: chance for token, chance in zip(encoder(vocabulary).words, np.frombuffer(chances).tolist()) if token}
    return dict.fromkeys((token[at:] for token in tokens for at in range(1, len(token))), -math.inf) | tokens


def counts_by_trie(pretokens: Iterable[str], scores: dict[bytes, float]) -> dict[str, int]:
    """Tokens in the likeliest cut of each distinct pre-token; fewer tokens win a tie."""
    found, path, best, counts = {}, b"", [0.0], [0]
    for word, pretoken in sorted((p.encode(), p) for p in set(pretokens)):
        shared = 0
        while shared < min(len(word), len(path)) and word[shared] == path[shared]:
            shared += 1
        del best[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            highest, fewest = -math.inf, 0
            for at in range(end - 1, -1, -1):
                if (score := scores.get(word[at:end])) is None:
                    break
                score += best[at]
                if score > highest or score == highest and counts[at] < fewest:
                    highest, fewest = score, counts[at]
            best.append(highest)
            counts.append(fewest + 1)
        path, found[pretoken] = word, counts[-1]
    return found


@lru_cache(maxsize=1)
def _known(vocabulary: bytes, chances: bytes) -> dict[str, int]:
    """Counts of pre-tokens that a worker has met, kept between its tasks."""
    return {}


def _totals(texts: list[list[str]], known: dict[str, int], scores: dict[bytes, float]) -> list[int]:
    """Tokens of each text, given as its pre-tokens; only those not yet known are cut."""
    if len(known) >= REMEMBERED:
        known.clear()
    new = counts_by_trie(set().union(*texts).difference(known), scores)
    known.update(new)
    totals = [sum(map(known.__getitem__, text)) for text in texts]
    for pretoken in new:
        if len(pretoken) > LONGEST_REMEMBERED:
            del known[pretoken]
    return totals


def token_count(text: Column, vocabulary: bytes, chances: bytes) -> Column:
    """Number of tokens of a whole text under ``log_chances``; 0 for a null or empty one."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        known, scores = _known(vocabulary, chances), _scores(vocabulary, chances)
        totals, waiting, size = [], [], 0
        for one in texts:
            waiting.append(split(one.as_py() or ""))
            size += len(waiting[-1])
            if size >= TOGETHER:
                totals += _totals(waiting, known, scores)
                waiting, size = [], 0
        return pa.array(totals + _totals(waiting, known, scores), pa.int64())

    return count(text)
