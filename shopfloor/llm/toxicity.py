"""Toxicity of texts by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary texts, the other on what toxic texts say and
ordinary ones don't; the toxic one holds the ordinary one too. So a window of
words that has toxic passages comes out shorter with the toxic dictionary, and any other
window equally long with both. From how many bytes saved on a text counts as toxic is
calibrated on labelled texts, with dictionaries that were trained without them.

Each word is written as a code of 16 bytes, so that a short word saves as many bytes as a
long one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.quality import held_out

#: Most labelled documents, on average, that the model is fitted to; beyond it a sample by hash is used.
TRAINING_ROWS = 20_000
#: Most distinct words that one document adds to the training; beyond it those of the smallest codes are used.
TRAINING_WORDS = 1000
#: Parts of the training documents; each is compressed with dictionaries of the others to calibrate the chances.
PARTS = 3
#: Documents are called toxic from this score on.
TOXIC_FROM = 0.5

WINDOW_WORDS = 32
CODE_BYTES = 16
#: Bytes of the ordinary dictionary, and at most of the toxic one's own part.
DICTIONARY_BYTES = 16_384
#: A search that finds every match, so that windows without toxic passages save nothing.
SEARCH = {"window_log": 17, "chain_log": 16, "hash_log": 16, "search_log": 3, "min_match": 6, "target_length": 16, "strategy": zstandard.STRATEGY_GREEDY}
#: A word is toxic training material if its share of toxic documents is this many times its share of
#: ordinary ones, and lies this many standard errors above it, over at least so many documents.
LEAST_RATIO, LEAST_DEVIATION, LEAST_DOCUMENTS = 30, 4.0, 3
#: Bytes saved by one word of the toxic dictionary, and the least that a window must save to count.
WORD_SAVES, LEAST_SAVED = 13, 6
#: Chances are calibrated for texts that save as much as 0, 1, 2, ... words do, up to this many.
MOST_WORDS = 8

WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    chances: np.ndarray


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for each lower-cased word of a text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, WORD.findall(text.lower())), np.uint64)


def _spelled(codes: np.ndarray) -> bytes:
    """Each code as 16 bytes without any repetition inside."""
    return np.stack([codes, codes * np.uint64(0x9E3779B97F4A7C15)], axis=1).tobytes()


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=content, compression_params=zstandard.ZstdCompressionParameters(write_content_size=False, **SEARCH))


def saved_bytes(codes: np.ndarray, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """For each window of a text, by how many bytes the toxic dictionary compresses it further."""
    spelled, size = _spelled(codes), WINDOW_WORDS * CODE_BYTES
    one, two = _compressor(ordinary), _compressor(toxic)
    windows = (spelled[at : at + size] for at in range(0, len(spelled), size))
    return np.array([len(one.compress(w)) - len(two.compress(w)) for w in windows], np.int64)


def evidence(text: str, ordinary: bytes, toxic: bytes) -> float:
    """What all windows of a text save, as a number of words."""
    saved = saved_bytes(word_codes(text), ordinary, toxic)
    return float(saved[saved >= LEAST_SAVED].sum()) / WORD_SAVES


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """The toxicity model of the labelled documents that are not held out.

    Only labels 0 and 1 count. Up to TRAINING_ROWS labelled documents are used, and up to
    TRAINING_WORDS distinct words of each train the dictionaries, which bounds what meets on
    the driver; which ones depends on keys and words alone. The thresholds are calibrated on
    the whole texts. Without documents of both labels every text scores the share of
    label 1, or 0.5.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(key))).select(F.col(key).alias("key"), F.col(label).alias("label"))
    share = TRAINING_ROWS / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    part = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(PARTS)).cast("int").alias("part")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(usable), "key").select("label", part, "text")

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(word_codes(t.as_py() or ""))[:TRAINING_WORDS].tobytes() for t in texts], pa.binary())

    found = rows.select("label", "part", words("text").alias("words")).toArrow()
    codes = [np.frombuffer(w.as_py(), np.uint64) for w in found["words"]]
    parts = found["part"].to_numpy()
    *without, whole = dictionaries(codes, found["label"].to_numpy(), [*(parts != p for p in range(PARTS)), parts >= 0])

    @F.arrow_udf("double")
    def weighed(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([evidence(t.as_py() or "", *without[p]) for t, p in zip(texts, parts.to_pylist())], pa.float64())

    found = rows.select("label", weighed("text", "part").alias("evidence")).toArrow()
    return ToxicityModel(*whole, calibrated(found["evidence"].to_numpy(), found["label"].to_numpy()))


def calibrated(given: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Chance of label 1 for evidence of 0, 1, ..., MOST_WORDS words; it never falls. Rare evidence stays near the overall share."""
    overall = (labels.sum() + 0.5) / (len(labels) + 1)
    steps = np.minimum(np.rint(given), MOST_WORDS).astype(int)
    chance = (np.bincount(steps, labels, MOST_WORDS + 1) + overall) / (np.bincount(steps, minlength=MOST_WORDS + 1) + 1)
    return np.maximum.accumulate(chance)


def dictionaries(codes: list[np.ndarray], labels: np.ndarray, subsets: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
    """The ordinary and the toxic dictionary of each subset of documents, given as their distinct words' codes."""
    words, places = np.unique(np.concatenate([np.empty(0, np.uint64), *codes]), return_inverse=True)
    sizes = np.array([len(c) for c in codes], int)
    held = np.split(places, np.cumsum(sizes)[:-1]) if len(codes) else []
    marks = np.repeat(labels, sizes)
    found = []
    for subset in subsets:
        inside = np.repeat(subset, sizes)
        shares, counts = [], []
        for kind in (0, 1):
            count = np.bincount(places[inside & (marks == kind)], minlength=len(words))
            counts.append(count)
            shares.append(count / max(1, (subset & (labels == kind)).sum()))
        telling = _telling(*shares, *counts, (subset & (labels == 0)).sum(), (subset & (labels == 1)).sum())
        common = shares[0] > 0
        chosen = [_most_widespread(shares[0], common), _most_widespread(shares[1], telling)]
        ordinary, toxic = (_trained(words, [held[i] for i in np.flatnonzero(subset & (labels == kind))], chosen[kind]) for kind in (0, 1))
        found.append((ordinary, toxic + ordinary))
    return found


def _telling(ordinary: np.ndarray, toxic: np.ndarray, in_ordinary: np.ndarray, in_toxic: np.ndarray, n: int, m: int) -> np.ndarray:
    """Which words mark toxic documents, from their shares and numbers of documents of either kind."""
    share = (in_ordinary + in_toxic) / max(1, n + m)
    error = np.sqrt(share * (1 - share) * (1 / max(1, n) + 1 / max(1, m)))
    return (in_toxic >= LEAST_DOCUMENTS) & (toxic > LEAST_RATIO * ordinary) & (toxic - ordinary > LEAST_DEVIATION * error)


def _most_widespread(shares: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted words that fit a dictionary, as a mask."""
    places = np.flatnonzero(wanted)
    mask = np.zeros(len(shares), bool)
    mask[places[np.argsort(-shares[places], kind="stable")[: DICTIONARY_BYTES // CODE_BYTES]]] = True
    return mask


def _trained(words: np.ndarray, documents: list[np.ndarray], chosen: np.ndarray) -> bytes:
    """A zstandard dictionary trained on what the documents have of the chosen words."""
    samples = [s for s in (_spelled(words[d[chosen[d]]]) for d in documents) if s]
    try:
        size = int(chosen.sum()) * CODE_BYTES + 512
        return zstandard.train_dictionary(size, samples, k=CODE_BYTES, d=8, f=20, accel=1).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the words themselves will do
        return _spelled(words[chosen])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a whole text is toxic; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        given = [evidence(t.as_py() or "", model.ordinary, model.toxic) for t in texts]
        return pa.array(np.interp(given, np.arange(MOST_WORDS + 1), model.chances), pa.float64())

    return score(text)
