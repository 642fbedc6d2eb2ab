"""A classifier of document quality, fitted to labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.additive_model import AdditiveModel, fit

#: Most labelled documents, on average, that the model is fitted to; beyond it a sample by hash is used.
TRAINING_ROWS = 20_000
#: One document in this many is held out, by the CRC-32 of its key.
FOLDS = 5
#: Documents are rejected below this score.
REJECT_BELOW = 0.3

LETTERS = np.r_[65:91, 97:123]
CAPITALS = np.r_[65:91]
DIGITS = np.r_[48:58]
SPACES = np.r_[9:14, 32]
SENTENCE_MARKS = np.array([33, 44, 46, 58, 59, 63])
SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in SENTENCE_MARKS])
BEYOND_ASCII = np.r_[128:256]


def text_features(text: bytes) -> list[float]:
    """Figures of a whole text that say how it is written, not where it comes from.

    Lengths, shares of kinds of characters, how often words, lines and characters
    repeat, and exclamation marks per word. An empty text gives zeros.
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words = max(1, len(text)), text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = int(counts[LETTERS].sum())
    shares = counts[counts > 0] / size
    return [
        float(np.log1p(len(words))),
        (len(text) - counts[SPACES].sum()) / max(1, len(words)),
        letters / size,
        counts[CAPITALS].sum() / max(1, letters),
        counts[DIGITS].sum() / size,
        counts[SENTENCE_MARKS].sum() / max(1, len(words)),
        counts[SYMBOLS].sum() / size,
        counts[BEYOND_ASCII].sum() / size,
        counts[33] / max(1, len(words)),
        len(set(words)) / max(1, len(words)),
        len(set(lines)) / max(1, len(lines)),
        float(-(shares * np.log2(shares)).sum()),
    ]


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> AdditiveModel:
    """The quality model of the labelled documents that are not held out.

    Only labels 0 and 1 count. Up to TRAINING_ROWS labelled documents are used, a
    bound that keeps the features that meet on the driver to a few megabytes; which ones
    depends on their keys alone.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(key))).select(key, F.col(label).alias("label"))
    share = TRAINING_ROWS / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select(key, text).join(F.broadcast(usable), key).select(key, "label", _features()(F.col(text)).alias("features"))
    found = rows.orderBy(key, "label").toArrow()
    features = np.array(found["features"].to_pylist(), float).reshape(found.num_rows, len(text_features(b"")))
    return fit(features, found["label"].to_numpy().astype(float))


def _features():
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    return features


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is good, from 0 to 1; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.score(np.array(features)) if features else [], pa.float64())

    return score(text)


def reject_poor(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` without those that score below REJECT_BELOW."""
    return docs.where(quality_score(F.col(text), model) >= REJECT_BELOW)
