"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut into pre-tokens by a pattern. A pre-token that is in the vocabulary is
found by a minimal perfect hash. Any other is built up from its bytes: they form
a linked list, and a heap yields the neighbouring pair of the lowest rank to
merge next.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the published vocabularies cut a text into pre-tokens, the commonest kinds first.
PATTERN = r""" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII alone, which the standard library cuts in a third of the time.
ASCII_PATTERN = r""" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Encoded pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Longer pre-tokens are rare and large, so they are not remembered.
LONGEST_REMEMBERED = 100

_cut, _cut_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall

_64_BITS = (1 << 64) - 1
_ODD = 0x9E3779B97F4A7C15


def split(text: str) -> list[str]:
    """The pre-tokens of a text, which together are the whole text."""
    return _cut_ascii(text) if text.isascii() else _cut(text)


class PerfectHash:
    """Gives each of n distinct keys its own number from 0 to n - 1, and any other key some number.

    Keys fall into small buckets. The largest come first, and each gets the first
    seed that sends all its keys to free places; a bucket of one key gets a place outright.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 2)
        members: dict[int, list[int]] = {}
        for value in map(xxhash.xxh3_64_intdigest, keys):
            members.setdefault(value % self.buckets, []).append(value)
        self.seeds, taken = [0] * self.buckets, bytearray(self.size)
        large = sorted((b for b in members if len(members[b]) > 1), key=lambda b: -len(members[b]))
        for bucket in large:
            seed = 0
            while len(places := {self._place(v, seed) for v in members[bucket]}) < len(members[bucket]) or any(taken[p] for p in places):
                seed += 1
            self.seeds[bucket] = seed
            for place in places:
                taken[place] = 1
        free = (place for place in range(self.size) if not taken[place])
        for bucket, values in members.items():
            if len(values) == 1:
                self.seeds[bucket] = -1 - next(free)

    def _place(self, value: int, seed: int) -> int:
        mixed = (value ^ seed * _ODD) * _ODD & _64_BITS
        return (mixed >> 31) % self.size

    def __call__(self, key: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[value % self.buckets]
        return -1 - seed if seed < 0 else self._place(value, seed)


class Encoder(dict):
    """Maps each pre-token to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.hash = PerfectHash(list(ranks))
        self.tokens: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.tokens[self.hash(token)] = token, rank
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.words = [b""] * (max(ranks.values()) + 1)
        self.followers: list[dict[int, int]] = [{} for _ in self.words]
        for token, rank in ranks.items():
            self.words[rank] = token
            for cut in range(1, len(token)):
                if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None:
                    self.followers[left][right] = rank

    def __missing__(self, pretoken: str) -> bytes:
        piece = pretoken.encode()
        token, rank = self.tokens[self.hash(piece)]
        ids = [rank] if token == piece else self.merge(piece)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(pretoken) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[pretoken] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Ids of bytes after merging the pair of lowest rank, the first of equals, until none is left."""
        followers, end = self.followers, len(piece)
        ids = [self.bytes[b] for b in piece]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry is rank * end + place, which sorts by rank and then by place.
        heap = [rank * end + at for at in range(end - 1) if (rank := followers[ids[at]].get(ids[at + 1])) is not None]
        heapify(heap)
        while heap:
            rank, at = divmod(heappop(heap), end)
            right = after[at]
            if ids[at] < 0 or right == end or followers[ids[at]].get(ids[right]) != rank:
                continue
            ids[at], ids[right] = rank, -1
            following = after[at] = after[right]
            if following < end:
                before[following] = at
                if (new := followers[rank].get(ids[following])) is not None:
                    heappush(heap, new * end + at)
            if (previous := before[at]) >= 0 and (new := followers[ids[previous]].get(rank)) is not None:
                heappush(heap, new * end + previous)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """The encoder of a vocabulary, kept by each worker between its tasks."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default VOCABULARY in the folder named by TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_bytes()


def encoded(text: Column, vocabulary: bytes) -> Column:
    """Token ids of a whole text as little-endian unsigned 32-bit integers; none for a null or empty text.

    Strings that stand for special tokens elsewhere are ordinary text.
    """

    def encode(texts: pa.Array) -> pa.Array:
        run = encoder(vocabulary).encode
        return pa.array([run(t or "") for t in texts.to_pylist()], pa.binary())

    # Marked so that Spark encodes once, however often the column is used.
    return F.arrow_udf(encode, "binary").asNondeterministic()(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that packed ids stand for, as ``encoded`` gives them; none for null."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        run = encoder(vocabulary).decode
        return pa.array([run(p or b"") for p in packed.to_pylist()], pa.binary())

    return decode(ids)


def round_trip(text: Column, vocabulary: bytes) -> Column:
    """A struct of a text's packed ids, ``token_ids``, and of the bytes that they decode to, ``decoded``.

    One worker does both, so a task holds one encoder. Texts are taken one at a time.
    """

    def there_and_back(texts: pa.Array) -> pa.Array:
        run = encoder(vocabulary)
        ids = pa.array((run.encode(t.as_py() or "") for t in texts), pa.binary())
        back = pa.array((run.decode(i.as_py()) for i in ids), pa.binary())
        return pa.StructArray.from_arrays([ids, back], ["token_ids", "decoded"])

    return F.arrow_udf(there_and_back, "struct<token_ids:binary,decoded:binary>").asNondeterministic()(text)


def with_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` and a column of their texts' packed ids; a column named ``into`` is replaced."""
    return docs.withColumn(into, encoded(F.col(text), vocabulary))
