"""License notices in texts, exact and with small errors.

A notice with at most k wrong characters, cut into k + 1 pieces, holds at least
one piece unharmed. So the pieces are searched for exactly, which is fast, and
only the surroundings of a hit are matched with errors allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words of a notice, the license they name, characters that may be wrong, and a word that may not."""

    words: str
    label: str
    errors: int = 0
    sure: str = ""


#: Phrases that name a license by themselves when their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

NOTICES = (
    Notice("gnu general public license", "gpl", 3, "gnu"),
    Notice("gnu lesser general public license", "lgpl", 3, "gnu"),
    Notice("gnu affero general public license", "agpl", 3, "gnu"),
    Notice("apache license", "apache", 2),
    Notice("mit license", "mit", 1, "mit"),
    Notice("bsd license", "bsd", 1, "bsd"),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("creative commons zero", "cc0", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("all rights reserved", "proprietary", 1),
)

#: A to Z to lower case, every other ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

RESULT = "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double,spans:array<struct<label:string,start_word:long,end_word:long,errors:int>>>"


class LicenseScanner:
    """Finds notices in texts; build one per task and reuse it."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES):
        self.phrases = [(f" {words} ".encode(), label) for words, label in phrases.items()]
        self.notices = [
            (n, _pieces(n.words.encode(), n.errors + 1), regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(n.words.encode()), n.errors)))
            for n in notices
        ]

    def scan(self, text: bytes) -> dict:
        words = text.translate(WORD_BYTES).split()
        line = b" " + b" ".join(words) + b" "
        starts, labels = [], set()
        for phrase, label in self.phrases:
            found = _places(line, phrase)
            starts += found
            labels |= {label} if found else set()
        spans = [span for notice in self.notices for span in _near(line, *notice)]
        places = _word_numbers(line, sorted({*starts, *(x for s in spans for x in s[1:3])}))
        closeness = [1.0] * bool(starts) + [s[4] for s in spans]
        return {
            "n_words": len(words),
            "n_base": len(starts),
            "first_word": places[min(starts)] if starts else None,
            "last_word": places[max(starts)] if starts else None,
            "base_labels": ",".join(sorted(labels)),
            "labels": ",".join(sorted(labels | {s[0] for s in spans})),
            "score": max(closeness, default=0.0),
            "spans": [{"label": s[0], "start_word": places[s[1]], "end_word": places[s[2]], "errors": s[3]} for s in sorted(spans, key=lambda s: s[1:3])],
        }


def _pieces(words: bytes, count: int) -> list[tuple[int, bytes]]:
    cuts = [len(words) * k // count for k in range(count + 1)]
    return [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])]


def _places(line: bytes, phrase: bytes) -> list[int]:
    """Offsets of the space before each occurrence, overlapping ones included."""
    found, at = [], line.find(phrase)
    while at >= 0:
        found.append(at)
        at = line.find(phrase, at + 1)
    return found


def _near(line: bytes, notice: Notice, pieces: list[tuple[int, bytes]], pattern: regex.Pattern) -> list[tuple[str, int, int, int, float]]:
    """Label, offsets of the spaces around, errors and closeness of each match of a notice."""
    spans, reach = {}, len(notice.words) + notice.errors + 1
    for offset, piece in pieces:
        at, done = line.find(piece), 0
        while at >= 0:
            if at >= done:
                start = max(0, at - offset - notice.errors - 1)
                match = pattern.search(line, start, min(len(line), at - offset + reach + notice.errors))
                if match and notice.sure.encode() in match[0].split(b" ") + [b""]:
                    errors = sum(match.fuzzy_counts)
                    spans[match.start() - 1] = (notice.label, match.start() - 1, match.end(), errors, 1 - errors / len(notice.words))
                    done = match.end()
            at = line.find(piece, at + 1)
    return list(spans.values())


def _word_numbers(line: bytes, offsets: list[int]) -> dict[int, int]:
    """How many words stand before each space at the ascending offsets."""
    numbers, count, done = {}, 0, 0
    for at in offsets:
        count += line.count(b" ", done, at)
        numbers[at], done = count, at
    return numbers


def license_scan(text: Column) -> Column:
    """A struct of what LicenseScanner finds in a whole text; a null text counts as empty.

    n_words, then n_base, first_word and last_word of the exact phrases, labels by
    phrase and by any notice, the closeness of the best match, and the spans of
    notices in words (the end is exclusive) with their errors. No notice: empty
    labels, closeness 0.
    """

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner()
        span = pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("errors", pa.int32())])
        numbers = [(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
        kind = pa.struct([*numbers, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
        return pa.array([scanner.scan(t or b"") for t in texts.cast(pa.binary()).to_pylist()], kind)

    return scan(text)


def with_licenses(docs: DataFrame, text: str = "text", into: str = "license") -> DataFrame:
    """``docs`` and a column of what ``license_scan`` finds in their texts; a column named ``into`` is replaced."""
    return docs.withColumn(into, license_scan(F.col(text)))
