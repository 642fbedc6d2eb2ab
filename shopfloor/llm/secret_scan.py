"""Secrets in texts: by their form, and by how random a string looks.

Besides fixed forms, long strings of letters and digits are judged by two Markov
models of characters, one of random strings and one of ordinary identifiers. A string is
a secret if the first explains it much better. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import boxed, unboxed


@dataclass(frozen=True)
class Form:
    """What a kind of secret looks like.

    test: a cheap pattern that every text with a match holds. group: the group of
    ``pattern`` that must have at least ``least`` characters.
    """

    kind: str
    test: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", "(?i)password|passwd|secret|token|api_?key", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Form("access", "AKIA[A-Z0-9]{16}", "AKIA[A-Z0-9]+", 0, 20),
    Form("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}", 0, 24),
)
#: Long strings that hold a letter and a digit, or only letters; the models decide which are secrets.
_STRING = "(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}|[A-Za-z]{20,}+(?![0-9+/_-]))"
RANDOM = Form("random", _STRING, _STRING, 0, 20)
KINDS = [form.kind for form in (*FORMS, RANDOM)]

#: Characters that the models tell apart.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: The mean log-likelihood ratio of its pairs of characters from which a string counts as random.
LEAST_RATIO = 1.0
#: Words and identifiers, too short for a key, that stand for ordinary text when the models are trained.
ORDINARY = "(?<![A-Za-z0-9+/_-])[A-Za-z_][A-Za-z0-9_-]{5,17}(?![A-Za-z0-9+/_-])"
#: Documents, on average, whose strings the models are trained on; beyond it a sample by hash is used.
TRAINING_ROWS = 20_000
MASK = "[removed]"


def _parts(text: Column, form: Form) -> Column:
    """A text cut at the matches of a form: structs of the gap before a match, the match and its counted group.

    The last one has only a gap. Null if the text has no match.
    """
    found = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group)).alias("counted"),
    )
    return F.when(text.rlike(form.test), found)


def _running_sums(numbers: Column, stretch: int = 128) -> Column:
    """Sums of each number and all before it, by way of sums of stretches, so that long arrays stay cheap."""
    plus = lambda total, x: total + x
    own = lambda start, length: F.aggregate(F.slice(numbers, start + 1, length), F.lit(0), plus)
    stretches = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / stretch).cast("int")), lambda s: own(s * stretch, F.lit(stretch)))
    before = F.aggregate(stretches, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    start = lambda i: i - i % stretch
    return F.transform(
        F.arrays_zip(numbers.alias("n"), F.sequence(F.lit(0), F.size(numbers) - 1).alias("i")),
        lambda x: F.get(before, (x["i"] / stretch).cast("int")) + own(start(x["i"]), x["i"] % stretch + 1),
    )


def _is_secret(part: Column, form: Form, model: RandomnessModel) -> Column:
    """Letters alone are judged in lower case, as the capitals within a name like ``customerAccountNumber`` look random."""
    long_enough = F.coalesce(F.length(part["counted"]) >= form.least, F.lit(False))
    judged = F.when(part["match"].rlike("[0-9]"), part["match"]).otherwise(F.lower(part["match"]))
    return long_enough & (log_likelihood_ratio(judged, model) >= LEAST_RATIO * (F.length(part["match"]) - 1)) if form is RANDOM else long_enough


def with_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` and an array of (start, kind, end) for each text, by start and then kind.

    Positions count code points, the end is exclusive, and kind is a place in
    KINDS. Matches of one kind don't overlap; those of different kinds may. No secrets, an
    empty text or a null one: an empty array. A column named ``into`` is replaced.
    """
    forms = (*FORMS, RANDOM)
    cut = docs.select(boxed(docs), *(_parts(F.col(text), f).alias(f"_parts_{f.kind}") for f in forms))
    measured = cut.withColumns({f"_parts_{f.kind}": _measured(F.col(f"_parts_{f.kind}"), f, model) for f in forms})
    summed = measured.withColumns({f"_advance_{f.kind}": F.transform(f"_parts_{f.kind}", lambda p: p["gap"] + p["match"]) for f in forms})
    ended = summed.withColumns({f"_ends_{f.kind}": _running_sums(F.col(f"_advance_{f.kind}")) for f in forms})
    spans = (_spans(F.col(f"_parts_{f.kind}"), F.col(f"_ends_{f.kind}"), kind) for kind, f in enumerate(forms))
    return ended.select(*unboxed(docs.columns, into), F.sort_array(F.concat(*spans)).alias(into))


def _measured(parts: Column, form: Form, model: RandomnessModel) -> Column:
    length = lambda s: F.coalesce(F.length(s), F.lit(0))
    return F.transform(
        parts, lambda p: F.struct(length(p["gap"]).alias("gap"), length(p["match"]).alias("match"), _is_secret(p, form, model).alias("secret"))
    )


def _spans(parts: Column, ends: Column, kind: int) -> Column:
    secret = F.filter(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda x: x["part"]["secret"])
    spans = F.transform(secret, lambda x: F.struct((x["end"] - x["part"]["match"]).alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))
    return F.coalesce(spans, F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def without_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text") -> DataFrame:
    """``docs`` with MASK in the place of every secret; an assignment goes with its name."""
    out = docs.select(boxed(docs), F.col(text).alias("masked"))
    for form in (*FORMS, RANDOM):
        cut = out.withColumn("parts", _parts(F.col("masked"), form))
        out = cut.select("row", F.coalesce(_masked(F.col("parts"), form, model), F.col("masked")).alias("masked"))
    return out.select(*(F.col("masked").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def _masked(parts: Column, form: Form, model: RandomnessModel) -> Column:
    kept = lambda p: F.when(_is_secret(p, form, model), MASK).otherwise(F.coalesce(p["match"], F.lit("")))
    return F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], kept(p))), "")


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of characters in ALPHABET's order, the log of how much likelier the second follows in a random string."""

    ratios: tuple[float, ...]


def log_likelihood_ratio(string: Column, model: RandomnessModel) -> Column:
    """How much better (log) the model of random strings explains a string of ALPHABET's characters."""
    ratios = F.split(F.lit(" ".join(map(repr, model.ratios))), " ").cast("array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(string, i, F.lit(1))) - 1
    of_pair = lambda total, i: total + F.coalesce(F.get(ratios, place(i) * len(ALPHABET) + place(i + 1)), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(string) - 1, F.lit(1))), F.lit(0.0), of_pair)


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Strings (sample, is_random) from texts: values that fixed forms mark as secrets, and ordinary words."""
    rows = docs.select(F.col(text).alias("text"))
    share = TRAINING_ROWS / max(1, rows.count())
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    values = lambda form: F.filter(F.regexp_extract_all("text", F.lit(form.pattern), F.lit(form.group)), lambda s: F.length(s) >= form.least)
    marked = F.concat(*(F.when(F.col("text").rlike(f.test), values(f)).otherwise(F.array().cast("array<string>")) for f in FORMS))
    ordinary = F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))
    kinds = ((marked, True), (ordinary, False))
    both = F.array(*(F.struct(strings.alias("samples"), F.lit(kind).alias("is_random")) for strings, kind in kinds))
    return rows.select(F.explode(both).alias("k")).select("k.is_random", F.explode("k.samples").alias("sample"))


def train(samples: DataFrame) -> RandomnessModel:
    """Both Markov models from labelled strings, as the ratio of their transition chances.

    Spark counts pairs of neighbouring characters; at most two counts per pair of
    ALPHABET reach the driver. Chances are smoothed towards even ones, which they are without
    samples; those of random strings more, as they are nearly even by nature.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring("sample", i, F.lit(2)))
    long_enough = samples.where(F.length("sample") > 1)
    counted = long_enough.select("is_random", F.explode(pairs).alias("pair")).where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$")).groupBy("is_random", "pair").count()
    counts = {(r["is_random"], r["pair"]): r["count"] for r in counted.collect()}

    def chances(kind: bool, smoothing: float) -> list[float]:
        rows = ([counts.get((kind, a + b), 0) + smoothing for b in ALPHABET] for a in ALPHABET)
        return [n / sum(row) for row in rows for n in row]

    return RandomnessModel(tuple(round(math.log(r / o), 4) for r, o in zip(chances(True, 10.0), chances(False, 0.5))))
