"""What each of several text filters removes, in every order of applying them.

Which filters a document fails is a mask. In a given order the first filter of the mask
removes it. The orders that begin alike are neighbours in lexicographic order, so those in
which a mask is removed at a given step by a given filter form a few intervals of ranks.
Documents are counted per mask, each count is added where its intervals begin and taken off
where they end, and running sums over the ranks give the totals of all orders.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.tables import settled

#: Filters by letter. A document fails A with few words, B with many repeated words, C with many capitals,
#: D with symbols that prose lacks, and E as a copy of a document with a smaller key.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
COPY = 1 << FILTERS.index("E")

#: What is counted per mask: documents, those labelled good, those labelled toxic.
COUNTS = ("docs", "good", "toxic")


def failed_by_text(text: str) -> int:
    """Bits 0 to 3 for the filters A to D that a whole text fails."""
    raw = text.encode()
    words = raw.split()
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)) << 2
        | (SYMBOLS.search(raw) is not None) << 3
    )


def mask_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "source", text: str = "text") -> DataFrame:
    """Documents per part and mask of failed filters: part, mask, docs, good and toxic.

    A null text counts as empty, a null part as the empty string. Of repeated labels a single 1
    decides. A row without a key has no smaller key before it, so it never fails E. Of rows
    that repeat a key and text in different parts, those of the first part count as the original.

    Copies are counted in groups of equal rows and only the first of each text is taken
    out again, so no task sees all copies of a text.
    """

    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array([failed_by_text(t.as_py() or "") for t in texts], pa.int32())

    marks = labels.groupBy(F.col(key).alias("key")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(into) for c, into in (("quality", "good"), ("toxic", "toxic"))))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failed(F.col(text)).alias("failed"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"),
    )
    marked = rows.join(marks, "key", "left").na.fill(0, ["good", "toxic"])
    same = settled(marked.groupBy("digest", "failed", "key", "part", "good", "toxic").agg(F.count("*").alias("n")), "equal-texts")
    first = same.where("key IS NOT NULL").groupBy("digest", "failed").agg(F.min(F.struct("key", "part", "good", "toxic", "n")).alias("first"))
    first = first.select("first.*", "failed")
    copied = F.col("failed").bitwiseOR(F.lit(COPY))
    entries = [
        same.withColumn("failed", F.when(F.col("key").isNull(), F.col("failed")).otherwise(copied)),
        first.withColumns({"failed": copied, "n": -F.col("n")}),
        first,
    ]
    columns = ["part", "failed", "good", "toxic", "n"]
    counted = reduce(DataFrame.unionByName, (e.select(*columns) for e in entries)).groupBy("part", F.col("failed").alias("mask"))
    sums = counted.agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return sums.where("docs > 0")


def removals() -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, rank after the last) of every run of orders that remove a mask at the same step.

    The orders that begin with the same filters have neighbouring ranks. A mask is removed at the
    last step of a beginning if it holds that step's filter and none before it.
    """
    found = []
    for step in range(1, len(FILTERS) + 1):
        span = factorial(len(FILTERS) - step)
        for place, start in enumerate(permutations(range(len(FILTERS)), step)):
            passed = sum(1 << f for f in start[:-1])
            for mask in range(1 << len(FILTERS)):
                if mask >> start[-1] & 1 and not mask & passed:
                    found.append((mask, step, place * span, (place + 1) * span))
    return found


def audit(counts: DataFrame) -> DataFrame:
    """What every step of every order does to each part, from its ``mask_counts``.

    Returns 600 rows a part: part, filter_order, step from 1, and numbers of documents: kept
    after the step, removed by it, redundant (they fail its filter but were removed earlier),
    unique_fails (they fail its filter only), good_lost and toxic_lost of those removed, and
    shapley, what the filter removes at any step summed over all orders.
    """
    spark = counts.sparkSession
    orders = ["".join(order) for order in permutations(FILTERS)]
    counts = settled(counts, "mask-counts")
    runs = F.broadcast(spark.createDataFrame(removals(), "mask int, step int, first_rank int, end_rank int"))
    edges = F.inline(F.array(F.struct(F.col("first_rank").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end_rank").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(runs, "mask").select("part", "step", *COUNTS, edges)
    changes = changes.select("part", "step", "rank", *((F.col(c) * F.col("sign")).alias(c) for c in COUNTS))

    fails = lambda bit: F.sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << bit)) != 0, F.col("docs")).otherwise(0))
    only = lambda bit: F.sum(F.when(F.col("mask") == 1 << bit, F.col("docs")).otherwise(0))
    bits = range(len(FILTERS))
    parts = counts.groupBy("part").agg(F.sum("docs").alias("total"), F.array(*map(fails, bits)).alias("fails"), F.array(*map(only, bits)).alias("only"))
    places = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    places = places.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in COUNTS))

    # All that follows groups by part and more, so one shuffle by part serves it.
    steps = changes.unionByName(places).repartition("part").groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in COUNTS))
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = steps.select("part", "step", "rank", *(F.sum(c).over(so_far).alias(c) for c in COUNTS)).where(F.col("rank") < len(orders))
    order = F.get(F.array(*map(F.lit, orders)), F.col("rank"))
    named = removed.withColumn("filter_order", order).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    gone = F.sum("docs").over(Window.partitionBy("part", "rank").orderBy("step"))
    shapley = F.sum("docs").over(Window.partitionBy("part", "filter"))
    bit = F.instr(F.lit(FILTERS), F.col("filter")) - 1
    return (
        named.withColumns({"gone": gone, "shapley": shapley, "bit": bit})
        .join(parts, "part")
        .select(
            "part", "filter_order", "step",
            (F.col("total") - F.col("gone")).alias("kept"),
            F.col("docs").alias("removed"),
            (F.get("fails", F.col("bit")) - F.col("docs")).alias("redundant"),
            F.get("only", F.col("bit")).alias("unique_fails"),
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            "shapley",
        )
    )
