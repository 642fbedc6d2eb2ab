"""A Merkle manifest of a table: one root that proves any row of it.

Rows are leaves, in order of their key within their group. Sixteen neighbours become a
node, sixteen nodes the next, up to one digest a group; the groups' digests do the same,
up to the root. A leaf's place comes from bitmaps of the keys: bits of a group's keys are
merged into words of 64, and a directory says how many rows lie before each word. So a key's
rank is a sum and a count of bits, and no task sorts the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.tables import settled

#: Children of a node, as a number of bits.
FAN_BITS = 4
FAN = 1 << FAN_BITS
#: Keys in a word of a bitmap, as a number of bits.
WORD_BITS = 6
#: Entries of the directory that one task adds up at a time, as a number of bits.
DIRECTORY_BITS = 16
#: Rows that repeat a key are counted in so many buckets of their digests, as hexadecimal digits.
BUCKET_DIGITS = 3


def digest(*values: Column) -> Column:
    """SHA-256 of some values in lower-case hexadecimal: '-' for null, else its length in bytes, ':' and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def with_proofs(rows: DataFrame, key: str, group: str, leaf: str) -> DataFrame:
    """Each row of ``rows`` with what proves it.

    Returns ``row`` (a struct of all columns of ``rows``), ``subroot`` of its group, ``root`` and ``proof``:
    for each level from the leaf up, the siblings ``before`` and ``after`` it, concatenated.
    ``leaf`` holds the rows' digests; pass those, not texts, as every column moves with its row.

    Groups are ordered by their UTF-8 bytes and leaves by ``key``, a whole number, null first
    in both. Rows that repeat a key are ordered by leaf. Groups are few enough for one task
    to sort; a group may hold any part of the rows.
    """
    rows = settled(rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")), "leaves")
    rows = rows.select("row", F.col("row")[key].cast("long").alias("key"), F.col("row")[group].alias("name"), F.col("row")[leaf].alias("digest"))
    sizes = rows.groupBy("name").agg(F.count("*").alias("nodes"))
    tree = (F.row_number().over(Window.orderBy(F.col("name").asc_nulls_first())) - 1).cast("long")
    groups = settled(sizes.select(tree.alias("tree"), "nodes", F.col("name").alias("group_name")), "groups")
    leaves = rows.join(groups, rows["name"].eqNullSafe(groups["group_name"])).select("tree", "nodes", "key", "digest", "row")
    levels = _levels(_placed(leaves))
    tops = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("nodes"), F.col("tree").alias("at"), "digest", F.struct("tree").alias("row"))
    upper = _levels(tops)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    above = _proven(upper, upper[-1].select("tree", F.col("digest").alias("root"), F.lit("").alias("subroot"), nothing.alias("proof")))
    above = settled(above.select("row.tree", "root", F.col("digest").alias("subroot"), "proof"), "subroot-proofs")
    return _proven(levels, above).select("row", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with a proof of ``with_proofs``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, concatenated from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, their rank by key within their tree, from 0."""
    # No key is small enough to share the word of the null ones.
    word = F.coalesce(F.shiftright("key", WORD_BITS), F.lit(-(1 << 63 - WORD_BITS)))
    bit = F.coalesce(F.col("key").bitwiseAND(F.lit((1 << WORD_BITS) - 1)), F.lit(0)).cast("int")
    leaves = leaves.withColumns({"word": word, "bit": bit})
    keys = leaves.groupBy("tree", "word", "bit").agg(F.count("*").alias("n"))
    repeats = F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more"))))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))
    words = settled(keys.groupBy("tree", "word").agg(bits.alias("bits"), repeats.alias("repeats"), F.sum("n").alias("n")), "key-bitmaps")
    directory = words.join(_before(words.select("tree", "word", "n")), ["tree", "word"]).drop("n")

    below = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit"))))
    more = F.aggregate(F.filter("repeats", lambda r: r["bit"] < F.col("bit")), F.lit(0).cast("long"), lambda total, r: total + r["more"])
    at = F.col("before") + F.bit_count(below) + more
    repeated = F.exists("repeats", lambda r: r["bit"] == F.col("bit"))
    placed = leaves.join(directory, ["tree", "word"]).select("tree", "nodes", "key", "digest", "row", at.alias("at"), repeated.alias("repeated"))
    placed = settled(placed, "placed-leaves")
    again = placed.where("repeated").withColumn("bucket", F.substring("digest", 1, BUCKET_DIGITS))
    if again.isEmpty():
        return placed
    counts = again.groupBy("tree", "at", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree", "at").orderBy("bucket")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("tree", "at", "bucket").orderBy("digest")) - 1
    again = again.withColumn("within", within).join(counts.withColumn("before", before), ["tree", "at", "bucket"])
    again = again.withColumn("at", F.col("at") + F.col("before") + F.col("within")).select(placed.columns)
    return settled(placed.where("NOT repeated").unionByName(again), "placed-leaves")


def _before(words: DataFrame) -> DataFrame:
    """For each tree and word, the rows of all smaller words as ``before``.

    Words far apart are added up in blocks first, and the blocks in the same way, so no
    task sees more than 2 ** DIRECTORY_BITS entries of a tree at a time.
    """
    low, high = words.agg(F.min("word"), F.max("word")).first()
    if low is None or high - low < 1 << DIRECTORY_BITS:
        return words.select("tree", "word", (F.sum("n").over(Window.partitionBy("tree").orderBy("word")) - F.col("n")).alias("before"))
    blocks = words.withColumn("block", F.shiftright("word", DIRECTORY_BITS))
    earlier = _before(blocks.groupBy("tree", F.col("block").alias("word")).agg(F.sum("n").alias("n")))
    inside = F.sum("n").over(Window.partitionBy("tree", "block").orderBy("word")) - F.col("n")
    joined = blocks.withColumn("inside", inside).join(earlier.withColumnRenamed("word", "block"), ["tree", "block"])
    return joined.select("tree", "word", (F.col("before") + F.col("inside")).alias("before"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Runs of sixteen nodes, of sixteen of these, and so on, until each tree has a single one.

    ``nodes`` has tree, nodes (how many the tree has), at, digest and row. A run lists its
    members by slot. A tree that is down to one node goes through the levels that others still need unchanged.
    """
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    levels: list[DataFrame] = []
    while not levels or most > 1:
        slot = F.col("at").bitwiseAND(F.lit(FAN - 1)).cast("int")
        member = F.struct(slot.alias("slot"), "digest", *(["row"] if not levels else []))
        runs = nodes.groupBy("tree", "nodes", F.shiftright("at", FAN_BITS).alias("at")).agg(F.collect_list(member).alias("members"))
        runs = runs.withColumn("members", F.array_sort("members", lambda a, b: a["slot"] - b["slot"]))
        joint = F.sha2(F.array_join("members.digest", ""), 256)
        digest = F.when(F.col("nodes") == 1, F.col("members")[0]["digest"]).otherwise(joint)
        levels.append(settled(runs.withColumn("digest", digest), "tree-level"))
        most = -(-most // FAN)
        nodes = levels[-1].select("tree", F.ceil(F.col("nodes") / FAN).alias("nodes"), "at", "digest")
    return levels


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level's nodes, each with its tree's columns of ``above`` and the steps up to its root before those of ``above``."""
    found = above.withColumn("at", F.lit(0).cast("long"))
    for runs in reversed(levels):
        digests = F.col("members.digest")
        joined = lambda start, length: F.array_join(F.slice(digests, start, length), "")
        step = lambda i: F.struct(joined(F.lit(1), i).alias("before"), joined(i + 2, F.lit(FAN)).alias("after"))
        members = F.transform("members", lambda m, i: F.struct(m.alias("node"), step(i).alias("step")))
        nodes = runs.select("tree", "at", "nodes", members.alias("members")).join(found, ["tree", "at"])
        nodes = nodes.select("tree", "at", "nodes", "root", "subroot", "proof", F.inline("members"))
        steps = F.when(F.col("nodes") == 1, F.col("proof")).otherwise(F.concat(F.array("step"), "proof"))
        row = [F.col("node.row").alias("row"), F.col("node.digest").alias("digest")] if runs is levels[0] else []
        found = nodes.select("tree", (F.col("at") * FAN + F.col("node.slot")).alias("at"), "root", "subroot", steps.alias("proof"), *row)
    return found
