"""Mixing documents of several sources in wanted proportions, by Pareto order sampling.

Every document of a source is wanted equally many times, say 1.3. The whole
copies are certain; for the rest the documents are ranked by random odds over their
odds of inclusion and taken in that order up to the words still wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.tables import boxed, settled, unboxed

#: Weights of the sources in code-point order, repeated.
WEIGHTS = (5, 2, 1)
#: Words of the mix over words of the corpus.
MIX_SHARE = 1.5
#: Most words taken from a source over the words that it has.
MOST_COPIES = 2
#: Steps in which a source's ranking is summed up before its last one is looked at by document.
RANK_STEPS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words wanted from each source: (source, source_size, target).

    ``sizes`` has a row per source, few enough for one task to sort. Sources
    share MIX_SHARE of all words by weight. None gives more than MOST_COPIES
    times its size; what it can't give, the others share by weight. Ordered by
    how soon they reach their limit, the sources up to some point give all they may and the
    rest share what is left, which settles all rounds of sharing at once.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    limit = (F.col("source_size") * MOST_COPIES).cast("double")
    weighted = sizes.withColumns({"weight": weight, "limit": limit})
    everything = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    rest = everything.rowsBetween(0, Window.unboundedFollowing)
    all_rows = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    given = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(all_rows) * MIX_SHARE - given) / F.sum("weight").over(rest)
    levels = weighted.withColumn("full_at", F.col("limit") / F.col("weight")).withColumns({"level": level, "order": F.row_number().over(everything)})
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("order", "level"))).over(all_rows)
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("first.level"), F.col("limit")))
    return levels.withColumn("first", first).select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Per document: key, source, size, source_size, target, copies and taken = copies * size.

    A source's taken words differ from its target by at most half the size of one
    of its documents. The ranking depends on the keys and ``seed`` alone, so
    reruns agree; rows that share a source and key are taken together. A null source is
    one source; documents without words add none, whatever their copies.
    """
    sized = settled(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "document-sizes")
    placed = _placed(sized, _cuts(sized, seed), F.col("key"), F.col("source"), seed)
    return placed.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it.

    A row's copies follow from its key and its source's cut, so texts meet only
    a table with a row per source.
    """
    sized = settled(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "document-sizes")
    placed = _placed(docs.select(boxed(docs)), _cuts(sized, seed), F.col("row")[key], F.col("row")[source], seed).where(F.col("copies") > 0)
    return placed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*unboxed(docs.columns))


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """Place from 0 to 1 in the order of random odds over the odds of inclusion."""
    random = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    odds = random * (1 - chance)
    return F.coalesce(F.try_divide(odds, odds + chance * (1 - random)), F.lit(1.0))


def _placed(rows: DataFrame, cuts: DataFrame, key: Column, source: Column, seed: int) -> DataFrame:
    """``rows`` with their source's figures and their copies: the certain ones, and one more up to the source's cut."""
    joined = rows.join(cuts, source.eqNullSafe(cuts["cut_source"]), "left")
    up_to = F.struct(_rank(key, F.col("chance"), seed).alias("rank"), key.alias("key")) <= F.col("cut")
    return joined.withColumn("copies", F.col("whole") + F.coalesce(up_to, F.lit(False)).cast("long"))


def _cuts(sized: DataFrame, seed: int) -> DataFrame:
    """Per source: source_size, target, whole copies, chance of one more, and the last (rank, key) that gets it.

    Words are summed up by steps of the ranking first. Only the step in which a source
    reaches its target is looked at by document, a small share of even a very large source.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    figures = targets.withColumn("whole", F.floor(wanted)).withColumn("chance", wanted - F.col("whole"))
    figures = settled(figures.withColumn("left", F.col("chance") * F.col("source_size")).withColumnRenamed("source", "cut_source"), "source-targets")
    rank = _rank(F.col("key"), F.col("chance"), seed)
    step = F.least(F.floor(F.col("rank") * RANK_STEPS), F.lit(RANK_STEPS - 1))
    ranked = sized.join(figures, sized["source"].eqNullSafe(figures["cut_source"])).where(F.col("left") > 0).withColumn("rank", rank).withColumn("step", step)
    steps = ranked.groupBy("cut_source", "step").agg(F.sum("size").alias("words"), F.first("left").alias("left"), F.max(F.struct("rank", "key")).alias("last"))
    before = F.sum("words").over(Window.partitionBy("cut_source").orderBy("step")) - F.col("words")
    begun = steps.withColumn("before", before).where(F.col("before") < F.col("left"))
    last_steps = settled(begun.groupBy("cut_source").agg(F.max(F.struct("step", "before")).alias("open"), F.max(F.when(F.col("before") + F.col("words") <= F.col("left"), F.col("last"))).alias("full")), "last-steps")
    opened = last_steps.select(F.col("cut_source").alias("open_source"), "open.*").withColumnRenamed("step", "open_step")
    inside = ranked.join(opened, ranked["cut_source"].eqNullSafe(opened["open_source"]) & (ranked["step"] == opened["open_step"]))
    by_key = inside.groupBy("cut_source", "rank", "key").agg(F.sum("size").alias("words"), F.first("left").alias("left"), F.first("before").alias("before"))
    so_far = F.sum("words").over(Window.partitionBy("cut_source").orderBy("rank", "key"))
    taken = by_key.withColumn("so_far", so_far).where(F.col("before") + F.col("so_far") - F.col("words") / 2 <= F.col("left"))
    ends = taken.groupBy(F.col("cut_source").alias("end_source")).agg(F.max(F.struct("rank", "key")).alias("end"))
    full = last_steps.select(F.col("cut_source").alias("full_source"), "full")
    cuts = figures.join(full, figures["cut_source"].eqNullSafe(full["full_source"]), "left").join(ends, figures["cut_source"].eqNullSafe(ends["end_source"]), "left")
    return settled(cuts.select("cut_source", "source_size", "target", "whole", "chance", F.greatest("full", "end").alias("cut")), "source-cuts")
