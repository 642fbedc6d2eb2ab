"""Comparing the rows of a group pairwise without holding the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import settled


def meetings(rows: DataFrame, group: list[str], spread: str, tile_rows: int, member: list[str]) -> DataFrame:
    """Lists of rows such that every two rows of a group stand in exactly one list as a pair to compare.

    The rows of each ``group`` are dealt by a hash of column ``spread`` into tiles
    of about ``tile_rows``. A list holds one tile (then all its pairs count) or two
    (then pairs across them do). Returns ``members``: structs of ``member`` and
    ``other_side``, true for the second of two tiles. Groups of one row are left out.
    """
    sizes = settled(rows.groupBy(*group).agg(F.count("*").alias("rows_in_group")).where("rows_in_group > 1"), "group-sizes")
    tiles = F.ceil(F.col("rows_in_group") / tile_rows)
    dealt = rows.join(sizes, group).withColumns({"tiles": tiles, "own": F.pmod(F.xxhash64(spread), tiles)})
    pairs = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    entry: list[Column] = [*(F.col(c) for c in member), (F.col("own") > F.col("met")).alias("other_side")]
    return (
        pairs.groupBy(*group, F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
        .agg(F.collect_list(F.struct(*entry)).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
