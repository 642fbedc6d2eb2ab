"""One spelling for each plant, line, shift, product type, failure type and machine."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("plant", "production_line", "shift", "product_type", "failure_type", "machine_id")


def plain_form(spelling: str) -> str:
    """A spelling without case, accents and extra white space; spellings that share it mean the same."""
    letters = (c for c in unicodedata.normalize("NFD", spelling) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def spellings(events: DataFrame) -> DataFrame:
    """Every stored spelling of each label, with the standard one of its group and its number of rows.

    The standard is the spelling with the most rows, then the shortest, then the first in code
    point order. Returns label, spelling, standard and row_count. Nulls are not listed.

    Rows are counted per spelling first, so only distinct spellings are compared.
    """

    @F.arrow_udf("string")
    def plain(found: pa.Array) -> pa.Array:
        return pa.array([plain_form(s.as_py()) for s in found], pa.string())

    stored = events.select(F.inline(F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).alias("spelling")) for c in LABELS))))
    counts = stored.where("spelling IS NOT NULL").groupBy("label", "spelling").agg(F.count("*").alias("row_count"))
    best = F.min(F.struct(-F.col("row_count"), F.char_length("spelling"), F.col("spelling").alias("standard")))
    grouped = counts.groupBy("label", plain(F.col("spelling")).alias("plain"))
    members = grouped.agg(best.alias("best"), F.collect_list(F.struct("spelling", "row_count")).alias("members"))
    return members.select("label", "best.standard", F.inline("members")).select("label", "spelling", "standard", "row_count")


def with_standard_spelling(events: DataFrame, spellings: DataFrame) -> DataFrame:
    """``events`` with the labels in their standard spelling and all else unchanged.

    Only spellings that change are looked up, a small part of all. Spark sends them to every
    task if they are few, and joins by label otherwise.
    """
    changes = spellings.where("spelling <> standard")
    out = events
    for label in LABELS:
        own = changes.where(F.col("label") == label).select(F.col("spelling").alias("_spelling"), F.col("standard").alias("_standard"))
        out = out.join(own, out[label] == own["_spelling"], "left").withColumn(label, F.coalesce("_standard", label)).drop("_spelling", "_standard")
    return out
