"""Small tables that the tests build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents numbered from 0."""
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))], DOCUMENTS)


def groups(nodes: list, linked) -> dict:
    """The smallest node that each one reaches, by plain search over all pairs."""
    found = {}
    for node in sorted(nodes):
        if node not in found:
            found[node], open_ = node, [node]
            while open_:
                at = open_.pop()
                near = [n for n in nodes if n not in found and linked(at, n)]
                found.update(dict.fromkeys(near, node))
                open_ += near
    return found
