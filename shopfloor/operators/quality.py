"""Quality labelling and the valid / quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import quality_reason, quality_rules, valid_condition
from shopfloor.functions.labels import Rule


def add_quality_reason(bronze: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Append ``quality_reason``: the label of the first failed rule, or null."""
    return bronze.withColumn("quality_reason", quality_reason(rules))


def valid_rows(bronze: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows that break no rule, with a null ``quality_reason`` column."""
    return bronze.filter(valid_condition(rules)).withColumn(
        "quality_reason", F.lit(None).cast("string")
    )


def quarantined_rows(bronze: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows that break a rule, labelled with the first one they break."""
    return add_quality_reason(bronze, rules).filter(F.col("quality_reason").isNotNull())


def split(bronze: DataFrame, rules: list[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): every input row lands in exactly one of the two."""
    rules = rules if rules is not None else quality_rules()
    return valid_rows(bronze, rules), quarantined_rows(bronze, rules)


def rejected_counts(labelled: DataFrame) -> DataFrame:
    """Rows per first broken rule among labelled rows that break one."""
    return (
        labelled.filter(F.col("quality_reason").isNotNull())
        .groupBy("quality_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
