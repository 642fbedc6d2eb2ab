"""Profiling of any table: preview, column inventory, missing values, statistics.

Each profile is one aggregate pass over the table, evaluated for all
columns at once, then turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, NumericType, StringType, StructField, StructType

from shopfloor.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in the given order (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc() for c in order_by])
    return df.limit(n)


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    cond = c.isNull() | F.isnan(c) if _is_fractional(df, name) else c.isNull()
    return F.count_if(cond)


def column_inventory(df: DataFrame) -> DataFrame:
    """Ordinal, name, SQL type and non-null count of each column (NaN is non-null)."""
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(F.col(f.name)).alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols"))


def missing_values(df: DataFrame) -> DataFrame:
    """Per column, rows that are null or (for floating columns) NaN."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), _missing(df, name).alias("missing"))
        for name in df.columns
    ]
    return df.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of a numeric type, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _present(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into null, so both count as missing."""
    c = F.col(name).cast("double")
    return F.nanvl(c, F.lit(None).cast("double")) if _is_fractional(df, name) else c


SUMMARY_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("count", LongType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("min", DoubleType()),
        StructField("p25", DoubleType()),
        StructField("p50", DoubleType()),
        StructField("p75", DoubleType()),
        StructField("max", DoubleType()),
    ]
)


def _moments(df: DataFrame, names: list[str], approx_accuracy: int | None) -> DataFrame:
    """One aggregate pass: count, mean, sample std, min, max (and sketched
    quartiles when ``approx_accuracy`` is set) of every column, one row each."""
    entries = []
    for name in names:
        x = _present(df, name)
        fields = [
            F.lit(name).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ]
        if approx_accuracy is not None:
            fields.append(F.percentile_approx(x, list(QUARTILES), approx_accuracy).cast("array<double>").alias("_q"))
        entries.append(F.struct(*fields))
    return df.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols"))


def numeric_summary(df: DataFrame, approx_accuracy: int | None = None, max_group_rows: int = 1_000_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column.

    NaN counts as missing. Exact quartiles interpolate linearly between
    neighbouring sorted values (position q * (count - 1), the pandas default)
    and are found by distributed selection (:mod:`shopfloor.operators.quantiles`),
    so no task ever holds a whole column. With ``approx_accuracy`` set they
    come from the Greenwald-Khanna sketch in the same single pass instead: each
    is a value of the column whose rank is within ``count / approx_accuracy``
    of the exact one.
    """
    names = numeric_columns(df)
    moments = _moments(df, names, approx_accuracy)
    if approx_accuracy is not None:
        return moments.select(
            "column_name", "count", "mean", "std", "min",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
            "max",
        )
    stats = {r["column_name"]: r for r in moments.collect()}
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), _present(df, n).alias("v")) for n in names]))
    ).filter(F.col("v").isNotNull())
    quartiles = exact_quantiles(
        values, {n: stats[n]["count"] for n in names}, QUARTILES, max_group_rows=max_group_rows
    )
    rows = [
        (n, stats[n]["count"], stats[n]["mean"], stats[n]["std"], stats[n]["min"], *quartiles[n], stats[n]["max"])
        for n in names
    ]
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)
