"""Reading corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settled(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet in the shared folder and read back.

    It cuts the lineage, so a lost executor costs only the tasks that it ran,
    and it lets a later join deal out both of its sides, so that Spark can split
    a hot key.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def boxed(frame: DataFrame) -> Column:
    """All columns of ``frame`` as one struct ``row``, so that they can't clash with columns added to it."""
    return F.struct(*(frame[f"`{c}`"] for c in frame.columns)).alias("row")


def unboxed(columns: list[str], *replaced: str) -> list[Column]:
    """The columns that ``boxed`` packed, less those that an operator's own columns replace."""
    return [F.col("row")[c].alias(c) for c in columns if c not in replaced]
