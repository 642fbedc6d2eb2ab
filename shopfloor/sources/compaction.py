"""Few large files beside the many small ones that streaming leaves in the clean event table.

Each compaction copies what the table got since the last one into one more run: files
ordered by day, machine and time, an index of what each file holds, and the list of table
files that it covers. A run counts once that list is complete. Readers take the runs and the
table files that no run covers, so they see the old files or the new ones, never both.

The table itself stays as it is: streams that write it or follow it notice nothing. Small
files that a run covers are no longer read here and may be removed once no stream needs them.
Run one compaction of a table at a time.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import SILVER
from shopfloor.sources import fs
from shopfloor.sources.tables import read_table

RUN_PREFIX = "run="
#: Rows of one large file, about 256 MB.
ROWS_PER_FILE = 4_000_000


def _place() -> Column:
    """What files are ordered by and looked up with."""
    return F.struct(F.to_date("event_timestamp").alias("day"), F.col("machine_id"))


def _order() -> list[Column]:
    """Day, machine and time; events of one time, or of none that can be read, by their place in the topic."""
    return [_place(), F.col("event_timestamp"), F.col("kafka_partition"), F.col("kafka_offset")]


def _runs(spark: SparkSession, compacted: str) -> list[str]:
    names = [n for n in fs.list_names(spark, compacted, dirs=True) if n.startswith(RUN_PREFIX)]
    return [f"{compacted}/{n}" for n in names if fs.exists(spark, f"{compacted}/{n}/covers/_SUCCESS")]


def _uncovered(spark: SparkSession, table: str, runs: list[str]) -> list[str]:
    """Files of the table that no run covers. One name per file meets on the driver, as in any listing of a table."""
    if not fs.list_names(spark, table):
        return []
    files = set(map(unquote, read_table(spark, table, schema=SILVER).inputFiles()))
    if runs:
        covered = spark.read.schema("path string").parquet(*(f"{r}/covers" for r in runs))
        files -= {row.path for row in covered.toLocalIterator()}
    return sorted(files)


def compact(spark: SparkSession, table: str, compacted: str, rows_per_file: int = ROWS_PER_FILE) -> str | None:
    """Add a run with the clean events that ``table`` got since the last compaction; None if there are none.

    A machine that sends a large part of all rows has its day split by time over
    as many files as it needs, also if its clock stands still or can't be read. So a
    task sorts about ``rows_per_file`` rows, however large the table is.
    """
    small = _uncovered(spark, table, _runs(spark, compacted))
    if not small:
        return None
    begun = [n for n in fs.list_names(spark, compacted, dirs=True) if n.startswith(RUN_PREFIX)]
    run = f"{compacted}/{RUN_PREFIX}{int(max(begun)[len(RUN_PREFIX):]) + 1 if begun else 0:08d}"
    events = spark.read.schema(SILVER).parquet(*small)
    files = max(1, -(-events.count() // rows_per_file))
    events.repartitionByRange(files, *_order()).sortWithinPartitions(*_order()).write.parquet(f"{run}/events")
    placed = read_table(spark, f"{run}/events", schema=SILVER).select(F.col("_metadata.file_path").alias("path"), _place().alias("place"))
    placed.groupBy("path").agg(F.min("place").alias("first"), F.max("place").alias("last")).write.parquet(f"{run}/index")
    spark.createDataFrame([(path,) for path in small], "path string").write.parquet(f"{run}/covers")
    return run


def read_compacted(spark: SparkSession, table: str, compacted: str) -> DataFrame:
    """All clean events: those of the runs, and those that ``table`` got since."""
    runs = _runs(spark, compacted)
    return _read(spark, [*(f"{r}/events" for r in runs), *_uncovered(spark, table, runs)])


def machine_day(spark: SparkSession, table: str, compacted: str, machine_id: str, day: dt.date) -> DataFrame:
    """One machine's clean events of one day, from the few files that may hold them."""
    runs = _runs(spark, compacted)
    wanted = F.struct(F.lit(day).alias("day"), F.lit(machine_id).alias("machine_id"))
    files = []
    if runs:
        index = spark.read.parquet(*(f"{r}/index" for r in runs))
        files = [unquote(row.path) for row in index.where((F.col("first") <= wanted) & (F.col("last") >= wanted)).collect()]
    events = _read(spark, [*files, *_uncovered(spark, table, runs)])
    return events.where((F.col("machine_id") == machine_id) & (F.to_date("event_timestamp") == F.lit(day)))


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(SILVER).parquet(*paths) if paths else spark.createDataFrame([], SILVER)
