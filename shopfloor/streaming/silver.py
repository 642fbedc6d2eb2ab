"""Validate raw events into the clean table and the quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopfloor.functions.labels import Rule
from shopfloor.operators.enrich import enrich
from shopfloor.operators.quality import quarantined_rows, valid_rows
from shopfloor.schema import BRONZE, QUARANTINE_COLUMNS, SILVER, SILVER_COLUMNS
from shopfloor.session import configure
from shopfloor.sources.tables import append_stream, stream_table


@dataclass
class ValidationQueries:
    silver: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.silver.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.silver.stop()
        self.quarantine.stop()


def raw_stream(spark: SparkSession, bronze_path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the raw event table."""
    configure(spark)
    return stream_table(spark, bronze_path, BRONZE, fmt, max_files_per_trigger).select(*BRONZE.fieldNames())


def clean_stream(spark: SparkSession, bronze_path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid, enriched rows of the raw table as they arrive."""
    return enrich(valid_rows(raw_stream(spark, bronze_path, fmt, max_files_per_trigger))).select(*SILVER_COLUMNS)


def stored_stream(spark: SparkSession, silver_path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the clean table that :func:`start_validation` writes, as it is stored."""
    configure(spark)
    return stream_table(spark, silver_path, SILVER, fmt, max_files_per_trigger)


def start_validation(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    rules: list[Rule] | None = None,
) -> ValidationQueries:
    """Two append queries over the raw table, each with its own checkpoint:
    valid rows, enriched, to the clean table; rule breakers, labelled, to the
    quarantine. The rules partition the input, so each row reaches exactly one
    output, and each output commits exactly once across restarts. ``rules``
    replaces the usual quality rules."""
    raw = raw_stream(spark, bronze_path, fmt, max_files_per_trigger)
    silver_q = append_stream(
        enrich(valid_rows(raw, rules)).select(*SILVER_COLUMNS),
        silver_path,
        f"{checkpoint_root}/silver",
        fmt,
        trigger,
        "silver_validation",
    )
    quarantine_q = append_stream(
        quarantined_rows(raw, rules).select(*QUARANTINE_COLUMNS),
        quarantine_path,
        f"{checkpoint_root}/quarantine",
        fmt,
        trigger,
        "quarantine_split",
    )
    return ValidationQueries(silver_q, quarantine_q)
