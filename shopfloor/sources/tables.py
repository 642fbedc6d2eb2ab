"""Tables addressed by path, read as batch or as a stream, and append sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from shopfloor.session import new_run_dir
from shopfloor.sources import fs


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet dataset inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Current contents of a table (snapshot scan)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _stream_path(spark: SparkSession, path: str) -> str:
    """File stream sources watch folders; a single file is watched through a
    glob in its folder that matches only that file."""
    if fs.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def stream_reader(
    spark: SparkSession, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a table: existing rows first, then every appended file."""
    if fmt == "delta":
        return spark.readStream.format("delta").load(path)
    return stream_reader(spark, schema, fmt, max_files_per_trigger).load(_stream_path(spark, path))


def apply_trigger(writer, trigger: dict | None):
    """``None`` or ``{"availableNow": True}`` runs over what is there and stops;
    ``{"processingTime": "10 seconds"}`` runs continuously."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Checkpointed append of a stream to a table; a restart resumes exactly once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Batch write of a table."""
    df.write.format(fmt).mode(mode).save(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared root and read back.

    For a table that a job reads several times: it is computed once, and a lost
    executor costs only the tasks that it ran.
    """
    path = new_run_dir(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, schema=df.schema)
