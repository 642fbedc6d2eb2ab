"""Snapshot tables: a table replaced whole after every micro-batch.

Plain file sinks only append, so each micro-batch writes a complete new
version into one of a few slot folders, used in turn: the oldest version is
overwritten and the others stay, across restarts too. Each version carries its micro-batch id
in its schema. Readers take the newest version whose ``_SUCCESS`` marker exists,
so they never see a partly written or mixed snapshot. A replayed micro-batch whose
version is already complete is skipped.

Versions are ordered by micro-batch id, so a snapshot table belongs to one
query checkpoint: a new checkpoint starts again at batch 0 and needs a new
table path.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopfloor.sources import fs
from shopfloor.sources.tables import apply_trigger

SLOT_PREFIX = "slot="
#: Key of the micro-batch id in the metadata of a version's first column.
BATCH_KEY = "micro_batch"


def _batch_of(spark: SparkSession, path: str, fmt: str) -> int | None:
    """Micro-batch id of the version in a slot; None while it isn't complete."""
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.format(fmt).load(path).schema[0].metadata[BATCH_KEY]


def complete_versions(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Slot folders that hold a complete version, oldest first."""
    names = [n for n in fs.list_names(spark, path, dirs=True) if n.startswith(SLOT_PREFIX)]
    batches = {n: _batch_of(spark, f"{path}/{n}", fmt) for n in names}
    return sorted((n for n in names if batches[n] is not None), key=batches.get)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """The newest complete snapshot.

    Before the first snapshot is committed this is an empty table when
    ``schema`` is given, and an error otherwise. A Delta table is read as is:
    its transaction log already gives readers the last committed overwrite.
    """
    if fmt == "delta":
        return spark.read.format("delta").load(path)
    versions = complete_versions(spark, path, fmt)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no complete snapshot in {path}")
        return spark.createDataFrame([], schema)
    newest = spark.read.format(fmt).load(f"{path}/{versions[-1]}")
    return newest.withMetadata(newest.columns[0], {})


class SnapshotWriter:
    """Writes one version per micro-batch into a snapshot table, which holds the newest ``keep``, at least two."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", keep: int = 3):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.keep = max(2, keep)

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write ``df`` as the version of ``batch_id``; returns its folder.

        A version that is already complete (a replayed micro-batch) is kept
        as it is; ``df`` is still run, because the stream's state of the
        micro-batch must be committed. For Delta the table itself is overwritten atomically, and
        the batch id is passed as Delta's idempotent-write version so a
        replayed micro-batch commits nothing."""
        if self.fmt == "delta":
            (
                df.write.format("delta")
                .mode("overwrite")
                .option("txnAppId", self.path)
                .option("txnVersion", str(batch_id))
                .save(self.path)
            )
            return self.path
        target = f"{self.path}/{SLOT_PREFIX}{batch_id % self.keep}"
        if _batch_of(self.spark, target, self.fmt) == batch_id:
            df.write.format("noop").mode("overwrite").save()
            return target
        df.withMetadata(df.columns[0], {BATCH_KEY: batch_id}).write.format(self.fmt).mode("overwrite").save(target)
        return target


def snapshot_stream(
    aggregated: DataFrame,
    outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
    checkpoint: str,
    fmt: str = "parquet",
    keep: int = 3,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and, after each micro-batch,
    write one or more snapshot tables derived from its full result.

    ``outputs`` maps a table name to ``(path, projection)``; the projection
    turns the aggregate's result into that table. With several outputs the
    aggregate is first staged once per micro-batch (a snapshot table under the
    checkpoint) and every table is projected from that committed copy, so the
    stateful plan runs once per micro-batch and all tables of one batch agree.
    The projections are written as concurrent Spark jobs.
    """
    spark = aggregated.sparkSession
    writers = [(SnapshotWriter(spark, path, fmt, keep), proj) for path, proj in outputs.values()]
    stage = SnapshotWriter(spark, f"{checkpoint}/_staged", fmt, keep) if len(writers) > 1 else None
    if not fs.exists(spark, f"{checkpoint}/offsets"):
        for path, _ in outputs.values():
            if fmt != "delta" and any(name.startswith(SLOT_PREFIX) for name in fs.list_names(spark, path)):
                raise ValueError(f"{path} holds snapshots of another stream; restart that stream's checkpoint or choose a new path")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if stage is None:
            writer, proj = writers[0]
            writer.write(proj(batch), batch_id)
            return
        staged = spark.read.format(fmt).load(stage.write(batch, batch_id))
        with ThreadPoolExecutor(max_workers=len(writers)) as pool:
            done = [pool.submit(writer.write, proj(staged), batch_id) for writer, proj in writers]
            for future in done:
                future.result()

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer.foreachBatch(write_batch), trigger).start()
