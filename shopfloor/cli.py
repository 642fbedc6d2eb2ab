"""Command line: run the streams continuously, or any job once.

    python -m shopfloor land     --topic PATH --bronze PATH --checkpoint PATH [--every "30 seconds"]
    python -m shopfloor validate --bronze PATH --silver PATH --quarantine PATH --checkpoint PATH
    python -m shopfloor compact  --silver PATH --compacted PATH
    python -m shopfloor gold     --silver PATH --gold PATH --checkpoint PATH [--tables a,b]
    python -m shopfloor export   --gold PATH --out PATH [--tables a,b]
    python -m shopfloor run      gold.plant_performance --data-dir PATH [--out PATH] [--show N]

``--kafka-servers`` with ``--kafka-topic`` (and optionally ``--kafka-user``) reads
the topic from Kafka instead of an envelope folder; the password comes from the
environment variable SHOPFLOOR_KAFKA_PASSWORD, as arguments show in process lists.
Without ``--every`` a stream processes what is available and stops. A
micro-batch takes at most ``--max-files`` files or ``--max-offsets`` Kafka messages.
``--format delta`` keeps the tables as Delta tables, and ``validate --strict``
also rejects missing values and unknown failure types. ``compact`` copies the small files
of a Parquet clean table into large ones.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from pyspark.sql import SparkSession

from shopfloor.functions.labels import optional_rules, quality_rules
from shopfloor.session import configure, configure_streaming
from shopfloor.sources.topic import KafkaTopic


PASSWORD_VARIABLE = "SHOPFLOOR_KAFKA_PASSWORD"
MAX_FILES = 1000
MAX_OFFSETS = 50_000_000


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shopfloor", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land the topic in the raw event table")
    land.add_argument("--topic", help="envelope folder of the topic")
    land.add_argument("--kafka-servers")
    land.add_argument("--kafka-topic")
    land.add_argument("--kafka-user")
    land.add_argument("--max-offsets", type=int, default=MAX_OFFSETS, help="Kafka messages per micro-batch")
    land.add_argument("--bronze", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--every")

    val = sub.add_parser("validate", help="validate raw events into the clean table and quarantine")
    val.add_argument("--bronze", required=True)
    val.add_argument("--silver", required=True)
    val.add_argument("--quarantine", required=True)
    val.add_argument("--checkpoint", required=True)
    val.add_argument("--every")
    val.add_argument("--strict", action="store_true", help="also reject missing values and unknown failure types")

    compact = sub.add_parser("compact", help="copy new small files of the clean table into large ones")
    compact.add_argument("--silver", required=True)
    compact.add_argument("--compacted", required=True)

    gold = sub.add_parser("gold", help="keep the gold tables current from the clean table")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--checkpoint", required=True)
    gold.add_argument("--tables", help="comma-separated gold tables (all by default)")
    gold.add_argument("--every")

    for stream in (land, val, gold):
        stream.add_argument("--format", default="parquet", choices=("parquet", "delta"), help="format of the tables")
        stream.add_argument("--max-files", type=int, default=MAX_FILES, help="files per micro-batch")

    export = sub.add_parser("export", help="export the stored gold snapshots to headed CSV folders")
    export.add_argument("--gold", required=True)
    export.add_argument("--out", required=True)
    export.add_argument("--tables", help="comma-separated gold tables (the dashboard's five by default)")

    run = sub.add_parser("run", help="run one job, e.g. gold.plant_performance or streams.bronze_ingest")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    return p


def job_function(name: str):
    """``module.function`` under :mod:`shopfloor.plans`."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"job must be module.function, got {name!r}")
    return getattr(importlib.import_module(f"shopfloor.plans.{module}"), function)


def kafka_topic(args: argparse.Namespace) -> KafkaTopic:
    """The Kafka topic that the arguments name, with the password from the environment."""
    return KafkaTopic(
        args.kafka_servers, args.kafka_topic, args.kafka_user, os.environ.get(PASSWORD_VARIABLE), max_offsets_per_trigger=args.max_offsets
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"shopfloor-{args.command}").getOrCreate()
    if args.command == "export":
        from shopfloor.plans.exports import export_snapshots

        configure(spark)
        export_snapshots(spark, args.gold, args.out, args.tables.split(",") if args.tables else None)
        return 0
    if args.command == "compact":
        from shopfloor.sources.compaction import compact

        configure(spark)
        compact(spark, args.silver, args.compacted)
        return 0
    if args.command == "run":
        configure(spark)
        result = job_function(args.job)(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0

    configure_streaming(spark)
    trigger = _trigger(args.every)
    if args.command == "land":
        from shopfloor.streaming.bronze import start_bronze_ingest

        if args.kafka_servers:
            topic = kafka_topic(args)
        elif args.topic:
            topic = args.topic
        else:
            raise SystemExit("land needs --topic or --kafka-servers with --kafka-topic")
        start_bronze_ingest(spark, topic, args.bronze, args.checkpoint, trigger, args.format, args.max_files).awaitTermination()
    elif args.command == "validate":
        from shopfloor.streaming.silver import start_validation

        rules = quality_rules() + optional_rules() if args.strict else None
        queries = start_validation(
            spark, args.bronze, args.silver, args.quarantine, args.checkpoint, trigger, args.format, args.max_files, rules
        )
        queries.await_termination()
    elif args.command == "gold":
        from shopfloor.streaming.gold import start_gold
        from shopfloor.streaming.silver import stored_stream

        tables = set(args.tables.split(",")) if args.tables else None
        clean = stored_stream(spark, args.silver, args.format, args.max_files)
        refresh = start_gold(clean, args.gold, args.checkpoint, tables, trigger, args.format)
        if args.every:
            refresh.await_any_then_stop()
        else:
            refresh.await_termination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
