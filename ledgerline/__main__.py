"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m``.

    python -m ledgerline reconcile --source /data/bank/source
    python -m ledgerline load      --source /data/bank/source --warehouse /data/bank/warehouse
    python -m ledgerline refresh   --source /data/bank/source --warehouse /data/bank/warehouse
    python -m ledgerline consume   --topic-folder /data/bank/topic --warehouse /data/bank/warehouse
    python -m ledgerline consume   --kafka broker:9092 --kafka-topic transactions.events --warehouse ...

Reports are printed; tables are written below ``--warehouse``.  The session
comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import ingest, reconcile, refresh
from ledgerline.session import build_session
from ledgerline.streaming import consumer


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    rec = sub.add_parser("reconcile", help="compare CSV snapshots with their database copies")
    rec.add_argument("--source", required=True)
    rec.add_argument("--database", help="folder of the database copies (default: --source)")
    load = sub.add_parser("load", help="load the six entity snapshots into the raw layer")
    load.add_argument("--source", required=True)
    load.add_argument("--warehouse", required=True)
    ref = sub.add_parser("refresh", help="load raw tables and rebuild staging, warehouse and marts")
    ref.add_argument("--source", required=True)
    ref.add_argument("--warehouse", required=True)
    con = sub.add_parser("consume", help="run the transaction consumer")
    con.add_argument("--warehouse", required=True)
    con.add_argument("--topic-folder", help="topic stored as Parquet segment files")
    con.add_argument("--kafka", help="Kafka bootstrap servers")
    con.add_argument("--kafka-topic")
    con.add_argument("--max-per-trigger", type=int, help="messages (Kafka, default 500000) or segment files (folder, default 1) per micro-batch")
    con.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "reconcile":
        reconcile.reconcile_report(spark, args.source, args.database or args.source).show(truncate=False)
    elif args.command == "load":
        results = ingest.ingest_all(spark, args.source, args.warehouse)
        for name, result in results.items():
            print(name, result)
        if any(isinstance(r, Exception) for r in results.values()):
            return 1
    elif args.command == "refresh":
        for layer, name, rows in refresh.refresh_warehouse(spark, args.source, args.warehouse):
            print(f"{layer}.{name}: {rows} rows")
    elif args.command == "consume":
        paths = consumer.ConsumerPaths.under(args.warehouse)
        if args.kafka:
            topic = consumer.read_kafka_topic(spark, args.kafka, args.kafka_topic, args.max_per_trigger or 500_000)
        elif args.topic_folder:
            topic = consumer.read_topic_stream(spark, args.topic_folder, args.max_per_trigger or 1)
        else:
            parser.error("consume needs --topic-folder or --kafka")
        query = consumer.start_consumer(spark, topic, paths, available_now=not args.continuous)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
