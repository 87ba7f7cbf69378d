"""Command line for the pipeline, for ``spark-submit`` or ``python -m txnvault``.

    python -m txnvault backfill --messages /data/feed --landing /data/landing
    python -m txnvault stream   --topic-dir /data/topic --landing /data/landing --checkpoint /chk/ingest
    python -m txnvault stream   --brokers host:9092 --topic transactions --landing ... --checkpoint ...
    python -m txnvault load     --landing /data/landing --warehouse /data/warehouse
    python -m txnvault refresh  --landing /data/landing --warehouse /data/warehouse [--layers raw,hubs,...]
    python -m txnvault run      --landing /data/landing --warehouse /data/warehouse [--wait 3600]
    python -m txnvault marts    --warehouse /data/warehouse
    python -m txnvault checks   --warehouse /data/warehouse
    python -m txnvault publish  --outbox /data/txn_outbox.parquet --brokers host:9092
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from txnvault.operators.audit import post_load_checks
from txnvault.plans import refresh as rf
from txnvault.plans.tasks import HOUR, refresh_tasks, run_tasks
from txnvault.session import configure
from txnvault.sources.tables import read_landing
from txnvault.sources.topic import publish, read_message_stream, read_messages, read_topic, to_messages
from txnvault.streaming.ingest import DEFAULT_TRIGGER, backfill, start_ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnvault", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("backfill", help="load stored messages into the landing table in one batch")
    p.add_argument("--messages", required=True, help="folder holding txn_messages.parquet")
    p.add_argument("--landing", required=True)

    p = sub.add_parser("stream", help="stream topic messages into the landing table")
    p.add_argument("--topic-dir", help="folder of message files, read as a stream")
    p.add_argument("--brokers", help="broker servers, with --topic")
    p.add_argument("--topic", default="transactions")
    p.add_argument("--landing", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default=DEFAULT_TRIGGER)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    p = sub.add_parser("load", help="merge new landing rows into the vault")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--since", help="earliest load time to read again, such as 2026-02-05T00:00:00 (UTC), after a late backfill")

    p = sub.add_parser("refresh", help="full refresh: snapshot, vault, marts")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--layers", default=",".join(rf.LAYERS))

    p = sub.add_parser("run", help="full refresh task by task, with retries, that fails on any violation")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--retries", type=int, default=3)
    p.add_argument("--wait", type=float, default=HOUR, help="seconds between the tries of a task")

    p = sub.add_parser("marts", help="rebuild the marts from the stored vault")
    p.add_argument("--warehouse", required=True)

    p = sub.add_parser("checks", help="count key and parent violations of the stored vault; fail if there are any")
    p.add_argument("--warehouse", required=True)

    p = sub.add_parser("publish", help="send outbox records to a topic as keyed JSON messages")
    p.add_argument("--outbox", required=True, help="Parquet table of outbox records")
    p.add_argument("--brokers", required=True, help="broker servers")
    p.add_argument("--topic", default="transactions")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"txnvault-{args.command}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    if args.command == "backfill":
        backfill(read_messages(spark, args.messages), args.landing)
    elif args.command == "stream":
        if args.brokers:
            messages = read_topic(spark, args.brokers, args.topic)
        elif args.topic_dir:
            messages = read_message_stream(spark, args.topic_dir)
        else:
            raise SystemExit("stream needs --topic-dir or --brokers")
        query = start_ingest(messages, args.landing, args.checkpoint, args.trigger, args.available_now)
        query.awaitTermination()
    elif args.command == "load":
        since = args.since and int(dt.datetime.fromisoformat(args.since).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
        rf.load_vault(spark, read_landing(spark, args.landing), args.warehouse, since=since)
    elif args.command == "refresh":
        layers = [s.strip() for s in args.layers.split(",") if s.strip()]
        rf.refresh(spark, read_landing(spark, args.landing), args.warehouse, layers).show(truncate=False)
    elif args.command == "run":
        tasks = refresh_tasks(spark, read_landing(spark, args.landing), args.warehouse)
        for o in run_tasks(tasks, args.retries, args.wait):
            print(f"{o.task:12} {o.state:8} {o.tries}")
    elif args.command == "marts":
        rf.refresh_marts(spark, args.warehouse).show(truncate=False)
    elif args.command == "checks":
        found = post_load_checks(rf.Warehouse(spark, args.warehouse).vault()).collect()  # a row per check
        for r in found:
            print(f"{r.check_name:14} {r.table_name:26} {r.column_name:34} {r.violations}")
        if any(r.violations for r in found):
            raise SystemExit("the stored vault breaks its checks")
    elif args.command == "publish":
        publish(to_messages(spark.read.parquet(args.outbox)), args.brokers, args.topic)


if __name__ == "__main__":
    main()
