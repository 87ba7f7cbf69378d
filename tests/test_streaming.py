"""Streaming ingest equals the batch definition, including across a restart,
a re-delivered batch and the micro-batch vault load."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from txnvault.operators.ingest import landing_rows
from txnvault.plans import jobs
from txnvault.plans import refresh as rf
from txnvault.sources.tables import read_landing
from txnvault.sources.topic import read_message_stream, read_messages, topic_options, publish_options
from txnvault.streaming import ingest


@pytest.fixture(scope="module")
def folder_feed(spark, sf001) -> str:
    """The same messages with the table stored as a folder of several files."""
    feed = tempfile.mkdtemp(prefix="txnvault-folder-")
    read_messages(spark, sf001).repartition(3).write.parquet(f"{feed}/txn_messages.parquet")
    return feed


def test_restart_loses_and_doubles_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="txnvault-restart-")
    topic, landing, checkpoint = f"{work}/topic", f"{work}/landing", f"{work}/checkpoint"
    messages = read_messages(spark, sf001)
    cut = F.lit(dt.datetime(2026, 2, 15))
    messages.filter(F.col("load_date") < cut).write.parquet(topic)

    def run():
        q = ingest.start_ingest(read_message_stream(spark, topic, max_files_per_trigger=1), landing, checkpoint,
                                available_now=True)
        q.awaitTermination()
        return q.lastProgress

    run()
    partial = read_landing(spark, landing).count()
    messages.filter(F.col("load_date") >= cut).write.mode("append").parquet(topic)
    run()
    run()
    final = read_landing(spark, landing)
    assert 0 < partial < final.count()
    assert Counter(rows_of(final)) == Counter(rows_of(landing_rows(messages)))


def test_redelivered_batch_adds_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="txnvault-sink-")
    sink = ingest.batch_sink(f"{work}/landing")
    rows = jobs.landing(spark, sf001)
    sink(rows, 3)
    sink(rows, 3)
    sink(rows.limit(0), 4)
    assert read_landing(spark, f"{work}/landing").count() == rows.count()


def test_a_new_checkpoint_adds_its_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="txnvault-streams-")
    messages = read_messages(spark, sf001)
    late = F.col("load_date") >= F.lit(dt.datetime(2026, 2, 22))
    messages.where(~late).write.parquet(f"{work}/first")
    messages.where(late).write.parquet(f"{work}/second")
    for name in ("first", "second", "first"):  # the first stream comes back with nothing new
        stored = ingest.run_ingest(read_message_stream(spark, f"{work}/{name}"), f"{work}/landing", f"{work}/checkpoint-{name}")
    assert Counter(rows_of(stored)) == Counter(rows_of(landing_rows(messages)))


@pytest.mark.parametrize("latest_first", [False, True])
def test_stream_vault_load_equals_rebuild(spark, sf001, latest_first):
    work = tempfile.mkdtemp(prefix="txnvault-svault-")
    topic = f"{work}/topic"
    messages = read_messages(spark, sf001)
    d = F.col("load_date")
    cuts = [dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 22)]
    chunks = [d < F.lit(cuts[0]), (d >= F.lit(cuts[0])) & (d < F.lit(cuts[1])), d >= F.lit(cuts[1])]
    for chunk in reversed(chunks) if latest_first else chunks:
        messages.filter(chunk).coalesce(1).write.mode("append").parquet(topic)
    q = ingest.start_vault_load(
        read_message_stream(spark, topic, max_files_per_trigger=1),
        f"{work}/landing",
        f"{work}/warehouse",
        f"{work}/checkpoint",
        available_now=True,
    )
    q.awaitTermination()
    stored = rf.Warehouse(spark, f"{work}/warehouse").vault()
    rebuilt = rf.build_vault(landing_rows(messages))
    for name in rf.VAULT_TABLES:
        assert Counter(rows_of(stored[name])) == Counter(rows_of(rebuilt[name])), name


def test_broker_options():
    opts = topic_options("broker:9092", "transactions")
    assert opts["startingOffsets"] == "latest" and opts["failOnDataLoss"] == "false"
    assert opts["subscribe"] == "transactions"
    out = publish_options("broker:9092", "transactions")
    assert out["kafka.acks"] == "all" and out["kafka.retries"] == "3"
