"""Structured Streaming jobs over the payment topic.

The ingest is stateless: each micro-batch is parsed, validated, hashed and
stamped with the same functions a backfill uses, then appended to the
landing table by a batch writer that is idempotent on the batch id. A batch
re-delivered after a crash between its write and the offset commit finds its
folder committed and adds nothing, so a restart from the checkpoint neither
loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnvault.functions.rules import anomaly_reason, is_anomalous
from txnvault.operators.ingest import landing_rows
from txnvault.plans.refresh import VAULT_TABLES, Warehouse, load_vault
from txnvault.sources.tables import append_raw, batch_name, ensure_landing, read_landing

DEFAULT_TRIGGER = "10 seconds"
#: Where Spark keeps the id of the streaming query that runs a callback.
STREAM_ID = "sql.streaming.queryId"
ALERT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "currency",
    "status",
    "anomaly_reason",
    "load_date",
]


def _start(writer, trigger: str | None, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def batch_sink(landing_path: str, stream: str | None = None) -> Callable[[DataFrame, int], None]:
    """Callback for ``foreachBatch``: append a micro-batch of landing rows
    under its stream and batch id; one already written and empty ones are skipped.

    ``stream`` defaults to the running query's id, which its checkpoint keeps:
    a restart continues the stream's batches, and a new checkpoint begins others.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        running = batch.sparkSession.sparkContext.getLocalProperty(STREAM_ID)
        append_raw(batch, landing_path, batch_name(batch_id, stream or running or "stream"))

    return sink


def start_ingest(
    messages: DataFrame,
    landing_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Stream topic messages into the landing table.

    Creates the landing table if missing, then appends one batch folder per
    micro-batch, partitioned by load month. Offsets are committed to
    ``checkpoint`` after each batch is written. ``available_now`` processes
    what is there and stops, for backfills and tests.
    """
    ensure_landing(messages.sparkSession, landing_path)
    rows = landing_rows(messages)
    writer = rows.writeStream.foreachBatch(sink or batch_sink(landing_path)).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, trigger, available_now)


def run_ingest(
    messages: DataFrame, landing_path: str, checkpoint: str, timeout_seconds: int | None = None
) -> DataFrame:
    """Ingest everything available now, wait for it, and return the landing table."""
    query = start_ingest(messages, landing_path, checkpoint, available_now=True)
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return read_landing(messages.sparkSession, landing_path)


def backfill(messages: DataFrame, landing_path: str) -> DataFrame:
    """Load stored messages into the landing table in one batch append, by
    the same rules as the stream, and return the landing table. The append
    is clustered by load month, load time and transaction key."""
    append_raw(landing_rows(messages), landing_path, clustered=True)
    return read_landing(messages.sparkSession, landing_path)


def start_alerts(
    messages: DataFrame,
    alerts_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Append an alert per anomalous landing row as it arrives, with the
    first rule it breaks. No joins or history: replays alert again."""
    alerts = (
        landing_rows(messages)
        .filter(is_anomalous())
        .withColumn("anomaly_reason", anomaly_reason())
        .select(*ALERT_COLUMNS)
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger, available_now)


def start_vault_load(
    messages: DataFrame,
    landing_path: str,
    warehouse_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Per micro-batch: append its landing rows, then merge them into the
    six vault tables by key. The vault loader reads landing rows from the
    batch's earliest load time or each table's high-water mark on, whichever is
    earlier, so late-stamped batches count and a re-delivered one changes nothing."""
    spark = messages.sparkSession
    ensure_landing(spark, landing_path)
    append = batch_sink(landing_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        since = batch.agg(F.min(F.unix_micros("load_date"))).first()[0]
        load_vault(spark, read_landing(spark, landing_path), warehouse_root, since=since)

    writer = landing_rows(messages).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now)


def vault_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return Warehouse(spark, warehouse_root).row_counts(VAULT_TABLES)
