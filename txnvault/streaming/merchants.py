"""Payments and failures per merchant and time window, kept up to date by the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnvault.operators.dedup import keep_one
from txnvault.operators.ingest import _parse, filter_valid
from txnvault.sources.tables import append_batch, batch_name, read_appended
from txnvault.streaming.ingest import DEFAULT_TRIGGER, STREAM_ID, _start

WINDOW = "30 minutes"
COUNTS_SCHEMA = "merchant_id string, window_start timestamp, payment_count long, failed_count long, batch long"


def merchant_counts(messages: DataFrame, window: str = WINDOW) -> DataFrame:
    """Valid payments per merchant and window of the broker time, and how many of them failed.

    A message counts once, however often it is delivered: topic, partition and offset
    name it. A replay under a new offset is another message. Works on a stream as on
    stored messages. There is no watermark, so late messages always count; the names of
    all messages stay in the stream's state.
    """
    name = ["topic", "partition", "offset"]
    valid = filter_valid(_parse(messages, [*name, "timestamp"])).dropDuplicates(name)
    start = F.window("timestamp", window)["start"]
    return valid.groupBy("merchant_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.coalesce(F.col("status") == "failed", F.lit(False))).alias("failed_count"),
    )


def start_merchant_counts(
    messages: DataFrame, counts_path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Append the windows that each micro-batch changes to ``counts_path``, with their new counts.

    Offsets and counts are kept in ``checkpoint``. A micro-batch that is run again after
    a failure gives the same counts under the same name, so it adds nothing.
    """

    def sink(changed: DataFrame, batch_id: int) -> None:
        stream = changed.sparkSession.sparkContext.getLocalProperty(STREAM_ID) or "stream"
        rows = changed.withColumn("batch", F.lit(batch_id).cast("long"))
        append_batch(rows, counts_path, batch_name(batch_id, stream), partition_by=(), sort_by=("merchant_id", "window_start"))

    writer = merchant_counts(messages).writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer.option("checkpointLocation", checkpoint), trigger, available_now)


def read_merchant_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest counts of each merchant and window."""
    rows = read_appended(spark, counts_path)
    if rows is None:
        rows = spark.createDataFrame([], COUNTS_SCHEMA)
    return keep_one(rows, ["merchant_id", "window_start"], ["batch"], "last").drop("batch")
